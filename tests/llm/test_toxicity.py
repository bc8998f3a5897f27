"""The toxicity models are valid probability distributions and classify held-out documents correctly."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)
from viewrank.llm.toxicity import fit_toxicity, score_toxicity
from viewrank.llm.words import ODD_MULTIPLIER

# Synthetic insults. The last is toxic only as a bigram; its words are also common in non-toxic documents.
INSULTS = ["Grubnik!", "“snarfle”", "BLÖRT", "sour turnip"]


def generate_document_text(doc_id):
    """Generate deterministic text for a document. Every fifth document is toxic."""
    rng = random.Random(doc_id)
    words = [
        *generate_text(doc_id, rng.randint(30, 150)).split(),
        "sour ka",
        "mi turnip",
    ]
    words += (
        [INSULTS[doc_id // 5 % 4]] * 3
        if doc_id % 5 == 0
        else ["sour ka", "mi turnip"] * 3
    )
    rng.shuffle(words)
    return " ".join(words)


TEXTS = {doc_id: generate_document_text(doc_id) for doc_id in range(1_000)}


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(700)]
    labels += [(0, 1), (5, 0), (701, None), (None, 1), (-5, 0), (-4, 0), (5_000, 1)]
    docs_df = create_dirty_documents_df(spark, TEXTS | EDGE_CASE_TEXTS).withColumn(
        "toxic", lit("clashing")
    )
    return fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_classifies_held_out_documents_by_unigrams_and_bigrams(spark, model):
    scored = collect_by_doc_id(
        score_toxicity(create_dirty_documents_df(spark, TEXTS | EDGE_CASE_TEXTS), model)
    )
    assert scored.keys() == TEXTS.keys() | EDGE_CASE_TEXTS.keys() and all(
        0 <= row["score"] <= 1 for row in scored.values()
    )
    assert (
        np.mean(
            [
                (scored[doc_id]["score"] >= 0.5) == (doc_id % 5 == 0)
                for doc_id in range(700, 1_000)
            ]
        )
        >= 0.98
    )
    assert (
        all(scored[doc_id]["score"] < 0.5 for doc_id in EDGE_CASE_TEXTS)
        and scored[-5]["score"] == scored[-4]["score"]
    )


def test_next_word_probabilities_sum_to_one(model):
    tables = model.tables
    for word_index in range(0, len(tables.words), 400):
        bigram_mask = np.isin(
            tables.pairs,
            (tables.words[[word_index]].view("u8") * ODD_MULTIPLIER).view("i8")
            + tables.words,
        )
        discounted_mass = tables.discounted[:, :-1][:, bigram_mask].sum(axis=1)
        assert discounted_mass + tables.backoff[
            :, word_index
        ] * tables.continuation.sum(axis=1) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("labelled, label", [(0, 0), (1_000, 1)])
def test_model_with_missing_class_flags_nothing_and_respects_sample_limit(
    spark, labelled, label
):
    docs_df = create_documents_df(spark, TEXTS)
    labels_df = spark.range(labelled).selectExpr("id AS doc_id", f"{label} AS toxic")
    degenerate_model = fit_toxicity(docs_df, labels_df, class_bytes=30_000)
    assert len(degenerate_model.tables.pairs) < 30_000 / 3
    assert score_toxicity(docs_df, degenerate_model).where(
        "score < 0.5"
    ).count() == len(TEXTS)
    assert score_toxicity(create_documents_df(spark, {}), degenerate_model).isEmpty()
