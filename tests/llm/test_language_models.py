"""Test context-tree weighting against a sequential reference, and the unigram baseline against direct counts."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)
from viewrank.llm import counts, words
from viewrank.llm.context_tree import score_by_context_tree
from viewrank.llm.unigrams import score_by_unigrams

TEXTS = (
    {doc_id: generate_text(doc_id, 30).title() for doc_id in range(12)}
    | EDGE_CASE_TEXTS
    | {2**63 - 1: generate_text(-1, 1_500)}
)
TRAINING_TEXTS = [text for doc_id, text in TEXTS.items() if -4 <= doc_id < 9]


@pytest.fixture(autouse=True)
def little_memory(monkeypatch):
    """Lower the memory limits so that tasks flush their counts early and most keys are too rare to be broadcast."""
    monkeypatch.setattr(words, "SLICE_BYTES", 300)
    monkeypatch.setattr(counts, "HELD_COUNTS", 100)
    monkeypatch.setattr(counts, "FREQUENT_KEYS", 40)


def training_filter():
    return when(col("doc_id") >= -4, col("doc_id") < 9)


@pytest.mark.parametrize("depth", [0, 3])
def test_context_tree_scores_match_sequential_reference(spark, depth):
    reference_tree = brute_force.SequentialContextTree(TRAINING_TEXTS, depth)
    actual = collect_by_doc_id(
        score_by_context_tree(
            create_dirty_documents_df(spark, TEXTS), training_filter(), depth
        )
    )
    assert actual.keys() == TEXTS.keys()
    for doc_id, row in actual.items():
        assert row["score"] == pytest.approx(
            reference_tree.log10(TEXTS[doc_id]), rel=1e-7
        )
        assert row["n_bytes"] == len((TEXTS[doc_id] or "").encode()) + 1
    assert (
        actual[11]["bits_per_byte"]
        < (2.5 if depth else 4.5)
        < actual[2**40]["bits_per_byte"]
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    actual = collect_by_doc_id(
        score_by_context_tree(
            create_documents_df(spark, EDGE_CASE_TEXTS), lit(False), depth=1
        )
    )
    assert [row["bits_per_byte"] for row in actual.values()] == pytest.approx(
        [8] * len(EDGE_CASE_TEXTS)
    )


def test_unigram_scores_match_direct_counts(spark):
    tokens_by_doc = {
        doc_id: [*brute_force.words(text), None]
        for doc_id, text in (TEXTS | EDGE_CASE_TEXTS).items()
    }
    train_counts = Counter(
        token for text in TRAINING_TEXTS for token in [*brute_force.words(text), None]
    )
    actual = collect_by_doc_id(
        score_by_unigrams(
            create_dirty_documents_df(spark, TEXTS | EDGE_CASE_TEXTS), training_filter()
        )
    )
    for doc_id, tokens in tokens_by_doc.items():
        score = sum(
            math.log10(
                (train_counts[token] + 0.5)
                / (train_counts.total() + 0.5 * (len(train_counts) + 1))
            )
            for token in tokens
        )
        expected = [
            doc_id,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
            pytest.approx(score),
        ]
        assert list(actual[doc_id].values()) == expected


def test_empty_input_returns_no_scores(spark):
    assert score_by_context_tree(
        create_documents_df(spark, {}), training_filter(), depth=1
    ).isEmpty()
    assert score_by_unigrams(
        create_documents_df(spark, {}), training_filter()
    ).isEmpty()
