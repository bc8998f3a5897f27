"""Test bottom-k sketch estimates against exact values from the full shingle sets."""

import numpy as np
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
from tests.support import records, collect_sorted_rows
from viewrank.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    merge_sketches,
    sketch_from_hex,
    sketch_to_hex,
)

SKETCHER = BottomK()


def compare_text_pairs(spark, pairs):
    """Return the estimated resemblance (Jaccard similarity) and containment for each pair of texts."""
    pairs_df = spark.createDataFrame(
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "id int, a string, b string",
    )
    sketches_df = pairs_df.select(
        "id", *(SKETCHER.sketch(name).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    estimates_df = sketches_df.select(
        "id",
        SKETCHER.resemblance(a, b).alias("both"),
        SKETCHER.containment(a, b).alias("within"),
    )
    return [row[1:] for row in collect_sorted_rows(estimates_df)]


def test_edge_case_sketches_estimate_cardinality_and_round_trip_through_hex(spark):
    sketches_df = fingerprint_documents(
        create_dirty_documents_df(spark, EDGE_CASE_TEXTS)
    )
    actual = collect_by_doc_id(
        sketches_df.withColumn("again", sketch_from_hex(sketch_to_hex(col("sketch"))))
    )
    assert (
        actual.keys() == EDGE_CASE_TEXTS.keys()
        and actual[-1]["sketch"] == actual[-2]["sketch"]
    )
    for doc_id, row in actual.items():
        shingle_count = len(brute_force.shingles(EDGE_CASE_TEXTS[doc_id], 5))
        assert row["again"] == row["sketch"] == sorted(set(row["sketch"])) and len(
            row["sketch"]
        ) == min(shingle_count, 128)
        assert row["distinct_shingles"] == pytest.approx(shingle_count, rel=0.3)
    assert fingerprint_documents(create_documents_df(spark, {})).isEmpty()


@pytest.mark.parametrize("length, error", [(100, 1e-12), (2_000, 0.06)])
def test_estimates_are_exact_for_short_texts_and_unbiased_for_long_texts(
    spark, length, error
):
    texts = [generate_text(seed, 2 * length).split() for seed in range(60)]
    slices = [
        (text[: length // 2], text[n * length // 120 :][:length])
        for n, text in enumerate(texts)
    ]
    pairs = [(" ".join(shorter), " ".join(longer)) for shorter, longer in slices]
    shingle_sets = [[brute_force.shingles(text, 5) for text in pair] for pair in pairs]
    errors = np.array(compare_text_pairs(spark, pairs)) - [
        (len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets
    ]
    assert (
        errors.std(axis=0).max() < error
        and np.abs(errors.mean(axis=0)).max() < error / 3
    )


def test_estimates_handle_empty_texts_and_insufficient_samples(spark):
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", None),
        ("word", generate_text(1, 90_000)),
    ]
    assert compare_text_pairs(spark, pairs) == [(1, 1), (0, 1), (0, 0), (0, None)]


def test_merged_sketches_of_overlapping_chunks_equal_full_text_sketch(spark):
    words = generate_text(1, 900).split()
    texts = {
        0: " ".join(words),
        1: " ".join(words[:404]),
        2: " ".join(words[400:]),
        3: None,
        4: None,
    }
    sketches_df = fingerprint_documents(create_documents_df(spark, texts))
    full_sketch, first, second = (
        lit(row["sketch"]) for row in list(collect_by_doc_id(sketches_df).values())[:3]
    )
    assert records(
        spark.range(1).select(
            (SKETCHER.merge(first, second) == full_sketch).alias("same")
        )
    ) == [{"same": True}]
    chunks_df = sketches_df.where("doc_id > 0").withColumn(
        "book", when(col("doc_id") < 4, 1)
    )
    assert collect_sorted_rows(merge_sketches(chunks_df, ["book"])) == [
        (None, []),
        (1, collect_by_doc_id(sketches_df)[0]["sketch"]),
    ]
