"""Shards are balanced by bytes, tokens and rows, keep groups together and have contiguous slot numbers."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col, lit, when

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)
from viewrank.llm import sharding
from viewrank.llm.sharding import assign_shards, place_by_dot_product


def spread(rows, metric):
    """Return the difference between the largest and smallest shard totals, as a fraction of the mean."""
    totals = np.bincount(
        [row["shard"] for row in rows], [row.get(metric, 1) for row in rows]
    )
    return np.ptp(totals) / totals.mean()


def test_dot_product_placement_pairs_complementary_groups():
    loads = np.array([[10, 9, 1], [10, 9, 1], [10, 1, 9], [10, 1, 9]])
    assert place_by_dot_product(loads, np.ones((2, 3)), np.arange(2)).tolist() == [
        0,
        1,
        0,
        1,
    ]


def test_balances_bytes_tokens_and_rows_with_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_GROUPS", 1)
    rng = random.Random(1)
    texts = [
        generate_text(seed, rng.randint(1, 80)).replace(" ", rng.choice(" _"))
        for seed in range(1_500)
    ]
    texts = dict(
        enumerate(texts + [generate_text(1, 40)] * 200 + [generate_text(2, 3_000)])
    )
    assignments = collect_by_doc_id(assign_shards(create_documents_df(spark, texts), 4))
    assert (
        max(
            spread(assignments.values(), metric)
            for metric in ("size", "tokens", "rows")
        )
        < 0.05
    )
    assert spread(assignments.values(), "size") < 0.005
    assert len(
        {(texts[doc_id], row["shard"]) for doc_id, row in assignments.items()}
    ) == len(set(texts.values()))
    assert (
        collect_by_doc_id(
            assign_shards(create_documents_df(spark, texts, partitions=7), 4)
        )
        == assignments
    )


def test_oversized_group_is_split_across_shards(spark):
    docs_df = create_documents_df(
        spark, {doc_id: generate_text(doc_id, 20) for doc_id in range(600)}
    )
    assignments = collect_by_doc_id(
        assign_shards(
            docs_df,
            8,
            group=when(col("doc_id") % 3 > 0, col("doc_id")),
            tokens=lit(None),
        )
    )
    assert spread(assignments.values(), "size") < 0.03


def test_edge_case_documents_get_sizes_and_contiguous_slots(spark):
    assignments = collect_by_doc_id(
        assign_shards(create_dirty_documents_df(spark, EDGE_CASE_TEXTS), 3)
    )
    slots_by_shard = defaultdict(list)
    for doc_id, text in EDGE_CASE_TEXTS.items():
        row = assignments.pop(doc_id)
        assert (row["size"], row["tokens"]) == (
            len((text or "").encode()) + 1,
            len(brute_force.words(text)),
        )
        slots_by_shard[row["shard"]].append(row["slot"])
    assert not assignments and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, {}), 8).isEmpty()
