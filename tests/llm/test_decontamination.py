"""Test SimHash and its index against per-bit counts, and contamination detection against a sliding-window scan."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)
from tests.support import get_physical_plan, collect_sorted_rows
from viewrank.llm import decontamination
from viewrank.llm.decontamination import (
    ContaminationConfig,
    find_contamination,
    flag_contamination,
)
from viewrank.llm.simhash import block_key, explode_probe_keys, with_fingerprint


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).toDF("item_id", "text")


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(1)
    windows = [
        [to_signed_int64(rng.getrandbits(64)) for _ in range(size)]
        for size in range(1, 32, 2)
    ]
    fingerprints_df = with_fingerprint(
        spark.createDataFrame(enumerate(windows), "id int, hashes array<long>"),
        "hashes",
    )
    assert [fingerprint for _, fingerprint in collect_sorted_rows(fingerprints_df)] == [
        to_signed_int64(
            sum(
                (2 * sum(value >> bit & 1 for value in window) > len(window)) << bit
                for bit in range(64)
            )
        )
        for window in windows
    ]


@pytest.mark.parametrize("radius, blocks", [(7, 4), (5, 3), (4, 5)])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius, blocks):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in fingerprints
    ]
    pairs = [
        (to_signed_int64(bits), to_signed_int64(bits ^ mask))
        for bits, mask in zip(fingerprints, flip_masks)
    ]
    index_df = explode_probe_keys(
        spark.createDataFrame(pairs, "stored long, probe long"),
        "stored",
        radius,
        blocks,
    )
    matches_df = index_df.where(
        col("key").isin(
            [block_key(col("probe"), lit(block), blocks) for block in range(blocks)]
        )
    )
    assert matches_df.select("stored").distinct().count() == len(pairs)


def test_detects_items_of_any_length_and_offset_across_multiple_passes(
    spark, monkeypatch
):
    plans = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    monkeypatch.setattr(decontamination, "MAX_INDEX_ROWS", 30_000)

    instruction = generate_text(0, 40)
    items = {length: generate_text(length, length) for length in [*range(4, 42), 200]}
    items |= {
        300 + n: f"{instruction} {generate_text(300 + n, 8)}" for n in range(3)
    } | {-1: None, -2: "", None: generate_text(1, 9)}
    texts = [
        f"{generate_text(-offset, offset)} {item} {generate_text(-9, offset % 2)}"
        for item in items.values()
        for offset in range(9)
    ]
    texts += [
        items[30].upper().replace(" ", ",\n"),
        instruction,
        items[200][:500],
        items[200].replace(" ", " new ", 1),
    ]
    texts = (
        dict(enumerate(texts))
        | EDGE_CASE_TEXTS
        | {2**50: f"{EDGE_CASE_TEXTS[2**63 - 1]} {items[20]}"}
    )

    matches_df = find_contamination(
        create_dirty_documents_df(spark, texts),
        create_benchmark_df(spark, [*items.items(), (20, items[20])]),
    )
    expected = {
        pair: score
        for pair, score in brute_force.compute_contamination_scores(
            texts, items
        ).items()
        if score >= 0.8
    }
    assert {
        row[:2]: row[-1] for row in collect_sorted_rows(matches_df)
    } == pytest.approx(expected)
    assert (2**50, 20, 90_000, 20, 1.0) in collect_sorted_rows(
        matches_df
    ) and matches_df.count() == len(expected)
    assert sum("bit_count" in plan for plan in plans) > 1
    assert not any("Python" in plan or "InArrow" in plan for plan in plans)


def test_detects_copies_meeting_threshold_regardless_of_edit_position(spark):
    # The benchmark items and their corrupted copies are synthetic.
    items = {length: generate_text(length, length) for length in range(15, 61)}
    texts = {}
    substitution_doc_ids = set()
    for length, item in items.items():
        words = item.split()
        for position in range(length):
            substitution_doc_ids.add(len(texts))
            for edit in (["new"], [], ["new", words[position]]):
                texts[len(texts)] = " ".join(
                    ["before"] * (len(texts) % 7)
                    + words[:position]
                    + edit
                    + words[position + 1 :]
                )

    matches = collect_sorted_rows(
        find_contamination(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        )
    )
    expected = {
        pair: score
        for pair, score in brute_force.compute_contamination_scores(
            texts, items
        ).items()
        if score >= 0.8
    }
    assert len(matches) == len(expected)
    assert {row[:2]: row[-1] for row in matches} == pytest.approx(expected)
    assert all(
        first_word == doc_id % 7
        for doc_id, _, first_word, *_ in matches
        if doc_id in substitution_doc_ids
    )


@pytest.mark.parametrize(
    "rule",
    [ContaminationConfig(), ContaminationConfig(shingle_words=3, threshold=0.53)],
)
def test_detects_reordered_copies_of_repetitive_and_overlapping_items(spark, rule):
    # The benchmark items and their corrupted copies are synthetic.
    rng, texts = random.Random(3), {}
    items = {n: generate_text(n, 20 + 9 * n) for n in range(8)}
    items |= {
        10 + n: f"{generate_text(-1, 30)} {generate_text(10 + n, 1 + n)}"
        for n in range(13)
    }
    items |= {
        30 + n: " ".join(rng.choices([f"a{n}", f"b{n}", f"c{n}"], k=10 + 5 * n))
        for n in range(8)
    }
    for doc_id, item in enumerate(list(items.values()) * 12):
        words = item.split()
        for _ in range(rng.randint(1, 2)):
            start, end = sorted(rng.sample(range(len(words)), 2))
            words = (
                words[start:end]
                + words[:start]
                + ["new"] * rng.randint(0, 2)
                + words[end:]
            )
        texts[doc_id] = (
            f"{generate_text(-doc_id - 100, doc_id % 50)} {' '.join(words)} {generate_text(-99, doc_id % 3)}"
        )

    matches = collect_sorted_rows(
        find_contamination(
            create_documents_df(spark, texts), create_benchmark_df(spark, items), rule
        )
    )
    scores = brute_force.compute_contamination_scores(texts, items, rule.shingle_words)
    expected = {
        pair: score for pair, score in scores.items() if score >= rule.threshold
    }
    assert expected and {row[:2]: row[-1] for row in matches} == pytest.approx(expected)


def test_items_shorter_than_a_shingle_require_full_match(spark):
    # The benchmark items are synthetic.
    items = {
        1: "Kalo",
        2: "mine suta",
        3: "天空很蓝，河水很清，山有多高？",
        4: "ri zu po vin",
        5: "?!",
        6: generate_text(6, 9),
    }
    texts = {
        1: "dar KALO, kalo",
        2: "Mine\nsuta",
        3: f"问题：{items[3]}答案",
        4: "mine suta ri zu po vin",
    }
    texts |= {5: "kalomi suta mine ri zu po dar vin ?!", 6: items[6], 7: "", 8: None}
    assert collect_sorted_rows(
        find_contamination(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        )
    ) == [
        (1, 1, 1, 1, 1.0),
        (2, 2, 0, 2, 1.0),
        (3, 3, 1, 3, 1.0),
        (4, 2, 0, 2, 1.0),
        (4, 4, 2, 4, 1.0),
        (6, 6, 0, 9, 1.0),
    ]


@pytest.mark.parametrize(
    "texts, items", [({}, {1: generate_text(1, 9)}), ({1: generate_text(1, 9)}, {})]
)
def test_no_contamination_when_either_table_is_empty(spark, texts, items):
    assert collect_sorted_rows(
        flag_contamination(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        )
    ) == [(1, False, 0, 0.0)] * len(texts)
