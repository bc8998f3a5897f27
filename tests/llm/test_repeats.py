"""Test substring deduplication against a sequential reference implementation."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)
from tests.support import get_physical_plan
from viewrank.llm import occurrences, words
from viewrank.llm.repeats import SubstringDedupConfig, remove_repeats

FOOTER = "Évery page ends with this line."


def generate_texts_with_repeats():
    """Generate documents from repeated passages whose lengths are close to the deduplication thresholds."""
    rng = random.Random(1)
    passages = [
        FOOTER,
        FOOTER.upper().replace(" ", " \t"),
        "Too short.",
        "la " * 52,
        "tick tock " * 40,
    ]
    passages += [generate_text(length, length) for length in (5, 49, 50, 51, 130)]
    texts = {}
    for doc_id in range(80):
        parts = [
            rng.choice([*passages, *[generate_text(rng.random(), 20)] * 6])
            for _ in range(rng.randint(1, 5))
        ]
        texts[doc_id] = "".join(
            part + rng.choice([" ", " ", "\n", "\n \n", "\r\n"]) for part in parts
        )
    return dict(sorted((texts | EDGE_CASE_TEXTS).items()))


@pytest.mark.parametrize(
    "rule, separator",
    [
        (SubstringDedupConfig(), r"\n"),
        (SubstringDedupConfig("paragraph", passage_words=None), r"\n[ \t-\r]*\n"),
        (SubstringDedupConfig("line", 1, 7), r"\n"),
    ],
)
def test_keeps_only_first_occurrence(spark, monkeypatch, rule, separator):
    monkeypatch.setattr(words, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(occurrences, "HELD_OCCURRENCES", 50)
    texts = generate_texts_with_repeats()
    actual = collect_by_doc_id(
        remove_repeats(create_dirty_documents_df(spark, texts), rule)
    )
    expected = brute_force.deduplicate_words(
        texts, separator, rule.min_unit_bytes, rule.passage_words
    )
    assert {
        doc_id: brute_force.WORD_PATTERN.findall(row["text"] or "")
        for doc_id, row in actual.items()
    } == expected

    for doc_id, row in actual.items():
        text = texts[doc_id]
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert row["text"] == text and row["removed_chars"] == len(
            texts[doc_id] or ""
        ) - len(text or "")


@pytest.mark.parametrize("passage_words", [1, 9])
def test_removes_all_duplicates_when_anchors_occur_in_many_distinct_spans(
    spark, monkeypatch, passage_words
):
    monkeypatch.setattr(words, "SLICE_BYTES", 500)
    monkeypatch.setattr(occurrences, "HELD_OCCURRENCES", 100)
    rng = random.Random(2)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randint(0, 60)))
        for doc_id in range(200)
    }
    actual = collect_by_doc_id(
        remove_repeats(
            create_documents_df(spark, texts),
            SubstringDedupConfig(passage_words=passage_words),
        )
    )
    expected = brute_force.deduplicate_words(texts, passage=passage_words)
    assert {doc_id: row["text"].split() for doc_id, row in actual.items()} == expected


def test_local_dedup_emits_two_candidates_for_hot_anchor():
    rows = np.zeros(1_000, occurrences.OCCURRENCE_DTYPE)
    rows["digest"], rows["check"], rows["doc_id"], rows["end"] = (
        -1,
        np.arange(1_000) // 2,
        np.arange(1_000),
        1,
    )
    emitted = np.concatenate(
        list(occurrences._resolve_duplicates_locally([rows], with_variants=True))
    )
    assert (
        np.bincount(emitted["kind"]).tolist() == [2, 500, 498]
        and (emitted["digest"] == -1).sum() == 2
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplicates_short_lines_only_when_frequent(spark, partitions):
    bodies = {doc_id: generate_text(doc_id, 12) for doc_id in range(39)}
    footers = (
        ["Back to top"] * 30
        + ["Share", "SHARE", "share", "Share", "Share"]
        + ["Yes."] * 4
    )
    texts = {
        doc_id: f"{body}\n{footers[doc_id]}" for doc_id, body in bodies.items()
    } | {39: "Buy now\n" * 6}
    expected = (
        texts
        | {doc_id: bodies[doc_id] for doc_id in [*range(1, 30), *range(31, 35)]}
        | {39: "Buy now\n"}
    )
    for config in (SubstringDedupConfig(), SubstringDedupConfig(passage_words=None)):
        actual = collect_by_doc_id(
            remove_repeats(create_documents_df(spark, texts, partitions), config)
        )
        assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected


def test_local_dedup_caps_candidates_at_min_count_for_frequent_short_line():
    rows = np.zeros(1_000, occurrences.OCCURRENCE_DTYPE)
    rows["digest"], rows["doc_id"], rows["end"], rows["quorum"] = (
        -1,
        np.arange(1_000),
        1,
        5,
    )
    emitted = np.concatenate(
        list(occurrences._resolve_duplicates_locally([rows], with_variants=False))
    )
    assert (
        np.bincount(emitted["kind"]).tolist() == [5, 995]
        and (emitted["digest"] == -1).sum() == 5
    )


def test_keeps_best_ranked_occurrence_and_leaves_no_extra_newlines(spark):
    texts = {1: f"é\n{FOOTER}\n\nend", 2: f"{FOOTER}\nrest", 3: f"rest\n{FOOTER}\n"}
    texts |= {4: f"{FOOTER}\n{FOOTER}", 5: FOOTER}
    rank = when(col("doc_id") >= 4, 0)
    actual = collect_by_doc_id(
        remove_repeats(
            create_documents_df(spark, texts), rank=rank, carry=[rank.alias("rank")]
        )
    )
    assert [row["text"] for row in actual.values()] == [
        "é\n\nend",
        "rest",
        "rest\n",
        FOOTER,
        "",
    ]
    assert actual[1]["removed"] == [{"start": 1, "end": 2 + len(FOOTER)}] and actual[5][
        "carried"
    ] == {"rank": 0}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, {})).isEmpty()


def test_texts_are_shuffled_once(spark, small_site, as_if_huge):
    deduplicated_df = remove_repeats(
        spark.read.parquet(f"{small_site}/documents.parquet"), carry=["lang"]
    )
    deduplicated_df.collect()
    assert "ReusedExchange" in get_physical_plan(deduplicated_df)
