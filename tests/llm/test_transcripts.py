"""Tests for transcript parsing: standard speaker markers, held-out accuracy and Viterbi against brute force.

All chat turns in this module are synthetic.
"""

import random
from itertools import product

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)
from tests.support import records
from viewrank.llm.transcripts import (
    START_STATE,
    NUM_STATES,
    fit_speaker_model,
    parse_transcripts,
    viterbi,
)

EXAMPLE_SCHEMA = (
    "doc_id long, text string, openings array<struct<line: int, role: string>>"
)


def example(seed):
    """Generate a labelled transcript of short questions and longer answers, with non-standard or missing speaker names."""
    rng = random.Random(seed)
    lines = []
    turn_starts = []
    for role, speaker in [("user", "Visitor"), ("assistant", "Desk")] * rng.randint(
        1, 4
    ):
        turn_lines = (
            [f"{generate_text(rng.random(), 4)}?"]
            if role == "user"
            else [f"{generate_text(seed, 20)}."] * rng.randint(1, 3)
        )
        turn_starts.append((len(lines), role))
        lines += [
            f"{speaker}: {turn_lines[0]}" if rng.random() < 0.7 else turn_lines[0],
            *turn_lines[1:],
        ]
        lines += (
            [f"Note: {generate_text(seed, 20)}."]
            if role == "assistant" and rng.random() < 0.3
            else []
        )
    return seed, "\n".join(lines), turn_starts


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    for num_lines in (1, 2, 3, 4, 4, 4):
        transitions, emissions = rng.normal(
            size=(NUM_STATES + 1, NUM_STATES)
        ), rng.normal(size=(num_lines, NUM_STATES))
        scores = {
            path: transitions[[START_STATE, *path[:-1]], path].sum()
            + emissions[range(num_lines), path].sum()
            for path in product(range(NUM_STATES), repeat=num_lines)
        }
        assert tuple(viterbi(transitions, emissions)) == max(scores, key=scores.get)


def test_parses_standard_markers_without_training(spark):
    texts = {
        1: "System: Be brief.\r\nHuman: Hi\nthere\n\n**AI:** Hello <|im_end|>",
        2: "[10:02] <ann> is it on?\n[10:03] <bob> yes\nsee http://example.com\n### User:\nthanks",
    }
    parsed = collect_by_doc_id(
        parse_transcripts(create_documents_df(spark, texts), fit_speaker_model())
    )
    assert parsed[1]["rendered"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user\nHi\nthere<|im_end|>\n"
        "<|im_start|>assistant\nHello < |im_end|><|im_end|>\n"
    )
    assert [tuple(turn.values()) for turn in parsed[2]["turns"]] == [
        (0, "user", "ann", "is it on?"),
        (1, "assistant", "bob", "yes\nsee http://example.com"),
        (3, "user", "User", "thanks"),
    ]


def test_trained_model_recovers_unmarked_turns_and_ignores_false_markers(spark):
    edge_cases = [
        (None, None, None),
        (-1, "text", []),
        (-2, "a\nb\nc", [(1, None), (2, "tool"), (None, "user")]),
    ]
    model = fit_speaker_model(
        spark.createDataFrame([*map(example, range(200)), *edge_cases], EXAMPLE_SCHEMA)
    )
    parsed = records(
        parse_transcripts(
            spark.createDataFrame(map(example, range(200, 300)), EXAMPLE_SCHEMA), model
        )
    )
    turn_starts = [
        [{"line": turn["line"], "role": turn["role"]} for turn in row["turns"]]
        for row in parsed
    ]
    assert (
        np.mean(
            [
                predicted == row["openings"]
                for predicted, row in zip(turn_starts, parsed)
            ]
        )
        >= 0.95
    )


def test_preserves_edge_case_rows_and_their_content(spark):
    model = fit_speaker_model(spark.createDataFrame([], EXAMPLE_SCHEMA))
    docs_df = create_dirty_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "1 AS turns", "2 AS lines"
    )
    parsed = records(parse_transcripts(docs_df, model))
    assert len(parsed) == docs_df.count() and list(parsed[0]) == [
        *docs_df.drop("turns").columns,
        "turns",
        "rendered",
    ]
    for row in parsed:
        assert [word for turn in row["turns"] for word in turn["content"].split()] == (
            row["text"] or ""
        ).split()
        assert bool(row["rendered"]) == bool(row["turns"])
    assert parse_transcripts(create_documents_df(spark, {}), model).isEmpty()
