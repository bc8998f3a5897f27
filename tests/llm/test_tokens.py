"""Round-trip tests for token encoding, packing and storage, checked exactly against the tokenizer library."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    create_dirty_documents_df,
)
from tests.support import (
    list_parquet_files,
    get_physical_plan,
    records,
    collect_sorted_rows,
)
from viewrank.llm import packing, tokenization
from viewrank.llm.packing import (
    assemble_sequences,
    fill_gaps,
    pack_by_sum_of_squares,
    pack_documents,
)
from viewrank.llm.queries import PACKING_VOCABULARY, STORAGE_VOCABULARY
from viewrank.llm.token_files import (
    FileLayout,
    read_token_files,
    read_token_range,
    build_token_index,
    write_token_files,
)
from viewrank.llm.tokenization import Encoder

TEXTS = dict(
    sorted(
        (
            {doc_id: generate_text(doc_id, doc_id * 7 % 150) for doc_id in range(300)}
            | EDGE_CASE_TEXTS
        ).items()
    )
)
FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　.,'!aZé語Σ7́", "'s", "the", "<|endoftext|>", "<"]


def load_reference_tokenizer(vocabulary):
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.file)
    )


def reference_token_ids(tokenizer, text, eos_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


@cache
def expected_ids(vocabulary):
    tokenizer = load_reference_tokenizer(vocabulary)
    return {
        doc_id: reference_token_ids(tokenizer, text, vocabulary.end_id)
        for doc_id, text in TEXTS.items()
    }


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, STORAGE_VOCABULARY])
def test_chunked_encoding_with_small_cache_matches_reference_tokenizer(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(tokenization, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokenization, "CACHE_IDS", 500)
    tokenizer = load_reference_tokenizer(vocabulary)
    encoder = Encoder(tokenizer, vocabulary)

    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
        )
    )
    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    def assert_matches_reference(texts):
        actual = [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string())).rows()
        ]
        assert actual == [
            reference_token_ids(tokenizer, text, vocabulary.end_id) for text in texts
        ]

    assert_matches_reference()


def test_text_is_not_split_when_tokenizer_adds_prefix_space():
    tokenizer = load_reference_tokenizer(STORAGE_VOCABULARY)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoded = Encoder(tokenizer, STORAGE_VOCABULARY).encode(pa.array(["one.\ntwo"]))
    assert encoded.values.tolist() == reference_token_ids(tokenizer, "one.\ntwo", 0)


def test_each_placement_minimizes_sum_of_squares():
    capacity = 12
    lengths = random.Random(1).choices(range(1, 30), k=150)

    def sum_of_squares(levels):
        return sum(
            count**2 for level, count in Counter(levels).items() if 0 < level < capacity
        )

    fill_levels = []
    for num_placed, length in enumerate(lengths, 1):
        size = length % capacity
        candidates = [
            [*fill_levels[:i], level + size, *fill_levels[i + 1 :]]
            for i, level in enumerate([*fill_levels, 0])
        ]
        fill_levels = [
            sum(segment.length for segment in window)
            for window in pack_by_sum_of_squares(lengths[:num_placed], capacity)
        ]
        assert sum_of_squares(fill_levels) == min(
            sum_of_squares(levels) for levels in candidates if max(levels) <= capacity
        )


def test_gap_filling_stops_at_padding_target():
    windows = pack_by_sum_of_squares([60] * 100, 100)
    assert [len(fill_gaps(windows, 100, padding)) for padding in (1, 0.4, 0.25, 0)] == [
        100,
        100,
        80,
        60,
    ]


def test_packs_every_token_exactly_once_with_low_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_BYTES", 300_000)
    segments_df = pack_documents(
        create_dirty_documents_df(spark, TEXTS), PACKING_VOCABULARY, window_tokens=256
    ).cache()
    rows = records(segments_df)
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for groups, key_col, offset_col in (
        (by_document, "doc_id", "start"),
        (by_sequence, "sequence_id", "offset"),
    ):
        for row in sorted(rows, key=lambda row: row[offset_col]):
            assert (
                row[offset_col] == len(groups[row[key_col]])
                and 0 < row["length"] == len(row["token_ids"]) // 4
            )
            groups[row[key_col]] += np.frombuffer(row["token_ids"], "<u4").tolist()
    assert by_document == expected_ids(PACKING_VOCABULARY)
    assert all(row["doc_tokens"] == len(by_document[row["doc_id"]]) for row in rows)
    assert (
        max(map(len, by_sequence.values())) == 256
        and np.mean([*map(len, by_sequence.values())]) > 0.985 * 256
    )
    assert len({sequence_id >> 32 for sequence_id in by_sequence}) > 1

    sequences = collect_sorted_rows(
        assemble_sequences(segments_df, 256, pad_id=7), "sequence_id", "token_ids"
    )
    padded = {
        sequence_id: (ids + [7] * 256)[:256] for sequence_id, ids in by_sequence.items()
    }
    assert {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in sequences
    } == padded
    segments_df.unpersist()


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_match_layout_and_support_range_reads(
    spark, tmp_path, encoding, stored_as
):
    path = str(tmp_path / "tokens")
    expected = expected_ids(STORAGE_VOCABULARY)
    layout = FileLayout(encoding, row_group_bytes=20_000, page_bytes=4_000)
    write_token_files(
        create_dirty_documents_df(spark, TEXTS), path, STORAGE_VOCABULARY, layout
    )

    files = [pq.ParquetFile(file) for file in list_parquet_files(path)]
    in_file_order = [
        (row["doc_id"], row["token_ids"])
        for file in files
        for row in file.read().to_pylist()
    ]
    assert in_file_order == list(expected.items())
    column_chunks = [
        file.metadata.row_group(i).column(2)
        for file in files
        for i in range(file.num_row_groups)
    ]
    assert len(column_chunks) > len(files) and stored_as in column_chunks[0].encodings
    assert all(
        chunk.has_offset_index and chunk.has_column_index for chunk in column_chunks
    )

    tokens_df = read_token_files(spark, path)
    index_df = build_token_index(tokens_df)
    assert [row["start"] for row in collect_by_doc_id(index_df).values()] == [
        0,
        *accumulate(map(len, expected.values())),
    ][:-1]
    range_df = read_token_range(tokens_df, index_df, 1_000, 3_000)
    all_tokens = [token for ids in expected.values() for token in ids]
    assert [
        token for *_, ids in collect_sorted_rows(range_df) for token in ids
    ] == all_tokens[1_000:3_000]
    assert "GreaterThanOrEqual(doc_id" in get_physical_plan(range_df)
    assert read_token_range(
        tokens_df, index_df, len(all_tokens), len(all_tokens) + 5
    ).isEmpty()


def test_empty_input_produces_no_segments_or_stored_tokens(spark, tmp_path):
    assert pack_documents(create_documents_df(spark, {}), PACKING_VOCABULARY).isEmpty()
    write_token_files(
        create_documents_df(spark, {}), f"{tmp_path}/tokens", STORAGE_VOCABULARY
    )
    assert build_token_index(read_token_files(spark, f"{tmp_path}/tokens")).isEmpty()
