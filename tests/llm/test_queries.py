"""Test the queries on a dataset directory against reference SQL, the source texts and the tokenizer library."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from duckdb import connect

from tests.llm import brute_force
from tests.llm.corpus import collect_by_doc_id
from tests.llm.test_tokens import reference_token_ids, load_reference_tokenizer
from tests.support import (
    assert_stable_under_shuffle_retry,
    records,
    collect_sorted_rows,
)
from viewrank.llm import queries
from viewrank.llm.queries_sql import NEAR_DUPLICATE_GROUPS


@pytest.fixture(scope="module")
def texts(small_site):
    table = pq.read_table(f"{small_site}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def encode_texts(texts, vocabulary):
    tokenizer = load_reference_tokenizer(vocabulary)
    return {
        doc_id: np.array(reference_token_ids(tokenizer, text, vocabulary.end_id), "<u4")
        for doc_id, text in texts.items()
    }


def expected_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def test_near_duplicates_match_reference_sql(spark, small_site):
    with connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{small_site}/documents.parquet")
        )
        expected = sorted(connection.execute(NEAR_DUPLICATE_GROUPS).fetchall())
    assert not all(is_kept for *_, is_kept in expected)
    assert collect_sorted_rows(queries.near_duplicates(spark, small_site)) == expected


def test_shard_manifest_has_checksum_for_every_document(spark, small_site, texts):
    actual = collect_sorted_rows(
        queries.balanced_shards(spark, small_site), "doc_id", "text_crc32"
    )
    assert actual == [
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()
    ]


def test_packed_chunk_checksums_match_token_ids(spark, small_site, texts):
    tokens_by_doc = encode_texts(texts, queries.PACKING_VOCABULARY)
    packed_lengths = Counter()
    for chunk in records(queries.packed_sequences(spark, small_site)):
        assert chunk["ids_crc32"] == zlib.crc32(
            tokens_by_doc[chunk["doc_id"]][chunk["start"] :][: chunk["length"]]
        )
        packed_lengths[chunk["doc_id"]] += chunk["length"]
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_stored_tokens_are_read_back_in_order(spark, small_site, texts):
    expected, start = [], 0
    for doc_id, token_ids in encode_texts(texts, queries.STORAGE_VOCABULARY).items():
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert collect_sorted_rows(queries.stored_tokens(spark, small_site)) == expected


def test_toxicity_model_beats_majority_class_baseline_on_held_out_documents(
    spark, larger_site
):
    actual = collect_by_doc_id(queries.toxicity_scores(spark, larger_site))
    assert all(
        row["held_out"] == (expected_fold(doc_id) == 0)
        for doc_id, row in actual.items()
    )
    labels = [
        row
        for row in pq.read_table(f"{larger_site}/labels.parquet").to_pylist()
        if expected_fold(row["doc_id"]) == 0
    ]
    num_errors = sum(
        actual[row["doc_id"]]["predicted"] != row["toxic"] for row in labels
    )
    assert num_errors < sum(row["toxic"] for row in labels)


def test_language_model_training_excludes_held_out_fold(spark, small_site, texts):
    actual = collect_by_doc_id(queries.language_model_scores(spark, small_site))
    train_tokens = sum(
        len(brute_force.words(text)) + 1
        for doc_id, text in texts.items()
        if expected_fold(doc_id) != 1
    )
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert (
            row["held_out"] == (expected_fold(doc_id) == 1)
            and row["train_tokens"] == train_tokens
        )
        assert row["held_out"] or row["n_known"] == row["n_tokens"]
    assert (
        np.median([row["bits_per_byte"] for row in actual.values() if row["held_out"]])
        < 3
    )


@pytest.mark.parametrize(
    "query", [queries.texts_without_repeats, queries.packed_sequences]
)
def test_unmaterialized_results_are_stable_under_shuffle_retry(
    spark, small_site, as_if_huge, query
):
    assert_stable_under_shuffle_retry(query(spark, small_site))
