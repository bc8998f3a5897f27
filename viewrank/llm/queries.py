"""Corpus queries over a folder containing the ``documents``, ``labels`` and ``benchmark`` tables."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, lit, zeroifnull

from viewrank.llm.arrays import Ragged
from viewrank.llm.context_tree import score_by_context_tree
from viewrank.llm.decontamination import flag_contamination
from viewrank.llm.documents import select_document_texts, assign_fold
from viewrank.llm.minhash import MinHashConfig
from viewrank.llm.near_duplicates import near_duplicate_groups
from viewrank.llm.packing import pack_documents
from viewrank.llm.repeats import remove_repeats
from viewrank.llm.sharding import assign_shards
from viewrank.llm.token_files import (
    read_token_files,
    build_token_index,
    write_token_files,
)
from viewrank.llm.tokenization import Vocabulary
from viewrank.llm.toxicity import fit_toxicity, score_toxicity
from viewrank.llm.unigrams import score_by_unigrams
from viewrank.storage import scratch_folder

NUM_FOLDS = 5
NUM_SHARDS = 8
PACKING_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=2)
STORAGE_VOCABULARY = Vocabulary("byte_bpe_50k.json", end_id=0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have at least 80% Jaccard similarity."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), MinHashConfig(shingle_words=2)
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and passages, returning each document's remaining text and removed ranges."""
    return remove_repeats(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of eight size-balanced shards with a checksum per text. Identical texts share a shard.

    ``grown_shard`` is always null because adding a shard recomputes all assignments.
    """
    docs = read_table(spark, folder, "documents")
    checksums_df = select_document_texts(docs).select(
        "doc_id", zeroifnull(crc32("text")).alias("text_crc32")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    manifest_df = assign_shards(docs, NUM_SHARDS).join(checksums_df, "doc_id")
    return manifest_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "tokens",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and token id checksum."""
    chunks_df = pack_documents(
        read_table(spark, folder, "documents"), PACKING_VOCABULARY
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding the first fold's labels out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(NUM_FOLDS) == 0
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "gain"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every document's context-tree ``score`` and unigram ``base_score``, with the second fold held out."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(NUM_FOLDS) == 1
    baseline_df = score_by_unigrams(docs, ~held_out).withColumnRenamed(
        "score", "base_score"
    )
    scores_df = baseline_df.join(score_by_context_tree(docs, ~held_out), "doc_id")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to scratch space, and read back each document's offset, length and checksum."""
    path = (scratch_folder(spark, "tokens") / "files").path
    write_token_files(read_table(spark, folder, "documents"), path, STORAGE_VOCABULARY)

    @arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(np.asarray(row, "<i4"))
                for row in Ragged.from_lists(token_ids).rows()
            ],
            pa.int64(),
        )

    tokens_df = read_token_files(spark, path)
    index_df = build_token_index(tokens_df).join(
        tokens_df.select("doc_id", checksum("token_ids").alias("ids_crc32")), "doc_id"
    )
    return index_df.select("doc_id", "start", "n_tokens", "ids_crc32")
