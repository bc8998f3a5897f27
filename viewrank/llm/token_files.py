"""Store token ids in Parquet list columns, laid out for selective reads.

The files contain ``doc_id``, ``n_tokens`` and ``token_ids``, in ascending ``doc_id`` order within and across files.
A filter on ``doc_id`` therefore prunes row groups by their statistics and pages by the page index, and selecting
only the first two columns reads no token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from viewrank.llm.arrays import Ragged
from viewrank.llm.documents import select_document_texts
from viewrank.llm.jobs import with_exclusive_prefix_sum
from viewrank.llm.tokenization import Vocabulary, broadcast_encoder
from viewrank.llm.words import slice_text_batches

TOKEN_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class FileLayout:
    """Parquet settings for token files. A document never spans pages, so a long one can exceed the page size.

    :param encoding: ``dictionary`` bit-packs indices into each row group's dictionary of token ids, and ``delta``
        bit-packs the differences between consecutive ids.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 1024
    compression: str = "snappy"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integers that are not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    layout: FileLayout = FileLayout(),
) -> None:
    """Tokenize every document, append the end token and write the ids to ``path``, which must not exist.

    A null or empty text is stored as just the end token; see :mod:`viewrank.llm` for other edge cases. Texts
    are sorted before tokenization because they are smaller than their token ids.
    """
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids = encoder.get().encode(batch["text"])
            token_lists = Ragged(
                token_ids.values.view(np.int32), token_ids.offsets
            ).to_lists()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_ids.lengths(),
                    "token_ids": token_lists,
                }
            )

    sorted_df = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_df.mapInArrow(encode, TOKEN_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the tokenized documents, with support for ``doc_id`` predicate pushdown and column pruning."""
    return spark.read.schema(TOKEN_SCHEMA).parquet(path)


def build_token_index(tokens_df: DataFrame) -> DataFrame:
    """Return each document's ``n_tokens`` and ``start`` offset in the global token stream. No token ids are read."""
    return with_exclusive_prefix_sum(
        tokens_df.select("doc_id", "n_tokens"), "start", col("n_tokens"), "doc_id"
    )


def read_token_range(
    tokens_df: DataFrame, index_df: DataFrame, start: int, end: int
) -> DataFrame:
    """Read the range ``[start, end)`` of the token stream as rows of ``doc_id``, ``start`` and ``token_ids``.

    Only the pages of documents that overlap the range are read.
    """
    overlap_start = greatest("start", lit(start))
    overlap_length = least(col("start") + col("n_tokens"), lit(end)) - overlap_start
    overlapping_df = index_df.where(overlap_length > 0)
    min_doc_id, max_doc_id = overlapping_df.agg(
        F.min("doc_id"), F.max("doc_id")
    ).first()
    docs = tokens_df.where(col("doc_id").between(min_doc_id, max_doc_id)).select(
        "doc_id", "token_ids"
    )
    token_ids = F.slice(
        "token_ids",
        (overlap_start - col("start") + 1).cast("int"),
        overlap_length.cast("int"),
    )
    return docs.join(overlapping_df, "doc_id").select(
        "doc_id", overlap_start.alias("start"), token_ids.alias("token_ids")
    )
