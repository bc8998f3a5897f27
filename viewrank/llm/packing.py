"""Pack documents into training sequences using sum-of-squares bin packing.

Documents are hash-partitioned by id into partitions of bounded size (the ``lane`` column), each encoded and packed
by one task. A document fills as many full context windows as it can. The remainder is placed, as one chunk, at the
fill level that minimizes the sum of squared counts of partially filled windows (Csirik et al., "On the
sum-of-squares algorithm for bin packing", 2006). The algorithm keeps gaps of every size available, so some remain
unused at the end of a partition. The least-filled windows are then split to fill the largest gaps, until the padding
is within bounds.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    rpad,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from viewrank.llm.documents import select_document_texts
from viewrank.llm.jobs import release_free_memory
from viewrank.llm.tokenization import Vocabulary, broadcast_encoder
from viewrank.llm.words import slice_text_batches

# Target average partition size. Each document adds a fixed overhead to its text size, which also bounds the row count.
LANE_BYTES = 12 << 20
DOCUMENT_BYTES = 256
WINDOWS_PER_BATCH = 64
ID_BYTES = 4
PLACEMENT_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]


class DocumentChunk(NamedTuple):
    """A span of ``length`` tokens beginning at ``start``; ``document`` is the document's index in its partition."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window_tokens: int = 4096,
    max_padding: float = 0.01,
) -> DataFrame:
    """Encode documents and pack them into sequences of at most ``window_tokens`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, but not consecutive across partitions), ``offset`` in the sequence, and ``token_ids`` as
    little-endian unsigned 32-bit integers. Every token belongs to exactly one chunk. A null or empty text yields one
    chunk containing the end-of-document token; see :mod:`viewrank.llm` for other edge cases.

    :param max_padding: the maximum fraction of padding per partition; padding totaling less than one window is
        always allowed. If set to 1, only documents longer than a window are split.
    """
    if window_tokens < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "window_tokens must be positive and max_padding between 0 and 1"
        )
    total_bytes = docs.agg(
        F.sum(zeroifnull(octet_length("text")) + DOCUMENT_BYTES)
    ).first()[0]
    num_partitions = math.ceil((total_bytes or 1) / LANE_BYTES)
    keyed_docs = select_document_texts(docs).withColumn(
        "lane", pmod(xxhash64("doc_id"), lit(num_partitions)).cast("int")
    )
    encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def pack_partition(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoded_docs = []
        for batch in slice_text_batches(batches):
            encoded_docs.extend(
                zip(
                    batch["doc_id"].to_pylist(),
                    encoder.get().encode(batch["text"]).rows(),
                )
            )
        release_free_memory()
        encoded_docs.sort(key=itemgetter(0))
        windows = pack_by_sum_of_squares(
            (len(token_ids) for _, token_ids in encoded_docs), window_tokens
        )
        yield from _iter_chunk_batches(
            fill_gaps(windows, window_tokens, max_padding),
            encoded_docs,
            key[0].as_py() << 32,
        )

    schema = (
        ", ".join(f"{name} long" for name in PLACEMENT_COLUMNS) + ", token_ids binary"
    )
    return (
        keyed_docs.repartitionById(num_partitions, "lane")
        .groupBy("lane")
        .applyInArrow(pack_partition, schema)
    )


def assemble_sequences(chunks: DataFrame, window_tokens: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with padded ``token_ids`` and its chunks' ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks = array_sort(
        collect_list(
            struct("offset", "doc_id", "length", F.hex("token_ids").alias("ids"))
        )
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            rpad(
                unhex(array_join("parts.ids", "")), window_tokens * ID_BYTES, padding
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def pack_by_sum_of_squares(
    lengths: Iterable[int], capacity: int
) -> list[list[DocumentChunk]]:
    """Pack documents of the given ``lengths`` in input order and return the chunks in each window."""
    windows = []
    open_windows_by_level = defaultdict(list)
    level_counts = np.zeros(capacity + 1, np.int32)
    for doc_index, length in enumerate(lengths):
        num_full_windows, remainder = divmod(length, capacity)
        windows.extend(
            [DocumentChunk(doc_index, i * capacity, capacity)]
            for i in range(num_full_windows)
        )
        if not remainder:
            continue
        level = _best_level(level_counts, remainder)
        if level:
            window = open_windows_by_level[level].pop()
            level_counts[level] -= 1
        else:
            windows.append(window := [])
        window.append(DocumentChunk(doc_index, length - remainder, remainder))
        if level + remainder < capacity:
            open_windows_by_level[level + remainder].append(window)
            level_counts[level + remainder] += 1
    return windows


def _best_level(level_counts: np.ndarray, size: int) -> int:
    """Return the highest fill level at which a chunk minimizes the sum of squared counts; 0 means a new window."""
    source_counts = level_counts[:-size]
    target_counts = level_counts[size:]
    cost_delta = 2 * (target_counts - source_counts) + 2
    # Empty and full windows are not counted.
    cost_delta[0] -= 1
    cost_delta[-1] -= 1
    cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def fill_gaps(
    windows: list[list[DocumentChunk]], capacity: int, max_padding: float
) -> list[list[DocumentChunk]]:
    """Redistribute the least-filled windows into the largest gaps of the others until padding is within bounds."""
    fill_levels = [sum(chunk.length for chunk in window) for window in windows]
    min_windows = sum(fill_levels) / capacity
    num_excess = 0
    while (
        len(windows) - num_excess - 1 >= min_windows
        and (len(windows) - num_excess) * (1 - max_padding) > min_windows
    ):
        num_excess += 1
    indices_by_fill = sorted(range(len(windows)), key=fill_levels.__getitem__)
    pending_chunks = [
        chunk for index in indices_by_fill[:num_excess] for chunk in windows[index]
    ]
    target_windows = {
        index: list(windows[index]) for index in indices_by_fill[num_excess:]
    }
    for index, window in target_windows.items():
        gap = capacity - fill_levels[index]
        while pending_chunks and gap:
            doc_index, start, length = pending_chunks.pop()
            if length > gap:
                pending_chunks.append(
                    DocumentChunk(doc_index, start + gap, length - gap)
                )
            window.append(DocumentChunk(doc_index, start, min(length, gap)))
            gap -= window[-1].length
    return [target_windows[index] for index in sorted(target_windows)]


def _iter_chunk_batches(
    windows: list[list[DocumentChunk]],
    encoded_docs: list[tuple[int, np.ndarray]],
    base_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch_start in range(0, len(windows), WINDOWS_PER_BATCH):
        rows = []
        for sequence_id, window in enumerate(
            windows[batch_start : batch_start + WINDOWS_PER_BATCH],
            base_id + batch_start,
        ):
            offset = 0
            for doc_index, start, length in window:
                doc_id, token_ids = encoded_docs[doc_index]
                token_bytes = token_ids[start : start + length].tobytes()
                rows.append(
                    (
                        doc_id,
                        start,
                        length,
                        len(token_ids),
                        sequence_id,
                        offset,
                        token_bytes,
                    )
                )
                offset += length
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)],
            [*PLACEMENT_COLUMNS, "token_ids"],
        )
