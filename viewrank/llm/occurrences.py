"""Find repeated text spans with a single skew-resistant shuffle.

Occurrences are equal if their ``digest`` and ``check`` match, and all but the first are *repeats*. Non-repeats that
share a ``digest`` with an unequal occurrence are *variants*. Equal occurrences may set a ``quorum``: the minimum
number of them the corpus must contain before any is marked as a repeat.

An occurrence that duplicates an earlier one in the same task is *resolved locally*: it is a repeat regardless of
other tasks. Only unresolved occurrences are shuffled by digest, so a line that appears on every page contributes one
row per task, or as many as its quorum requires. Likewise, two variants are enough to show other tasks that a digest
has several, so any further ones are resolved locally.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, struct, when

from viewrank.llm.words import slice_text_batches

OPEN, REPEAT, VARIANT = range(3)
# ``start`` and ``end`` are offsets within the document.
OCCURRENCE_DTYPE = np.dtype(
    {
        "names": [
            "digest",
            "check",
            "rank",
            "doc_id",
            "start",
            "end",
            "quorum",
            "kind",
        ],
        "formats": "i8 i8 f8 i8 i4 i4 i4 i1".split(),
    },
    align=True,
)
OCCURRENCE_SCHEMA = "digest long, check long, rank double, doc_id long, start int, end int, quorum int, kind byte"
HELD_OCCURRENCES = 1 << 18


def find_repeated_spans(
    docs: DataFrame,
    extract: Callable[[pa.RecordBatch], np.ndarray],
    with_variants: bool,
) -> DataFrame:
    """Return each document's ``repeats`` as unordered ``start``/``end`` spans. Adjacent spans may be merged.

    :param extract: returns the occurrences in a batch of ``docs``, each marked ``OPEN`` or ``REPEAT``. Occurrences
        are ordered by ``rank``, ``doc_id`` and ``start``.
    :param with_variants: also return each document's ``variants``, in the same format.
    """

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _resolve_duplicates_locally(
            map(extract, slice_text_batches(batches)), with_variants
        ):
            yield pa.record_batch({name: rows[name] for name in OCCURRENCE_DTYPE.names})

    def collect_spans(target_kind: int) -> Column:
        return collect_list(when(col("kind") == target_kind, struct("start", "end")))

    by_digest = Window.partitionBy("digest").orderBy("check", "rank", "doc_id", "start")
    by_check = Window.partitionBy("digest", "check")
    is_repeat = (lag("check").over(by_digest) == col("check")) & (
        F.count("*").over(by_check) >= col("quorum")
    )
    kind = when(col("kind") != OPEN, col("kind")).when(is_repeat, REPEAT)
    spans = [collect_spans(REPEAT).alias("repeats")]
    if with_variants:
        full_window = by_digest.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        kind = kind.when(
            F.min("check").over(full_window) != F.max("check").over(full_window),
            VARIANT,
        )
        spans.append(collect_spans(VARIANT).alias("variants"))
    # Sort for determinism: a retried task must resolve the same occurrences and send them to the same partitions.
    occurrences = docs.sortWithinPartitions("doc_id").mapInArrow(
        emit_occurrences, OCCURRENCE_SCHEMA
    )
    return (
        occurrences.withColumn("kind", kind)
        .where(col("kind").isNotNull())
        .groupBy("doc_id")
        .agg(*spans)
    )


def _resolve_duplicates_locally(
    batches: Iterable[np.ndarray], with_variants: bool
) -> Iterator[np.ndarray]:
    """Resolve occurrences map-side where possible. Unresolved rows stay buffered while their digest keeps recurring."""
    pending = np.empty(0, OCCURRENCE_DTYPE)
    for batch in _coalesce_batches(batches):
        rows = np.concatenate([pending, batch])
        digest, kind = rows["digest"], rows["kind"]
        duplicate_idx = np.flatnonzero(_is_duplicated(digest) & (kind == OPEN))
        sort_keys = [
            rows[name][duplicate_idx]
            for name in ("start", "doc_id", "rank", "check", "digest")
        ]
        order = duplicate_idx[np.lexsort(sort_keys)]
        positions = np.arange(len(order))
        group_starts = np.arange(len(order))
        group_starts[1:][
            (np.diff(digest[order]) == 0) & (np.diff(rows["check"][order]) == 0)
        ] = 0
        rank_in_group = positions - np.maximum.accumulate(group_starts)
        kind[order[rank_in_group >= np.maximum(rows["quorum"][order], 1)]] = REPEAT
        if with_variants:
            order = order[kind[order] == OPEN]
            kind[order[2:][digest[order[2:]] == digest[order[:-2]]]] = VARIANT
        pending = rows[duplicate_idx[kind[duplicate_idx] == OPEN]]
        is_unique = kind == OPEN
        is_unique[duplicate_idx] = False
        yield from (
            _merge_adjacent_spans(rows[kind == REPEAT]),
            _merge_adjacent_spans(rows[kind == VARIANT]),
            rows[is_unique],
        )
    yield pending


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for rows in batches:
        buffer.append(rows)
        count += len(rows)
        if count >= HELD_OCCURRENCES:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _merge_adjacent_spans(rows: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping resolved spans, and re-key them by document and offset to avoid shuffle skew."""
    prev, curr = rows[:-1], rows[1:]
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (
        (curr["doc_id"] != prev["doc_id"])
        | (curr["start"] < prev["start"])
        | (curr["start"] > prev["end"])
    )
    spans = rows[is_span_start]
    spans["end"] = np.maximum.reduceat(rows["end"], np.flatnonzero(is_span_start))
    spans["digest"], spans["check"] = spans["doc_id"], spans["start"]
    return spans
