"""Count keys extracted from texts, and sum lookup table values over each text's keys.

A key is a 64-bit integer that represents a feature such as a word or byte n-gram. Neither operation requires the
key table to fit on a single machine.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length

from viewrank.llm.arrays import Ragged
from viewrank.llm.jobs import WorkerCachedBroadcast
from viewrank.llm.words import slice_text_batches
from viewrank.operators.lookup import lookup_join
from viewrank.storage import materialize

KeyExtractor = Callable[[pa.Array], Ragged]

# Buffered row limit. Above it, a task merges its partial counts and flushes them if over half the limit remains.
HELD_COUNTS = 1 << 20
# Maximum number of keys to broadcast.
FREQUENT_KEYS = 1 << 20


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count occurrences of each ``key`` in all texts (``uses``) and in texts where ``training`` is true (``count``)."""

    def count_batch(batch: pa.RecordBatch, is_training: bool) -> pa.Table:
        texts = batch["text"].filter(
            batch["training"].to_numpy(zero_copy_only=False) == is_training
        )
        keys, counts = np.unique(
            extract_keys(texts).values.view(np.int64), return_counts=True
        )
        return pa.table({"key": keys, "uses": counts, "count": counts * is_training})

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        by_key = pa.concat_tables(tables).group_by("key", use_threads=False)
        return by_key.aggregate([("uses", "sum"), ("count", "sum")]).rename_columns(
            tables[0].column_names
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in slice_text_batches(batches):
            buffered += [count_batch(batch, True), count_batch(batch, False)]
            if sum(map(len, buffered)) > HELD_COUNTS:
                buffered = [merge_counts(buffered)]
                if len(buffered[0]) > HELD_COUNTS // 2:
                    yield from buffered.pop().to_batches()
        if buffered:
            yield from merge_counts(buffered).to_batches()

    partial_counts = docs.select("text", "training").mapInArrow(
        count_partition, "key long, uses long, count long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_over_keys(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    value_cols: Sequence[str],
) -> DataFrame:
    """Count each document's keys as ``n_keys`` and sum their ``value_cols`` from a materialized lookup ``table``.

    The most frequent keys by ``uses`` are broadcast and looked up map-side. Only the remaining rare keys are
    shuffled for the join, which avoids skew from hot keys. Keys missing from the table add nothing to the sums.
    """
    min_frequency = _broadcast_frequency_threshold(table)
    frequent = (
        table.where(col("uses") >= min_frequency).select("key", *value_cols).toArrow()
    )
    columns = {name: frequent[name].to_numpy() for name in frequent.column_names}
    lookup = WorkerCachedBroadcast(
        docs.sparkSession, columns, lambda data: (pd.Index(data["key"]), data)
    )

    def sum_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            index, lookup_columns = lookup.get()
            keys = extract_keys(batch["text"])
            keys = Ragged(keys.values.view(np.int64), keys.offsets)
            positions = Ragged(index.get_indexer(keys.values), keys.offsets)
            matched = positions.where(positions.values >= 0)
            sums = {
                name: matched.row_sums(lookup_columns[name][matched.values])
                for name in value_cols
            }
            rare_keys = keys.where(positions.values < 0).to_lists()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_keys": keys.lengths(),
                    "rare": rare_keys,
                    **sums,
                }
            )

    schema = ", ".join(
        [
            "doc_id long, n_keys long, rare array<long>",
            *(f"{name} double" for name in value_cols),
        ]
    )
    partial_sums = materialize(
        docs.select("doc_id", "text").mapInArrow(sum_frequent_keys, schema)
    )
    rare_keys = partial_sums.select("doc_id", explode("rare").alias("key"))
    rare_values = lookup_join(
        rare_keys,
        table.where(col("uses") < min_frequency).select("key", *value_cols),
        ["key"],
    )
    terms = partial_sums.drop("rare").unionByName(
        rare_values.drop("key"), allowMissingColumns=True
    )
    return terms.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ["n_keys", *value_cols])
    )


def _broadcast_frequency_threshold(table: DataFrame) -> int:
    """Return the smallest power-of-two ``uses`` threshold that selects at most ``FREQUENT_KEYS`` keys."""
    num_keys = 0
    for bit_length, count in sorted(
        table.groupBy(length(F.bin("uses"))).count().collect(), reverse=True
    ):
        num_keys += count
        if num_keys > FREQUENT_KEYS:
            return 1 << bit_length
    return 1
