"""Hot key detection and salting to mitigate data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from viewrank.session import shuffle_partitions

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 50
# A key is hot if it would fill half of an average task. It is then salted into buckets of a quarter task each.
HOT_TASK_SHARE = 0.5
SPLIT_TASK_SHARE = 0.25


class HotKeys:
    """The hot keys detected in a sample of ``df``. They only affect partitioning, never results.

    :param max_task_rows: if the session's shuffle partitions would average more rows than this, :meth:`join`
        uses more partitions.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], max_task_rows: float = math.inf
    ) -> None:
        self._keys = list(keys)
        sample = (
            df.select(*keys)
            .sample(SAMPLE_FRACTION, seed=1)
            .select(xxhash64(*keys).alias("key"))
        )
        frequent_keys = (
            sample.rollup("key").count().where(col("count") >= MIN_SAMPLED_ROWS)
        )
        default_partitions = shuffle_partitions(df.sparkSession)
        counts = _collect_top_key_counts(frequent_keys, default_partitions)
        num_partitions = max(
            default_partitions,
            math.ceil(counts.get(None, 0) / SAMPLE_FRACTION / max_task_rows),
        )
        rows_per_task = counts.get(None, 0) / num_partitions
        self._own_tasks = (
            num_partitions if num_partitions > default_partitions else None
        )
        # More partitions lower the hot key threshold, so there may be more hot keys than were collected.
        if (
            self._own_tasks
            and len(counts) > 1
            and min(counts.values()) >= HOT_TASK_SHARE * rows_per_task
        ):
            counts = _collect_top_key_counts(frequent_keys, num_partitions)
        self._pieces = {
            key: math.ceil(count / (SPLIT_TASK_SHARE * rows_per_task))
            for key, count in counts.items()
            if key is not None and count >= HOT_TASK_SHARE * rows_per_task
        }

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def includes_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self._keys).isin(list(self._pieces))

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a ``_salt`` column that splits each hot key's rows into buckets. Null keys are salted like any other.

        The salt is derived from the input partition ID: it is stable across task retries, and unlike
        a hash of the row's values it also separates exact duplicates.
        """
        return df.withColumn("_salt", spark_partition_id() % self.piece_count())

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per ``_salt`` value that :meth:`spread` can assign to that key."""
        return df.withColumn("_salt", explode(sequence(lit(0), self.piece_count() - 1)))

    def join(self, df: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join the skewed ``df`` to a table with few rows per key, salting any hot keys."""
        if not self:
            return self._join_on(df, table, self._keys, how)
        return self._join_on(
            self.spread(df), self.replicate(table), [*self._keys, "_salt"], how
        ).drop("_salt")

    def piece_count(self) -> Column:
        """Return the number of salt buckets for a row's key: 1 unless the key is hot."""
        if not self:
            return lit(1)
        entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self._pieces.items()
        )
        return when(
            self.includes_row(), expr(f"map({entries})")[xxhash64(*self._keys)]
        ).otherwise(1)

    def _join_on(
        self, df: DataFrame, table: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self._own_tasks:
            # Repartition both sides, or Spark may reshuffle the rows into an aggregated table's fewer partitions.
            df = df.repartition(self._own_tasks, *keys)
            table = table.repartition(self._own_tasks, *keys)
        return df.join(table, keys, how)


def _collect_top_key_counts(
    frequent_keys: DataFrame, num_partitions: int
) -> dict[int | None, int]:
    """Collect the grand total (keyed by None) and the counts of as many keys as can be hot with ``num_partitions``."""
    return dict(
        frequent_keys.orderBy(desc("count")).take(
            math.ceil(num_partitions / HOT_TASK_SHARE) + 1
        )
    )
