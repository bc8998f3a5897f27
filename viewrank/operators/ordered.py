"""Window functions and as-of joins over skewed keys that may be too large for one task.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which does not scale to a crawler or a log
partition. Here a hot key's rows are split into consecutive *segments*. Each segment is scanned
independently, then combined with one carry value that summarizes the segments before or after it.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    floor,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rand,
    rank,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from viewrank.functions.times import epoch_micros
from viewrank.operators.samples import Sample
from viewrank.session import estimated_bytes, shuffle_partitions

# Input below this size is small enough for a single task.
SMALL_INPUT_BYTES = 2 << 20
# Split points are sampled at random: at most one per STRETCH_ROWS rows, and at most SPLITS_PER_TASK per task.
STRETCH_ROWS = 5_000
SPLITS_PER_TASK = 16
# A key is considered hot, and is split, if it is sampled at least this many times.
HOT_KEY_MIN_SAMPLES = 8


class WindowScan(NamedTuple):
    """A window function and the operations needed to carry its result across segments."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> WindowScan:
    """Build a scan for the maximum value up to and including each row."""
    return _build_cumulative_scan(F.max, value, greatest)


def preceding_max(value: Column) -> WindowScan:
    """Build a scan for the maximum value before each row; null for a key's first row."""
    return running_max(value)._replace(
        within=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the sum of a non-null value up to and including each row."""
    return _build_cumulative_scan(
        F.sum, value, lambda local_sum, carry: local_sum + coalesce(carry, lit(0))
    )


def tied_rank() -> WindowScan:
    """Build a scan for SQL ``RANK``: one plus the number of strictly preceding rows, so ties share a rank."""
    return running_sum(lit(1))._replace(
        within=lambda window: rank().over(window).cast("long")
    )


def previous(value: Column) -> WindowScan:
    """Build a ``lag`` scan over a non-null value; null for a key's first row."""
    return _build_shift_scan(lag, max_by, value)


def next_value(value: Column) -> WindowScan:
    """Build a ``lead`` scan over a non-null value; null for a key's last row."""
    return _build_shift_scan(lead, min_by, value)


def _build_cumulative_scan(
    agg_fn: Callable, value: Column, combine: Callable
) -> WindowScan:
    return WindowScan(
        within=lambda window: agg_fn(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: agg_fn(value),
        across=lambda name, window: agg_fn(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine,
    )


def _build_shift_scan(
    shift_fn: Callable, boundary_fn: Callable, value: Column
) -> WindowScan:
    return WindowScan(
        within=lambda window: shift_fn(value).over(window),
        summary=lambda position: boundary_fn(value, position),
        across=lambda name, window: shift_fn(name).over(window),
        combine=coalesce,
    )


class SkewAwareWindow:
    """An ordered window per key, with split points that divide the hot keys of ``df`` into segments.

    Keys and order columns must not be null; order columns are integers, strings or timestamps. The split
    points come from a bounded sample and only affect load balancing, never the result.

    :param sample: an existing sample of ``df`` to draw the split points from, which saves a pass over the data.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample: Sample | None = None,
    ) -> None:
        self._keys, self._order = list(keys), list(order)
        dtypes = dict(df.dtypes)
        self._position = struct(
            xxhash64(*keys).alias("_key"),
            *(
                (
                    epoch_micros(name).alias(name)
                    if dtypes[name] == "timestamp_ntz"
                    else name
                )
                for name in order
            ),
            lit(False).alias("_just_after"),
        )
        sample = sample or Sample(df, 1.0)
        positions = sample.rows.select(self._position.alias("position"))
        self._position_type = positions.schema["position"].dataType

        sampled = (
            _sample_positions(positions, sample.fraction)
            if estimated_bytes(df) > SMALL_INPUT_BYTES
            else []
        )
        self._hot = {
            key
            for key, count in Counter(split[0] for split in sampled).items()
            if count >= HOT_KEY_MIN_SAMPLES
        }
        split_counts = Counter(split for split in sampled if split[0] in self._hot)
        # A position sampled more than once has many tied rows. A second split point gives it its own segment.
        tied_splits = {split for split, count in split_counts.items() if count > 1}
        self._cuts = sorted(
            [*split_counts, *((*split[:-1], True) for split in tied_splits)]
        )
        self._crowded = [
            segment_id
            for segment_id, split in enumerate(self._cuts, 1)
            if split in tied_splits
        ]

    def thin_copies(self, df: DataFrame) -> DataFrame:
        """Drop exact duplicates if the sample found many tied rows; a few are not worth a shuffle."""
        return df.distinct() if self._crowded else df

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per scan.

        A large group of rows tied on the order columns is spread over many tasks that do not see each other's
        rows. Where that matters, as it does for :func:`previous`, call :meth:`thin_copies` first.
        """
        if not self._cuts:
            key_window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return df.withColumns(
                {name: scan.within(key_window) for name, scan in scans.items()}
            )

        is_hot = xxhash64(*self._keys).isin(list(self._hot))
        segment_keys = [*self._keys, "_stretch"]
        carry_window = Window.partitionBy(*self._keys).orderBy("_stretch")
        carry_values = (
            df.where(is_hot)
            .groupBy(*self._keys, self._cuts_passed().alias("_stretch"))
            .agg(
                *(
                    scan.summary(struct(*self._order)).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(
                *segment_keys,
                *(
                    s.across(name, carry_window).alias(f"_{name}")
                    for name, s in scans.items()
                ),
            )
        )

        salt = when(col("_stretch").isin(self._crowded), spark_partition_id())
        segment_window = Window.partitionBy(*segment_keys, "_share").orderBy(
            *self._order
        )
        return (
            df.withColumn("_stretch", when(is_hot, self._cuts_passed()))
            .withColumn("_share", salt)
            .withColumns(
                {name: scan.within(segment_window) for name, scan in scans.items()}
            )
            # One row per segment, so the broadcast size is bounded by the number of split points.
            .join(broadcast(carry_values), segment_keys, "left")
            .withColumns(
                {
                    name: s.combine(col(name), col(f"_{name}"))
                    for name, s in scans.items()
                }
            )
            .select(*df.columns, *(name for name in scans if name not in df.columns))
        )

    def _cuts_passed(self) -> Column:
        """Count the split points at or before a row, using binary search over a literal array."""
        splits_json = json.dumps(
            [dict(zip(self._position_type.names, split)) for split in self._cuts]
        )
        splits = from_json(lit(splits_json), ArrayType(self._position_type))
        strides = [
            1 << power for power in reversed(range(len(self._cuts).bit_length()))
        ]

        def binary_search(position: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(splits, index + stride - 1) <= position, index + stride
                ).otherwise(index)

            return aggregate(lit(strides), lit(0), advance)

        # Bind the position to a lambda argument so it is evaluated once rather than at every search step.
        return transform(array(self._position), binary_search)[0]


def _sample_positions(positions: DataFrame, fraction: float) -> list[tuple]:
    """Collect a uniform sample of bounded size in one pass: downsample, bucket at random and keep one row per bucket.

    :param fraction: the sampling fraction already applied to ``positions``.
    """
    num_buckets = SPLITS_PER_TASK * shuffle_partitions(positions.sparkSession)
    downsampled = positions.sample(min(1.0, 1 / (STRETCH_ROWS * fraction)), seed=1)
    randomized = downsampled.withColumn("ticket", rand(seed=1 << 32))
    selected = randomized.groupBy(floor(col("ticket") * num_buckets)).agg(
        min_by("position", "ticket").alias("won")
    )
    return [tuple(row.won) for row in selected.collect()]


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_cols: Sequence[str],
    value: str,
    sample: Sample | None = None,
) -> DataFrame:
    """Add to each row the maximum ``value`` among its key's changes at or before its ``time_cols``, or null.

    Both sides are unioned into one timeline and scanned once, so the cost is the sum of their sizes, even
    for a key with many rows and many changes.

    :param sample: an existing sample of ``df`` for hot key detection, which saves a pass over the data.
    """

    def build_timeline(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.withColumn("_side", lit(1)).unionByName(
            right_df.select(*keys, *time_cols, value, lit(0).alias("_side")),
            allowMissingColumns=True,
        )

    timeline = build_timeline(df, changes)
    if sample:
        sample = Sample(
            build_timeline(sample.rows, changes.sample(sample.fraction, seed=1 << 16)),
            sample.fraction,
        )
    window = SkewAwareWindow(timeline, keys, [*time_cols, "_side"], sample)
    filled = window.scan(timeline, **{value: running_max(col(value))})
    return filled.where(col("_side") == 1).select(*df.columns, value)
