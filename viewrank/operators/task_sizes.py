"""Repartition aggregation input so that task size stays bounded as the input grows."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from viewrank.operators.samples import Sample
from viewrank.session import scanned_bytes
from viewrank.storage import materialize

TASK_ROWS = 400_000
# A key is split if its rows would fill more than this many tasks.
UNSPLIT_KEY_TASKS = 2
# Input up to this size fits in a single task and is not worth a sampling pass.
SMALL_INPUT_BYTES = 8 << 20
SAMPLE_FRACTION = 0.002
# Buckets are hash-partitioned, so several per task are needed to balance the load.
BUCKETS_PER_TASK = 16
# Unsplit groups whose members exceed this fraction of a task get dedicated tasks, as colliding would overload one.
DEDICATED_TASK_SHARE = 0.25


class KeySizeStats(NamedTuple):
    """Key size estimates from a sample. A *block* is the set of groups with the same value in their first column.

    ``tasks`` is 0 if no repartitioning is needed. The largest group and member are measured by the number of
    tasks they would fill. ``block_parts`` holds a (hash, bucket count) pair for each block with multiple buckets.
    ``lone_groups`` holds the hashes of large unsplit groups, each of which gets an additional, dedicated task.
    """

    tasks: int = 0
    largest_group: float = 0
    largest_member: float = 0
    block_parts: Sequence[tuple[int, int]] = ()
    lone_groups: Sequence[int] = ()

    @property
    def divides_groups(self) -> bool:
        return self.largest_group > UNSPLIT_KEY_TASKS

    @property
    def divides_members(self) -> bool:
        return self.largest_member > UNSPLIT_KEY_TASKS


def sample_rows(df: DataFrame) -> Sample:
    """Draw a sample large enough for :func:`estimate_key_sizes`."""
    return Sample(df.sample(SAMPLE_FRACTION, seed=1), SAMPLE_FRACTION)


def materialize_sample(df: DataFrame) -> Sample | None:
    """Materialize :func:`sample_rows` in scratch storage for reuse, or return None if ``df`` fits in a single task."""
    if scanned_bytes(df) <= SMALL_INPUT_BYTES:
        return None
    return sample_rows(df).through(materialize)


def estimate_key_sizes(
    df: DataFrame,
    group: Sequence[str],
    member: Sequence[str] = (),
    sample: Sample | None = None,
) -> KeySizeStats:
    """Estimate key sizes by sampling ``df`` in one pass. The estimates affect partitioning only, never results.

    :param sample: an existing sample of ``df``, which avoids the sampling pass.
    """
    if scanned_bytes(df) <= SMALL_INPUT_BYTES:
        return KeySizeStats()
    keys = [*group, *member]
    sample = sample or sample_rows(df.select(*keys))
    samples_per_task = sample.fraction * TASK_ROWS
    member_counts = sample.rows.groupBy(*keys).agg(count("*").alias("_rows"))
    group_stats = member_counts.groupBy(*group).agg(
        F.sum("_rows").alias("_total"),
        F.max("_rows").alias("_most"),
        count("*").alias("_members"),
    )
    block_stats = group_stats.groupBy(xxhash64(group[0]).alias("_hash")).agg(
        F.sum("_total").alias("_rows"),
        F.sum("_members").alias("_members"),
        F.max("_total").alias("_total"),
        F.max("_most").alias("_most"),
        collect_list(
            when(
                col("_members") > DEDICATED_TASK_SHARE * samples_per_task,
                xxhash64(*group),
            )
        ).alias("_large"),
    )
    num_buckets = ceil(col("_rows") * BUCKETS_PER_TASK / samples_per_task)
    split_blocks_agg = collect_list(when(num_buckets > 1, struct("_hash", num_buckets)))
    *sample_counts, split_blocks, large_groups = block_stats.agg(
        F.sum("_rows"),
        F.sum("_members"),
        F.max("_total"),
        F.max("_most"),
        split_blocks_agg,
        flatten(collect_list("_large")),
    ).first()
    total, distinct, largest_group, largest_member = (
        (size or 0) / samples_per_task for size in sample_counts
    )
    if distinct <= 1:
        return KeySizeStats()
    num_tasks = max(math.ceil(total), df.sparkSession.sparkContext.defaultParallelism)
    stats = KeySizeStats(
        num_tasks,
        largest_group,
        largest_member,
        [tuple(block) for block in split_blocks],
    )
    return (
        stats
        if stats.divides_groups
        else stats._replace(lone_groups=sorted(set(large_groups)))
    )


def with_salt_columns(
    df: DataFrame, group: Sequence[str], member: Sequence[str], stats: KeySizeStats
) -> DataFrame:
    """Add salt columns that split blocks into buckets much smaller than a task.

    ``_part`` splits a large block by group, and ``_share`` splits groups by member if any group is too large.
    If a single member is also too large, ``_source`` splits its rows by input partition. If any groups get
    dedicated tasks, ``_task`` holds every row's target partition ID.
    """
    salt_cols = {"_part": lit(0), "_share": lit(0)}
    if stats.block_parts:
        bucket_counts = df.sparkSession.createDataFrame(
            stats.block_parts, "_hash bigint, _parts bigint"
        )
        df = df.join(
            broadcast(bucket_counts), xxhash64(group[0]) == col("_hash"), "left"
        )
        salt_cols["_part"] = pmod(xxhash64(*group), coalesce("_parts", lit(1)))
    if stats.divides_groups and member:
        salt_cols["_share"] = pmod(
            xxhash64(*member), lit(math.ceil(stats.largest_group * BUCKETS_PER_TASK))
        )
    if stats.divides_members:
        salt_cols["_source"] = spark_partition_id()
    if stats.lone_groups:
        dedicated_tasks = df.sparkSession.createDataFrame(
            enumerate(stats.lone_groups, stats.tasks), "_own int, _group bigint"
        )
        df = df.join(
            broadcast(dedicated_tasks), xxhash64(*group) == col("_group"), "left"
        )
        salt_cols["_task"] = coalesce(
            "_own", pmod(F.hash(group[0], salt_cols["_part"]), lit(stats.tasks))
        )
    return df.withColumns(salt_cols).drop("_hash", "_parts", "_own", "_group")


def in_bounded_tasks(
    df: DataFrame,
    group: Sequence[str],
    member: Sequence[str] = (),
    stats: KeySizeStats | None = None,
) -> DataFrame:
    """Repartition to about :data:`TASK_ROWS` rows per task, for aggregating by ``group`` and by ``member`` within it.

    A partial aggregation holds every key in its task, which may be an entire file of nearly distinct rows, so
    this scales the number of tasks instead. A sample selects the coarsest partition key that overloads no task:
    the group, which needs no further shuffle; then group and member; then group, member and input partition,
    which also spreads exact duplicates. An existing ``_source`` column is used as the input partition, and an
    existing ``_task`` column as the target partition ID.

    :param stats: the result of :func:`estimate_key_sizes`, if already computed.
    """
    stats = stats or estimate_key_sizes(df, group, member)
    if not stats.tasks:
        return df
    if "_task" in df.columns:
        return df.repartitionById(stats.tasks + len(stats.lone_groups), "_task")
    if not stats.divides_groups:
        return df.repartition(stats.tasks, *group)
    if not stats.divides_members:
        return df.repartition(stats.tasks, *group, *member)
    with_source = (
        df
        if "_source" in df.columns
        else df.withColumn("_source", spark_partition_id())
    )
    return with_source.repartition(stats.tasks, *group, *member, "_source").select(
        df.columns
    )
