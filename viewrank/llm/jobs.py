"""Spark utilities shared by operators: per-worker caching, scratch space cleanup and prefix sums."""

import gc
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, spark_partition_id

from viewrank.storage import materialize, scratch_folder, scratch_scope


class WorkerCachedBroadcast:
    """A broadcast variable of bounded size that is prepared once per Python worker and then cached."""

    def __init__(
        self, spark: SparkSession, data: Any, prepare: Callable[[Any], Any]
    ) -> None:
        self._holder = spark.sparkContext.broadcast({"data": data})
        self._prepare = prepare

    def get(self) -> Any:
        cache = self._holder.value
        if "prepared" not in cache:
            # Reused workers still hold memory allocated for the models and batches of earlier jobs.
            gc.collect()
            release_free_memory()
            cache["prepared"] = self._prepare(cache["data"])
        return cache["prepared"]


def release_free_memory() -> None:
    """Release unused memory held by this worker's Arrow and NumPy allocators to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete its intermediate tables."""
    path = (scratch_folder(spark, "result") / "rows").path
    with scratch_scope():
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_exclusive_prefix_sum(
    df: DataFrame, name: str, value: Column, order: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over preceding rows per ``keys``, sorted by a unique ``order``.

    Scales to low-cardinality or empty ``keys``: rows are range-partitioned and summed within each partition, and
    only one total per partition and key is collected and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, order).withColumn("_range", spark_partition_id())
    )

    def exclusive_sum(
        col: Column, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(col).over(window), lit(0))

    range_keys = [*keys, "_range"]
    totals = (
        partitioned.groupBy(*range_keys).agg(F.sum(value).alias("total")).repartition(1)
    )
    offsets = totals.select(
        *range_keys, exclusive_sum(F.col("total"), keys, "_range").alias("_carried")
    )
    summed = partitioned.withColumn(name, exclusive_sum(value, range_keys, order)).join(
        broadcast(offsets), range_keys
    )
    return summed.select(*df.columns, (F.col(name) + F.col("_carried")).alias(name))
