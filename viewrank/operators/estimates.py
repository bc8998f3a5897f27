"""Frequent items and quantiles per group, from mergeable sketches of bounded size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

# With this many counters, the count error is below 0.03% of the group's rows, regardless of row order.
TRACKED_ITEMS = 10_000
# Smaller groups are exact. For larger ones, the rank error is within 0.4% with high probability.
QUANTILE_SKETCH_SIZE = 1_000
MERGE_FAN_IN = 1_000


def heavy_hitters(
    df: DataFrame, by: Sequence[str], item: str, min_share: float
) -> DataFrame:
    """Return each ``item`` whose estimated ``count`` is at least ``min_share`` of its group's exact ``total``."""
    sketches = _merged_sketches(
        df,
        by,
        f"approx_top_k_accumulate({item}, {TRACKED_ITEMS})",
        f"approx_top_k_combine(sketch, {TRACKED_ITEMS})",
    )
    # At most this many items can reach min_share, even if every count is overestimated.
    candidates = expr(f"approx_top_k_estimate(sketch, {2 * math.ceil(1 / min_share)})")
    counts = sketches.select(*by, inline(candidates).alias(item, "count"), "total")
    return counts.where(col("count") >= min_share * col("total"))


def quantiles(
    df: DataFrame, by: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact ``total`` and an approximate quantile of the long column ``value`` per named fraction."""
    sketches = _merged_sketches(
        df,
        by,
        f"kll_sketch_agg_bigint({value}, {QUANTILE_SKETCH_SIZE})",
        "kll_merge_agg_bigint(sketch)",
    )
    estimates = (
        f"kll_sketch_get_quantile_bigint(sketch, {fraction}D) AS {name}"
        for name, fraction in fractions.items()
    )
    return sketches.selectExpr(*by, "total", *estimates)


def _merged_sketches(
    df: DataFrame, by: Sequence[str], build: str, merge: str
) -> DataFrame:
    """Aggregate sketches in two stages: a hot group has one per input task, too many for a single task to read."""
    bucketed = df.withColumn("lane", expr(f"spark_partition_id() DIV {MERGE_FAN_IN}"))
    partial_sketches = bucketed.groupBy(*by, "lane").agg(
        expr(build).alias("sketch"), count("*").alias("total")
    )
    return partial_sketches.groupBy(*by).agg(
        expr(merge).alias("sketch"), F.sum("total").alias("total")
    )
