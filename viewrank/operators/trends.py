"""Trend analysis across windows: rank movements, streaks, leader changes and trending pages.

The inputs are already aggregated. A page has at most one row per window regardless of traffic, so the
sorted partitions grow only with the time range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    when,
)

from viewrank.functions.times import interval
from viewrank.functions.windows import RANKING_WINDOWS, Hopping
from viewrank.operators.ordered import SkewAwareWindow, previous
from viewrank.operators.ranking import LIST_KEY, nest_lists, top_k
from viewrank.operators.totals import PAGE_KEY


def compute_rank_movements(ranking: DataFrame, step: timedelta) -> DataFrame:
    """Compare each ranking with the one ``step`` earlier, returning ``rank``, ``previous_rank`` and ``movement``."""
    start = col("window_start")
    rank = col("rank")
    previous_rank = col("previous_rank")
    is_shifted = col("is_echo")
    rank_pairs = (
        ranking.withColumn("is_echo", explode(lit([False, True])))
        .groupBy(
            when(is_shifted, start + interval(step))
            .otherwise(start)
            .alias("window_start"),
            *PAGE_KEY,
        )
        .agg(
            F.max(when(~is_shifted, rank)).alias("rank"),
            F.max(when(is_shifted, rank)).alias("previous_rank"),
        )
    )
    movement = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "out")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return rank_pairs.withColumn("movement", movement)


def find_streaks(ranking: DataFrame, windows: Hopping = RANKING_WINDOWS) -> DataFrame:
    """Find each run of consecutive windows in which a page is ranked (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy(*PAGE_KEY).orderBy("window_start")
    )
    return (
        ranking.withColumn("_streak", windows.number() - row_number)
        .groupBy(*PAGE_KEY, "_streak")
        .agg(
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
        )
        .drop("_streak")
    )


def leader_changes(leaders: DataFrame) -> DataFrame:
    """Given one leader per window and gender, return the rows where the leader changes, with ``previous_pageid``."""
    gender_window = SkewAwareWindow(leaders, ["gender"], ["window_start"])
    with_previous = gender_window.scan(leaders, previous_pageid=previous(col("pageid")))
    return with_previous.where("pageid IS DISTINCT FROM previous_pageid")


def find_trending_pages(
    totals: DataFrame, windows: Hopping, lookback: int
) -> DataFrame:
    """Per window and gender, find the pages whose view time most exceeds their mean over the prior ``lookback`` windows."""
    lookback_window = (
        Window.partitionBy(*PAGE_KEY)
        .orderBy(windows.number())
        .rangeBetween(-lookback, -1)
    )
    # Cast to decimal so the gain cannot overflow for any sums that fit in a long.
    gain = col("viewtime").cast("decimal(20)") * lookback - col("earlier_viewtime")
    gains = (
        totals.withColumn(
            "earlier_viewtime",
            coalesce(F.sum("viewtime").over(lookback_window), lit(0)),
        )
        .withColumn("_gain", gain)
        .where(col("_gain") > 0)
    )
    return top_k(gains, LIST_KEY, score="_gain").drop("_gain")


def compute_list_overlap(ranking: DataFrame, period_col: str) -> DataFrame:
    """Compute the Jaccard similarity of top pages per gender pair and period. Joins whole lists, not individual pages."""
    lists = nest_lists(ranking, [period_col, "gender"], ["pageid"])
    a, b = (lists.toDF(period_col, f"gender_{side}", f"pages_{side}") for side in "ab")
    shared_count = size(array_intersect("pages_a", "pages_b")).cast("long")
    jaccard = shared_count / size(array_union("pages_a", "pages_b"))
    return (
        a.join(b, period_col)
        .where("gender_a < gender_b")
        .select(
            period_col,
            "gender_a",
            "gender_b",
            shared_count.alias("shared_pages"),
            jaccard.alias("overlap"),
        )
    )
