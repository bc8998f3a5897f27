"""Ranking trends over time and the top pages' share of traffic."""

from pyspark.sql import DataFrame, SparkSession

from viewrank.functions.times import HOUR, MINUTE, period_start
from viewrank.functions.windows import Hopping
from viewrank.operators.audiences import top_list_share
from viewrank.operators.ranking import LIST_KEY, rank_windows, top_pages_per_group
from viewrank.operators.totals import PAGE_KEY, group_totals, hopping_totals
from viewrank.operators.trends import (
    compute_list_overlap,
    compute_rank_movements,
    find_trending_pages,
    find_streaks,
)
from viewrank.plans.inputs import read_enriched_views

TREND_MINUTES = 10


def rank_movements(spark: SparkSession, topics: str) -> DataFrame:
    """Report entries, exits and rank changes in each gender's top pages between consecutive minutes."""
    return compute_rank_movements(rank_windows(_minute_totals(spark, topics)), MINUTE)


def trending_pages(spark: SparkSession, topics: str) -> DataFrame:
    """Return the pages whose view time most exceeds their trailing ten-minute baseline, per minute and gender."""
    return find_trending_pages(
        _minute_totals(spark, topics), Hopping.tumbling(MINUTE), TREND_MINUTES
    )


def top_ten_streaks(spark: SparkSession, topics: str) -> DataFrame:
    """Find each run of consecutive hopping windows in which a page stays in a gender's top ten."""
    return find_streaks(
        rank_windows(hopping_totals(read_enriched_views(spark, topics), ["viewtime"]))
    )


def top_ten_share(spark: SparkSession, topics: str) -> DataFrame:
    """Compute the top ten pages' share of view time and distinct users per hopping window and gender."""
    shares = top_list_share(read_enriched_views(spark, topics))
    return shares.select(
        *LIST_KEY,
        "pages",
        "distinctusers",
        "viewtime",
        "top_users",
        "top_viewtime",
        "share"
    )


def gender_list_overlap(spark: SparkSession, topics: str) -> DataFrame:
    """Measure the pairwise overlap of the genders' hourly top pages, to assess whether separate rankings are useful."""
    views = read_enriched_views(spark, topics).withColumn(
        "hour_start", period_start("ts", HOUR)
    )
    return compute_list_overlap(
        top_pages_per_group(views, ["hour_start", "gender"], ["viewtime"]), "hour_start"
    )


def _minute_totals(spark: SparkSession, topics: str) -> DataFrame:
    minute_start = period_start("ts", MINUTE).alias("window_start")
    return group_totals(
        read_enriched_views(spark, topics), [minute_start, *PAGE_KEY], ["viewtime"]
    )
