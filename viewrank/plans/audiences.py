"""Audience reports: exact metrics, and approximate metrics from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from viewrank.functions.sketches import audience_sketch, estimate_merged_audience
from viewrank.functions.times import HOUR, period_start
from viewrank.operators.audiences import (
    audience_cube,
    gender_affinity,
    listed_page_overlap,
)
from viewrank.operators.estimates import heavy_hitters, quantiles
from viewrank.operators.presence import cohort_retention, peak_concurrency
from viewrank.operators.totals import PAGE_KEY, sum_columns
from viewrank.plans.inputs import read_enriched_views
from viewrank.sinks.tables import PartitionedTable
from viewrank.storage import output_folder

# Allowing for sketch error, this reports every page with at least 0.5% of a gender's views and none under 0.4%.
HEAVY_HITTER_SHARE = 0.0045
VIEWTIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SUMMARY_SCHEMA = "hour_start timestamp_ntz, gender string, pageid string, views bigint, viewtime bigint, audience binary, day date"


def audience_rollup(spark: SparkSession, topics: str) -> DataFrame:
    """Aggregate view time and exact distinct users by day, gender and region, with all subtotals and the grand total.

    ``level`` is the grouping ID: bits 4, 2 and 1 are set when day, gender and region, respectively, are rolled up.
    """
    views = read_enriched_views(spark, topics, "regionid").withColumn(
        "day", to_date("ts")
    )
    return audience_cube(views, ["day", "gender", "regionid"])


def page_gender_affinity(spark: SparkSession, topics: str) -> DataFrame:
    """Compute each page's gender affinity index against the site's audience; above 1, the gender is overrepresented."""
    affinity = gender_affinity(read_enriched_views(spark, topics))
    return affinity.select(
        "pageid", "gender", "distinctusers", "page_users", "affinity"
    )


def top_page_audience_overlap(spark: SparkSession, topics: str) -> DataFrame:
    """Compute the audience overlap for each pair of a gender's overall top pages."""
    return listed_page_overlap(read_enriched_views(spark, topics))


def concurrent_viewers(spark: SparkSession, topics: str) -> DataFrame:
    """Compute peak concurrent users per gender and minute, treating view time as each view's duration."""
    return peak_concurrency(read_enriched_views(spark, topics).where("viewtime > 0"))


def viewer_retention(spark: SparkSession, topics: str) -> DataFrame:
    """Compute daily retention rates for viewer cohorts defined by gender and first active day."""
    return cohort_retention(read_enriched_views(spark, topics))


def heavy_hitter_pages(spark: SparkSession, topics: str) -> DataFrame:
    """Find each gender's heavy-hitter pages by share of views, in one pass and without counting every rare page."""
    pages = heavy_hitters(
        read_enriched_views(spark, topics), ["gender"], "pageid", HEAVY_HITTER_SHARE
    )
    return pages.withColumnsRenamed({"count": "views", "total": "gender_views"})


def viewtime_quantiles(spark: SparkSession, topics: str) -> DataFrame:
    """Compute view time quantiles per gender and page, to show whether outliers such as idle tabs dominate the total."""
    page_quantiles = quantiles(
        read_enriched_views(spark, topics), PAGE_KEY, "viewtime", VIEWTIME_QUANTILES
    )
    return page_quantiles.withColumnRenamed("total", "views")


def reach_from_hourly_summaries(
    spark: SparkSession, topics: str, output: str | None = None
) -> DataFrame:
    """Write a compact summary per hour, gender and page, then compute daily reach from the summaries alone."""
    summary_table = PartitionedTable(
        output_folder(spark, output) / "hourly_summaries", SUMMARY_SCHEMA, "day"
    )
    summary_table.replace(
        read_enriched_views(spark, topics)
        .groupBy(period_start("ts", HOUR).alias("hour_start"), *PAGE_KEY)
        .agg(
            count("*").alias("views"),
            *sum_columns("viewtime"),
            audience_sketch().alias("audience")
        )
        .withColumn("day", to_date("hour_start"))
    )
    return daily_reach(summary_table.read())


def daily_reach(summaries: DataFrame) -> DataFrame:
    """Merge stored hourly summaries into exact daily sums and approximate daily distinct user counts."""
    reach = estimate_merged_audience("audience").alias("distinctusers")
    return summaries.groupBy("day", *PAGE_KEY).agg(
        *sum_columns("views", "viewtime"), reach
    )
