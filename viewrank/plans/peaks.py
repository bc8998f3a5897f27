"""All-time peaks of the window totals, and the change history of their top-k ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from viewrank.functions.times import interval
from viewrank.functions.windows import PEAK_RETENTION
from viewrank.operators.list_history import build_top_k_per_update, build_top_k_history
from viewrank.operators.peaks import (
    clamp_non_negative,
    peak_window,
    peaks,
    running_peaks,
)
from viewrank.operators.ranking import flatten_lists, top_k
from viewrank.operators.totals import PAGE_KEY, RANKING_MEASURES, hopping_totals
from viewrank.operators.views import get_max_timestamp
from viewrank.plans.inputs import read_enriched_views
from viewrank.storage import materialize


def page_peaks(spark: SparkSession, topics: str) -> DataFrame:
    """Return the peak view time and distinct users per gender and page, with the first window to reach each peak."""
    totals = hopping_totals(read_enriched_views(spark, topics))
    return totals.groupBy(*PAGE_KEY).agg(
        clamp_non_negative(F.max("viewtime")).alias("viewtime"),
        peak_window("viewtime").alias("viewtime_window"),
        F.max("distinctusers").alias("distinctusers"),
        peak_window("distinctusers").alias("users_window"),
    )


def top_peaks(spark: SparkSession, topics: str) -> DataFrame:
    """Return the top pages per gender by peak view time across all windows in the stored history."""
    return top_k(
        peaks(hopping_totals(read_enriched_views(spark, topics)), RANKING_MEASURES),
        ["gender"],
    )


def peak_top_list_updates(spark: SparkSession, topics: str) -> DataFrame:
    """Return a full snapshot of each gender's top-k peaks for every window in which the list changes."""
    totals = hopping_totals(read_enriched_views(spark, topics), ["viewtime"])
    candidates = totals.withColumn("viewtime", clamp_non_negative("viewtime"))
    top_lists = build_top_k_history(candidates, step=["window_start"], item=["pageid"])
    return flatten_lists(top_lists).select(
        "window_start", "gender", "rank", "pageid", "viewtime"
    )


def legacy_message_replay(spark: SparkSession, topics: str) -> DataFrame:
    """Replay the peak ranking in the legacy message format, one row per message, to compare feeds in a migration.

    The legacy format treats every page total in a closed window as an update. Each update inserts the page's peak
    into its gender's top-k list without removing the page's earlier entries, then re-emits the full list even if
    it is unchanged. Ties go to the earlier entry. ``distinctusers`` holds the peak view count. The format does not
    define the update order within a window, so updates are sorted by peak descending, then page ID ascending.
    """
    measures = ["views", "viewtime"]
    running_max = materialize(
        running_peaks(
            hopping_totals(read_enriched_views(spark, topics), measures), measures
        )
    )
    is_closed = col("window_start") <= get_max_timestamp(
        running_max, "window_start"
    ) - interval(PEAK_RETENTION)
    updates = running_max.where(is_closed).withColumn("turn", -col("viewtime"))

    order_columns = ["window_start", "turn", "pageid"]
    top_lists = build_top_k_per_update(
        updates, order_columns, item=[*order_columns, "views"]
    )
    messages = flatten_lists(
        top_lists.select("gender", struct(*order_columns).alias("cause"), "pages")
    )
    return messages.selectExpr(
        "cause.window_start",
        "gender",
        "cause.pageid AS updated_pageid",
        "rank",
        "pageid",
        "views AS distinctusers",
        "viewtime",
    )
