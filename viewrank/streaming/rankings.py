"""The main streaming job and its variants, which rank pages per gender for each closed window."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewrank.functions.sketches import audience_sketch
from viewrank.functions.times import MINUTE
from viewrank.functions.windows import Hopping
from viewrank.operators.ranking import (
    LIST_KEY,
    RANKING_SCHEMA,
    nest_lists,
    rank_windows,
)
from viewrank.operators.samples import Sample
from viewrank.operators.totals import PAGE_KEY, RANKING_MEASURES, approx_range_totals
from viewrank.plans.inputs import read
from viewrank.settings import Settings
from viewrank.sinks.tables import AppendTable
from viewrank.storage import output_folder
from viewrank.streaming.closing import aggregate_with_watermark
from viewrank.streaming.deliveries import DailyDeliveries
from viewrank.streaming.job import folder_settings
from viewrank.streaming.windows import AsOfWindowJob, WindowJob

MINUTE_MESSAGE_SCHEMA = (
    "key string, window_end timestamp_ntz, gender string, "
    "pages array<struct<pageid:string,distinctusers:bigint,viewtime:bigint>>"
)


class TopPages(WindowJob):
    """Append each gender's top pages by view time to a table, once per closed window."""

    name = "top_pages"

    @cached_property
    def ranking(self) -> AppendTable:
        return AppendTable(self.output / "ranking", RANKING_SCHEMA)

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        self.ranking.append(rank_windows(totals, self.settings.list_length), batch_id)

    def result(self) -> DataFrame:
        window_start, *other_columns = self.ranking.columns
        return self.ranking.read().select(
            window_start, self.windows.end().alias("window_end"), *other_columns
        )


class TopPagesAsOf(AsOfWindowJob, TopPages):
    """Rank top pages over both streams, using each user's gender as of the view's arrival time."""

    name = "top_pages_as_of"


class ApproxTopPages(TopPages):
    """Rank top pages for large audiences, estimating distinct users with one sketch (up to 4 KB) per window and page."""

    name = "approx_top_pages"

    def open_windows(self, views: DataFrame, first_open: int) -> DataFrame:
        return aggregate_with_watermark(
            views,
            first_open,
            self.windows,
            self.grace,
            PAGE_KEY,
            [audience_sketch().alias("audience")],
        )

    def totals(
        self, closed_ranges: DataFrame, sample: Sample | None = None
    ) -> DataFrame:
        return approx_range_totals(closed_ranges, self.windows)


class DailyTopPages(TopPages):
    """A daily run of :class:`TopPages` that records ``day`` as the ``closed_on`` date of the windows it closes."""

    name = "daily_top_pages"

    def __init__(self, spark: SparkSession, settings: Settings, day: date) -> None:
        super().__init__(spark, settings)
        self.day = day

    @cached_property
    def ranking(self) -> AppendTable:
        return AppendTable(self.output / "ranking", f"{RANKING_SCHEMA}, closed_on date")

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        super().publish(totals.withColumn("closed_on", lit(self.day)), batch_id)


class MinuteFeed(WindowJob):
    """Append one message of ranked pages per closed one-minute tumbling window and gender, keyed by gender."""

    name = "minute_feed"
    pinned_settings = ("grace_seconds", "hold_views")
    windows = Hopping.tumbling(MINUTE)

    @cached_property
    def messages(self) -> AppendTable:
        return AppendTable(self.output / "messages", MINUTE_MESSAGE_SCHEMA)

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        ranked_lists = nest_lists(
            rank_windows(totals, self.settings.list_length),
            LIST_KEY,
            ["pageid", *RANKING_MEASURES],
        )
        self.messages.append(
            ranked_lists.withColumns(
                {"key": col("gender"), "window_end": self.windows.end()}
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.messages.read().drop("key")


def top_pages_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream the views and rank each gender's pages in every closed one-minute hopping window."""
    return TopPages.replay(spark, topics)


def top_pages_as_of_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream both topics and rank pages per gender as of arrival time, so later user changes never alter a ranking."""
    return TopPagesAsOf.replay(spark, topics).drop("window_end")


def approx_top_pages_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Rank over one-hour windows that advance by ten minutes, with exact view time and approximate distinct users."""
    return ApproxTopPages.replay(
        spark, topics, window_seconds=3_600, advance_seconds=600
    ).drop("window_end")


def minute_top_pages_feed(spark: SparkSession, topics: str) -> DataFrame:
    """Stream the views and emit one message of ranked pages per closed minute and gender."""
    return MinuteFeed.replay(spark, topics)


def top_pages_across_restarts(
    spark: SparkSession, topics: str, output: str | None = None
) -> DataFrame:
    """Replay both topics by arrival date, restarting the ranking job for each day that has views.

    Each run restores open windows, updates the user table, and drops late views for published windows.
    Calling it again with the same ``output`` resumes with the records that have not been delivered yet.
    """
    work_dir = output_folder(spark, output)
    deliveries = DailyDeliveries(
        work_dir / "inbox",
        pageviews=read(spark, topics, "pageviews").drop("msg_key"),
        user_changes=read(spark, topics, "user_changes").drop("ts"),
    )
    settings = folder_settings(
        topics, work_dir, **deliveries.locations, hold_views=True
    )
    for delivery in deliveries:
        if "pageviews" in delivery.topics:
            DailyTopPages(spark, settings, delivery.day).run_once()
    return DailyTopPages(spark, settings, date.max).ranking.read()
