"""Streaming traffic metrics: hourly totals, user join coverage, and sessions."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from viewrank.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    format_hour_partition,
    interval,
    period_index,
    period_start,
)
from viewrank.functions.windows import Hopping
from viewrank.operators.journeys import (
    SESSION_GAP,
    to_partial_sessions,
    merge_partial_sessions,
    flag_views_near_sessions,
    aggregate_sessions,
)
from viewrank.operators.lookup import lookup_join
from viewrank.operators.totals import MEASURES, PAGE_KEY, group_totals, sum_columns
from viewrank.operators.views import get_max_timestamp
from viewrank.sinks.tables import (
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    filter_by_keys,
)
from viewrank.storage import materialize
from viewrank.streaming.views import ViewJob, with_gender
from viewrank.streaming.windows import WindowJob

HOUR_KEY = ("hour_start", *PAGE_KEY)
HOUR_SCHEMA = "hour_start timestamp_ntz, gender string, pageid string, views bigint, viewtime bigint"
COVERAGE_SCHEMA = (
    "window_start timestamp_ntz, matched_views bigint, "
    "discarded_views bigint, discarded_viewtime bigint, discarded_users bigint"
)
VISIT_SCHEMA = "userid string, first_ts timestamp_ntz, last_ts timestamp_ntz, gender string, views bigint"


class HourlyTotals(ViewJob):
    """Incrementally upsert totals per hour, gender and page, without waiting for hours to close.

    Late data can update any hour, so its viewers must be retained indefinitely. They are stored in a table
    partitioned by hour rather than in the state store, and each micro-batch recomputes only the affected hours and pages.
    """

    name = "hourly_totals"

    @cached_property
    def viewers(self) -> AppendTable:
        return AppendTable(
            self.state / "viewers", f"{HOUR_SCHEMA}, userid string, hour string", "hour"
        )

    @cached_property
    def totals(self) -> PartitionedTable:
        return PartitionedTable(
            self.output / "totals",
            f"{HOUR_SCHEMA}, distinctusers bigint, hour string",
            "hour",
        )

    def take(self, views: DataFrame, batch_id: int) -> None:
        hour_columns = {
            "hour": format_hour_partition("ts"),
            "hour_start": period_start("ts", HOUR),
        }
        views = with_gender(views, self.users).withColumns(hour_columns)
        self.viewers.append(
            group_totals(views, ["hour", *HOUR_KEY, "userid"], ["views", "viewtime"]),
            batch_id,
        )
        batch_viewers = self.viewers.read_batch(batch_id)
        updated_totals = (
            batch_viewers.unionByName(
                self.viewers.matching(batch_viewers, HOUR_KEY, before=batch_id)
            )
            .groupBy("hour", *HOUR_KEY)
            .agg(
                *sum_columns("views", "viewtime"),
                count_distinct("userid").alias("distinctusers"),
            )
        )
        self.totals.upsert(updated_totals, HOUR_KEY)

    def result(self) -> DataFrame:
        return self.totals.read().drop("hour")


class JoinCoverage(WindowJob):
    """Append totals of the traffic matched and discarded by the user join, per closed one-minute tumbling window."""

    name = "join_coverage"
    pinned_settings = ("grace_seconds", "hold_views")
    windows = Hopping.tumbling(MINUTE)
    by = ("matched",)
    measures = MEASURES
    held_schema = "ts timestamp_ntz, viewtime bigint, matched boolean, userid string"

    @cached_property
    def coverage(self) -> AppendTable:
        return AppendTable(self.output / "coverage", COVERAGE_SCHEMA)

    def on_arrival(self, views: DataFrame) -> DataFrame:
        # Matched users need no distinct count, so null out their IDs to let their views share one state row.
        return with_gender(views, self.users, "left").selectExpr(
            "ts",
            "viewtime",
            "gender IS NOT NULL AS matched",
            "if(gender IS NULL, userid, NULL) AS userid",
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        minute_coverage = totals.groupBy("window_start").agg(
            expr("sum(if(matched, views, 0)) AS matched_views"),
            expr("sum(if(matched, 0, views)) AS discarded_views"),
            expr("sum(if(matched, 0, viewtime)) AS discarded_viewtime"),
            expr("sum(if(matched, 0, distinctusers)) AS discarded_users"),
        )
        self.coverage.append(minute_coverage, batch_id)

    def result(self) -> DataFrame:
        return self.coverage.read()


class ViewerSessions(ViewJob):
    """Append each known user's sessions to a table once the session gap and grace period have elapsed.

    ``session_window`` would shuffle all of a crawler's views to one task and store all its pages in one state
    row. To avoid that skew, open sessions are persisted in a table with one row per session and page. A late view
    is dropped only if it belongs to a published session and not to an open one.
    """

    name = "viewer_sessions"
    pinned_settings = ("grace_seconds",)
    whole_deliveries = True

    @cached_property
    def sessions(self) -> AppendTable:
        schema = f"{VISIT_SCHEMA}, pages bigint, viewtime bigint, last_day bigint"
        return AppendTable(self.output / "sessions", schema, "last_day")

    @cached_property
    def open_parts(self) -> SnapshotTable:
        return SnapshotTable(
            self.state / "open_visits",
            f"{VISIT_SCHEMA}, pageid string, viewtime bigint",
        )

    def take(self, views: DataFrame, batch_id: int) -> None:
        views = with_gender(views, self.users)
        session_state = self.open_parts.read(before=batch_id)
        if batch_id > 0:
            views = self._without_published(materialize(views), session_state, batch_id)
        partial_sessions = materialize(
            merge_partial_sessions(
                to_partial_sessions(views).unionByName(session_state)
            )
        )
        is_closed = col("last_ts") <= self._cutoff(partial_sessions)
        closed_sessions = aggregate_sessions(partial_sessions).where(is_closed)
        self.sessions.append(
            closed_sessions.withColumn("last_day", period_index("last_ts", DAY)),
            batch_id,
        )
        open_session_keys = materialize(
            partial_sessions.where(~is_closed).select("userid", "first_ts").distinct()
        )
        self.open_parts.replace(
            lookup_join(partial_sessions, open_session_keys, ["userid", "first_ts"]),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("last_day")

    def _without_published(
        self, views: DataFrame, session_state: DataFrame, batch_id: int
    ) -> DataFrame:
        """Drop views that belong only to published sessions, limiting the lookup to the users and days of late views."""
        late_views = views.where(
            col("ts") <= self._cutoff(session_state) + interval(SESSION_GAP)
        )
        (first_day,) = late_views.agg(
            period_index(F.min("ts") - interval(SESSION_GAP), DAY)
        ).first()
        if first_day is None:
            return views
        day_partitions = [
            day for day in self.sessions.partitions() if int(day) >= first_day
        ]
        published_sessions = filter_by_keys(
            self.sessions.read_partitions(day_partitions, before=batch_id),
            late_views,
            ["userid"],
        )
        flagged_views = flag_views_near_sessions(
            flag_views_near_sessions(views, published_sessions, "published"),
            session_state,
            "open",
        )
        return flagged_views.where("open OR NOT published").drop("published", "open")

    def _cutoff(self, partial_sessions: DataFrame) -> Column:
        """Return the inclusive ``last_ts`` cutoff for closing sessions, relative to the latest one, which stays open."""
        return get_max_timestamp(partial_sessions, "last_ts") - interval(
            SESSION_GAP + self.settings.grace
        )


def hourly_totals_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream the views into exact totals per hour, gender and page, including the current partial hour."""
    return HourlyTotals.replay(spark, topics)


def join_coverage_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream the views and count matched and discarded traffic per closed minute."""
    return JoinCoverage.replay(spark, topics)


def viewer_sessions_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Sessionize the view stream and return closed sessions. A session ends after more than 30 minutes of inactivity."""
    return ViewerSessions.replay(spark, topics)
