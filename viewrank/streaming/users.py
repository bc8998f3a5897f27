"""Streaming jobs that consume the user changelog."""

from collections.abc import Iterator
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from viewrank.functions.times import format_hour_partition, interval
from viewrank.operators.lookup import lookup_join
from viewrank.operators.totals import MEASURES, group_totals, sum_columns
from viewrank.operators.users import LOG_ORDER, earliest_by_key, flatten_user_changes
from viewrank.operators.views import REQUIRED_FIELDS, VIEW_COLUMNS, filter_valid_views
from viewrank.plans.inputs import read
from viewrank.sinks.tables import AppendTable, MergedTable
from viewrank.storage import materialize, output_folder
from viewrank.streaming.deliveries import DailyDeliveries
from viewrank.streaming.job import StreamJob, folder_settings, union_topics
from viewrank.streaming.views import (
    GENDER_SCHEMA,
    VIEW_SCHEMA,
    open_user_table,
    split_topics,
    with_gender,
)

# Maximum delay between the arrival of a view and its user's first record. Must be less than an hour.
USER_WAIT_TIMEOUT = timedelta(minutes=10)

USER_TABLE_SCHEMA = (
    "msg_key string, userid string, gender string, regionid string, registertime bigint, "
    "log_offset bigint, log_partition bigint, deleted boolean"
)
LOGGED_VIEW_SCHEMA = f"log_partition bigint, log_offset bigint, {VIEW_SCHEMA}"
FIRST_RECORD_SCHEMA = "gender string, user_arrived_at timestamp_ntz"
ACTIVITY_COUNTS = ["users", "gained", "lost", "views", "viewtime", "distinctusers"]


class UserTable(StreamJob):
    """Upsert each micro-batch of user changes into a table of current users."""

    name = "user_table"
    inputs = ("user_changes",)

    @cached_property
    def users(self) -> MergedTable:
        return open_user_table(
            self.output / "users", USER_TABLE_SCHEMA, self.settings.compact_every
        )

    def queries(self) -> Iterator[DataStreamWriter]:
        yield self.each_batch(
            "users",
            flatten_user_changes(self.stream("user_changes")).drop("arrived_at"),
            self.users.apply,
        )

    def result(self) -> DataFrame:
        return self.users.read().where("NOT deleted").drop("log_partition", "deleted")


class UserActivity(StreamJob):
    """Maintain the user table, append enriched views, and report user and view metrics by gender per micro-batch."""

    name = "user_activity"
    whole_deliveries = True

    @cached_property
    def users(self) -> MergedTable:
        return open_user_table(
            self.output / "users", GENDER_SCHEMA, self.settings.compact_every
        )

    @cached_property
    def views(self) -> AppendTable:
        return AppendTable(self.output / "views", f"{VIEW_SCHEMA}, gender string")

    @cached_property
    def report(self) -> AppendTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in ACTIVITY_COUNTS)
        return AppendTable(
            self.output / "report", f"day date, gender string, {counts_ddl}"
        )

    def queries(self) -> Iterator[DataStreamWriter]:
        views = self.stream("pageviews").drop("msg_key", *LOG_ORDER)
        yield self.each_batch(
            "activity",
            union_topics(pageviews=views, users=self.stream("user_changes")),
            self._take,
        )

    def result(self) -> DataFrame:
        return self.report.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_report = self.report.read_batches([batch_id - 1]).where("users > 0")
        counts = previous_report.withColumns(
            {name: lit(0) for name in ACTIVITY_COUNTS if name != "users"}
        )
        day, has_views = batch_df.selectExpr(
            "string(date(max(arrived_at)))", "any(topic = 'pageviews')"
        ).first()
        views, changes = split_topics(batch_df)
        counts = counts.unionByName(
            self._apply(flatten_user_changes(changes), batch_id),
            allowMissingColumns=True,
        )
        if has_views:
            self.views.append(
                with_gender(
                    filter_valid_views(views).select(*REQUIRED_FIELDS), self.users
                ),
                batch_id,
            )
            activity = group_totals(
                self.views.read_batch(batch_id), ["gender"], MEASURES
            )
            counts = counts.unionByName(activity, allowMissingColumns=True)
        totals = counts.groupBy("gender").agg(*sum_columns(*ACTIVITY_COUNTS)).fillna(0)
        self.report.append(totals.withColumn("day", lit(day).cast("date")), batch_id)

    def _apply(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Upsert records into the user table and return a count delta for each user added to or removed from a gender."""
        self.users.apply(records, batch_id)
        batch_changes = self.users.changes.read_batch(batch_id)
        previous_records = self.users.lookup(batch_changes, before=batch_id).withColumn(
            "old", col("gender")
        )
        gender_changes = (
            batch_changes.unionByName(previous_records, allowMissingColumns=True)
            .groupBy("msg_key")
            .agg(
                F.max("old").alias("old"),
                max_by("gender", struct(*LOG_ORDER)).alias("new"),
            )
            .where("NOT old <=> new")
        )
        deltas = gender_changes.selectExpr(
            "stack(2, new, 1L, 1L, 0L, old, -1L, 0L, 1L) AS (gender, users, gained, lost)"
        )
        return deltas.where("gender IS NOT NULL")


class ViewsAwaitingUsers(StreamJob):
    """Append views that arrived shortly before their user's first record, enriched with that record's gender.

    A stream-stream join would keep every view in state keyed by user, making crawlers hot keys, and would need to
    know the lag of each user topic partition. Instead, only views that precede all of their user's records are
    buffered, in a table partitioned by hour. Each new first record is matched against the partitions covering the
    timeout before its arrival, regardless of how late it is processed.
    """

    name = "views_awaiting_users"
    whole_deliveries = True

    @cached_property
    def first_records(self) -> MergedTable:
        schema = f"userid string, {FIRST_RECORD_SCHEMA}, log_offset bigint, log_partition bigint"
        keep_earliest = partial(
            earliest_by_key, key="userid", order=["user_arrived_at", *LOG_ORDER]
        )
        return MergedTable(
            self.state / "first_records",
            schema,
            ["userid"],
            keep_earliest,
            self.settings.compact_every,
        )

    @cached_property
    def waiting(self) -> AppendTable:
        schema = f"{LOGGED_VIEW_SCHEMA}, arrived_at timestamp_ntz, arrival_hour string"
        return AppendTable(self.state / "waiting_views", schema, "arrival_hour")

    @cached_property
    def rescued(self) -> AppendTable:
        schema = f"{LOGGED_VIEW_SCHEMA}, {FIRST_RECORD_SCHEMA}, arrival_hour string"
        return AppendTable(self.output / "rescued_views", schema, "arrival_hour")

    def queries(self) -> Iterator[DataStreamWriter]:
        views = filter_valid_views(self.stream("pageviews")).select(
            *VIEW_COLUMNS, "arrived_at"
        )
        changes = flatten_user_changes(self.stream("user_changes"))
        user_records = changes.selectExpr(
            "msg_key AS userid", "gender", "arrived_at AS user_arrived_at", *LOG_ORDER
        )
        combined_stream = union_topics(
            pageviews=views.withColumn(
                "arrival_hour", format_hour_partition("arrived_at")
            ),
            users=user_records,
        )
        yield self.each_batch("rescue", combined_stream, self._rescue)

    def result(self) -> DataFrame:
        return self.rescued.read().drop("arrival_hour")

    def _rescue(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        batch_views, user_records = split_topics(batch_df)
        self.first_records.apply(user_records, batch_id)
        first_records = materialize(
            self.first_records.lookup(batch_df, before=batch_id + 1)
        )

        def with_first_record(views: DataFrame) -> DataFrame:
            return lookup_join(
                views.select(self.waiting.columns),
                first_records.drop(*LOG_ORDER),
                ["userid"],
                "left",
            )

        view_arrived_at = col("arrived_at")
        user_arrived_at = col("user_arrived_at")
        is_early = user_arrived_at.isNull() | (user_arrived_at > view_arrived_at)
        self.waiting.append(with_first_record(batch_views).where(is_early), batch_id)

        new_first_records = first_records.join(
            user_records, ["userid", *LOG_ORDER], "left_semi"
        )
        lookback_hours = explode(
            array(
                format_hour_partition(user_arrived_at - interval(USER_WAIT_TIMEOUT)),
                format_hour_partition(user_arrived_at),
            )
        )
        hour_partitions = (
            self.waiting.partitions_of(
                new_first_records.select(lookback_hours.alias("arrival_hour"))
            )
            if batch_id
            else []
        )
        views = self.waiting.read_batch(batch_id).union(
            self.waiting.read_partitions(hour_partitions, before=batch_id)
        )
        is_within_timeout = (user_arrived_at > view_arrived_at) & (
            user_arrived_at <= view_arrived_at + interval(USER_WAIT_TIMEOUT)
        )
        recovered_views = with_first_record(views).where(
            col("gender").isNotNull() & is_within_timeout
        )
        self.rescued.append_unseen(recovered_views.distinct(), LOG_ORDER, batch_id)


def user_table_upsert(spark: SparkSession, topics: str) -> DataFrame:
    """Stream user changes into the table of current users, applying inserts, updates and deletes by key."""
    return UserTable.replay(spark, topics)


def user_table_join_stream(
    spark: SparkSession, topics: str, output: str | None = None
) -> DataFrame:
    """Replay both topics by arrival date and report daily user counts, users gained and lost, and views per gender.

    Calling it again with the same ``output`` resumes with the records that have not been delivered yet.
    """
    work_dir = output_folder(spark, output)
    deliveries = DailyDeliveries(
        work_dir / "inbox",
        pageviews=read(spark, topics, "pageviews").drop("msg_key"),
        user_changes=read(spark, topics, "user_changes").drop("ts"),
    )
    job = UserActivity(spark, folder_settings(topics, work_dir, **deliveries.locations))
    for _ in deliveries:
        job.run_once()
    return job.result()


def views_awaiting_users_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream both topics and recover views that arrived up to ten minutes before their user's first record."""
    return ViewsAwaitingUsers.replay(spark, topics)
