"""Base job and helpers for streaming valid page views and enriching them with user gender."""

from abc import abstractmethod
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from viewrank.operators.lookup import is_small_by_file_size, lookup_join
from viewrank.operators.users import latest_by_key, flatten_user_changes
from viewrank.operators.views import REQUIRED_FIELDS, filter_valid_views
from viewrank.session import scanned_bytes
from viewrank.sinks.tables import MergedTable
from viewrank.storage import Folder, materialize
from viewrank.streaming.job import StreamJob

VIEW_SCHEMA = "ts timestamp_ntz, userid string, pageid string, viewtime bigint"
GENDER_SCHEMA = "msg_key string, log_offset bigint, log_partition bigint, gender string"
# Sources without size statistics, such as Kafka, get a default size estimate above this threshold.
UNKNOWN_SIZE_BYTES = 1 << 50


class ViewJob(StreamJob):
    """Base class for jobs that upsert new user changes into a user table before processing new views."""

    runs_in_turns = True

    @cached_property
    def users(self) -> MergedTable:
        return open_user_table(
            self.state / "users", GENDER_SCHEMA, self.settings.compact_every
        )

    def queries(self) -> Iterator[DataStreamWriter]:
        yield self.user_query()
        yield self.view_query()

    def user_query(self) -> DataStreamWriter:
        user_records = flatten_user_changes(self.stream("user_changes")).select(
            self.users.changes.columns
        )
        return self.each_batch("users", user_records, self.users.apply)

    def view_query(self) -> DataStreamWriter:
        views = filter_valid_views(self.stream("pageviews")).select(
            *REQUIRED_FIELDS, "arrived_at"
        )
        return self.each_batch("views", views, self.take)

    @abstractmethod
    def take(self, views: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of valid views and write the results. The batch may be retried after a failure."""


def open_user_table(folder: Folder, schema: str, compact_every: int) -> MergedTable:
    """Open a table of the latest record per user. Tombstones are kept so older records cannot restore deleted users."""
    return MergedTable(
        folder,
        schema,
        ["msg_key"],
        lambda df: latest_by_key(df, "msg_key"),
        compact_every,
    )


def with_gender(views: DataFrame, users: MergedTable, how: str = "inner") -> DataFrame:
    """Enrich views with each user's current gender.

    If the user table is larger than the views, only the referenced users are merged and joined. That lookup requires
    materializing the views, so merging all users is cheaper when the views are the larger side.
    """
    user_records = users.read()
    if not is_small_by_file_size(user_records):
        if not scanned_bytes(user_records) <= scanned_bytes(views) < UNKNOWN_SIZE_BYTES:
            views = materialize(views)
            user_records = users.lookup(views.selectExpr("userid AS msg_key"))
        user_records = materialize(user_records.select("msg_key", "gender"))
    gender_lookup = user_records.where("gender IS NOT NULL").selectExpr(
        "msg_key AS userid", "gender"
    )
    return lookup_join(views, gender_lookup, ["userid"], how)


def split_topics(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a combined micro-batch into page views and user records."""
    return batch_df.where("topic = 'pageviews'"), batch_df.where("topic = 'users'")
