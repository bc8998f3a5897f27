"""Base classes for streaming jobs that publish results once per closed window."""

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from viewrank.functions.windows import Hopping
from viewrank.operators.samples import Sample
from viewrank.operators.task_sizes import sample_rows, materialize_sample
from viewrank.operators.totals import PAGE_KEY, RANKING_MEASURES, range_totals
from viewrank.operators.users import enrich_on_arrival
from viewrank.session import scanned_bytes
from viewrank.sinks.tables import MergedTable
from viewrank.storage import materialize
from viewrank.streaming.closing import OpenWindowBuffer, aggregate_with_watermark
from viewrank.streaming.views import GENDER_SCHEMA, VIEW_SCHEMA, ViewJob, with_gender

# Up to this users-to-views size ratio, joining all users is cheaper than scanning the views for their user IDs.
MINOR_USERS_SHARE = 0.25


class WindowJob(ViewJob):
    """Join views to users, aggregate each window once it closes, and :meth:`publish` the totals.

    The *backlog* is all data available on the first run. Nearly all of its windows are already closed, so they are
    published directly from the buffered views, several days at a time. Later windows use a watermarked aggregation,
    unless the job is configured to keep buffering views.
    """

    pinned_settings = (
        "window_seconds",
        "advance_seconds",
        "grace_seconds",
        "hold_views",
    )
    by: ClassVar[Sequence[str]] = PAGE_KEY
    measures: ClassVar[Sequence[str]] = RANKING_MEASURES
    held_schema: ClassVar[str] = f"{VIEW_SCHEMA}, gender string"
    joins_on_closing: ClassVar[bool] = False

    @property
    def windows(self) -> Hopping:
        return self.settings.windows

    @property
    def grace(self) -> timedelta:
        return self.settings.grace

    @property
    def holds_views(self) -> bool:
        return self.settings.hold_views

    @cached_property
    def held(self) -> OpenWindowBuffer:
        return OpenWindowBuffer(
            self.state,
            self.held_schema,
            self.windows,
            self.grace,
            self.on_closing,
            self.joins_on_closing,
        )

    def queries(self) -> Iterator[DataStreamWriter]:
        yield from super().queries()
        self._publish_held()
        if not self._stop.is_set() and (
            self.holds_views or self.held.last_closing().first_open is None
        ):
            self.held.close(self.settings.backlog_days)
            self._publish_held()
        if (
            not self._stop.is_set()
            and self.held.table.next_batch() > self.held.last_closing().end_batch
        ):
            yield self._watermarked_query()

    def take(self, views: DataFrame, batch_id: int) -> None:
        self.held.hold(self.on_arrival(views), batch_id)

    def on_arrival(self, views: DataFrame) -> DataFrame:
        """Transform incoming views to :attr:`held_schema` for buffering."""
        return with_gender(views, self.users)

    def on_closing(self, views: DataFrame) -> tuple[DataFrame, Sample | None]:
        """Prepare buffered views for aggregation, with ``ts``, ``userid``, ``viewtime`` and the :attr:`by` columns.

        Also return a sample, so that :meth:`totals` can size its tasks without evaluating every view twice.
        """
        return views, sample_rows(views)

    def open_windows(self, views: DataFrame, first_open: int) -> DataFrame:
        """Aggregate open windows. Per-user state rows give exact distinct counts without growing sets or hot page keys."""
        keys = [*self.by, "userid"] if "distinctusers" in self.measures else self.by
        return aggregate_with_watermark(
            views, first_open, self.windows, self.grace, keys
        )

    def totals(
        self, closed_ranges: DataFrame, sample: Sample | None = None
    ) -> DataFrame:
        """Compute :attr:`measures` per ``window_start`` and group from rows that each cover a range of windows."""
        return range_totals(closed_ranges, self.measures, self.windows, self.by, sample)

    @abstractmethod
    def publish(self, totals: DataFrame, batch_id: int) -> None:
        """Write results from the totals of newly closed windows. The batch may be retried after a failure.

        Each window closes all at once, and never before an earlier window. Batch IDs increase but may have gaps.
        """

    def _publish_closed(
        self, closed_ranges: DataFrame, batch_id: int, sample: Sample | None = None
    ) -> None:
        self.publish(self.totals(closed_ranges, sample), batch_id)

    def _publish_held(self) -> None:
        for step in self.held.unpublished_steps():
            self.run_unless_stopped(
                partial(self.held.publish, step, self._publish_closed)
            )

    def _watermarked_query(self) -> DataStreamWriter:
        backlog = self.held.last_closing()

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not (closed_ranges := materialize(batch_df)).isEmpty():
                self._publish_closed(closed_ranges, backlog.next_step + batch_id)

        windowed_stream = self.open_windows(
            self.held.table.stream(), backlog.first_open
        )
        return self.each_batch("windows", windowed_stream, publish_batch).outputMode(
            "append"
        )


class AsOfWindowJob(WindowJob):
    """A window job that enriches each view with its user's gender as of the view's arrival time.

    The user topic may lag behind the views, so views are buffered unchanged and joined when their windows close.
    """

    held_schema = f"{VIEW_SCHEMA}, arrived_at timestamp_ntz"
    holds_views = True
    joins_on_closing = True

    @cached_property
    def users(self) -> MergedTable:
        """The full user history, since the as-of join for a late view may need any version."""
        schema = f"{GENDER_SCHEMA}, arrived_at timestamp_ntz"
        return MergedTable(
            self.state / "users",
            schema,
            ["msg_key"],
            lambda df: df,
            self.settings.compact_every,
        )

    def on_arrival(self, views: DataFrame) -> DataFrame:
        return views

    def on_closing(self, views: DataFrame) -> tuple[DataFrame, Sample | None]:
        """Apply the as-of join. One pre-join sample detects hot keys and sizes aggregation tasks, so the join runs once."""
        sample = materialize_sample(views)
        user_history = self.users.read()
        if (
            not sample
            or scanned_bytes(user_history) > MINOR_USERS_SHARE * sample.whole_bytes()
        ):
            user_history = materialize(
                self.users.lookup(views.selectExpr("userid AS msg_key"))
            )
        join_as_of = partial(enrich_on_arrival, records=user_history)
        return join_as_of(views, sample=sample), (
            sample.through(join_as_of) if sample else None
        )
