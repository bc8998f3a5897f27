"""All-time peaks of closed-window totals, persisted across runs with no expiry."""

from collections.abc import Iterator
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from viewrank.operators.peaks import peaks, running_peaks
from viewrank.operators.ranking import top_k
from viewrank.operators.totals import MEASURES, PAGE_KEY
from viewrank.schemas import TOP_PAGE_RECORD
from viewrank.sinks.messages import with_record
from viewrank.sinks.tables import AppendTable, MergedTable, SnapshotTable
from viewrank.storage import materialize
from viewrank.streaming.windows import WindowJob

PEAK_SCHEMA = (
    "gender string, pageid string, distinctusers bigint, views bigint, viewtime bigint"
)
RECORD_SCHEMA = "gender string, pageid string, viewtime bigint, distinctusers bigint"


class PeakTopPages(WindowJob):
    """Track every page's peaks and publish each gender's top pages by peak view time.

    Spark does not allow an unbounded aggregation after a watermarked one, so an intermediate table links two
    queries. The second keeps the peaks in state and emits only those updated by a batch. Peaks never decrease,
    so the new ranking can be computed from those rows and the previous ranking.
    """

    name = "peak_top_pages"
    pinned_settings = (
        "window_seconds",
        "advance_seconds",
        "peak_retention_seconds",
        "list_length",
    )
    measures = MEASURES
    holds_views = True

    @property
    def grace(self) -> timedelta:
        return (
            timedelta(seconds=self.settings.peak_retention_seconds) - self.windows.size
        )

    @cached_property
    def closed_totals(self) -> AppendTable:
        """Intermediate table of each page's maximum totals across the windows closed by each batch."""
        return AppendTable(self.state / "closed_totals", PEAK_SCHEMA)

    @cached_property
    def leaderboard(self) -> SnapshotTable:
        return SnapshotTable(self.output / "leaderboard", f"{PEAK_SCHEMA}, rank bigint")

    @cached_property
    def messages(self) -> AppendTable:
        return AppendTable(
            self.output / "messages",
            f"key string, rank bigint, value {TOP_PAGE_RECORD.simpleString()}",
        )

    def queries(self) -> Iterator[DataStreamWriter]:
        yield from super().queries()
        all_time_peaks = peaks(self.closed_totals.stream(), MEASURES)
        yield self.each_batch("peaks", all_time_peaks, self._update_lists).outputMode(
            "update"
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        self.closed_totals.append(peaks(totals, MEASURES), batch_id)

    def result(self) -> DataFrame:
        return self.leaderboard.read()

    def _update_lists(self, updated_peaks: DataFrame, batch_id: int) -> None:
        candidates = peaks(
            updated_peaks.unionByName(
                self.leaderboard.read(before=batch_id).drop("rank")
            ),
            MEASURES,
        )
        self.leaderboard.replace(
            top_k(candidates, ["gender"], self.settings.list_length), batch_id
        )
        self.messages.append(
            with_record(self.leaderboard.read_batch(batch_id)), batch_id
        )


class PeakChangelog(WindowJob):
    """Append a row whenever a closed window sets a new peak for a page's view time or distinct users."""

    name = "peak_changelog"

    @cached_property
    def changelog(self) -> AppendTable:
        return AppendTable(
            self.output / "changelog", f"window_start timestamp_ntz, {RECORD_SCHEMA}"
        )

    @cached_property
    def records(self) -> MergedTable:
        merge_peaks = partial(peaks, measures=self.measures)
        return MergedTable(
            self.state / "records",
            RECORD_SCHEMA,
            PAGE_KEY,
            merge_peaks,
            self.settings.compact_every,
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            totals = materialize(totals)
            totals = totals.unionByName(
                self.records.lookup(totals, before=batch_id), allowMissingColumns=True
            )
        peaks_df = running_peaks(totals, self.measures)
        self.changelog.append(
            peaks_df.where("is_record AND window_start IS NOT NULL"), batch_id
        )
        self.records.apply(self.changelog.read_batch(batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.changelog.read()


def peak_top_pages_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream views into each gender's top pages by all-time peak, over windows that started at least a day ago."""
    return PeakTopPages.replay(spark, topics)


def peak_changelog_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream views into a changelog of each page's peaks, with both running maximums after each change."""
    return PeakChangelog.replay(spark, topics)
