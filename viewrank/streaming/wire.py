"""End-to-end ranking jobs that consume raw frames and produce wire-format messages."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from viewrank.operators.ranking import rank_windows
from viewrank.operators.views import REQUIRED_FIELDS
from viewrank.settings import SettingsError
from viewrank.sinks.messages import with_frame
from viewrank.sinks.tables import AppendTable, SnapshotTable
from viewrank.sources import kafka
from viewrank.sources.frames import (
    QUARANTINE_SCHEMA,
    decode_users,
    decode_views,
    filter_invalid_frames,
    filter_valid_frames,
)
from viewrank.sources.registry import (
    TOP_PAGES,
    RegistryClient,
    StoredRegistry,
    open_registry,
)
from viewrank.storage import cached
from viewrank.streaming.leaderboards import LatestTopPages
from viewrank.streaming.peaks import PeakTopPages
from viewrank.streaming.views import ViewJob
from viewrank.streaming.windows import AsOfWindowJob, WindowJob

RAW_INPUTS = ("pageview_frames", "user_frames", "registry_schemas")


class RawTopicsJob(ViewJob):
    """Base class for jobs that decode views and user changes from the raw topics and quarantine invalid frames."""

    inputs = RAW_INPUTS

    @cached_property
    def registry(self) -> StoredRegistry | RegistryClient:
        return open_registry(self.spark, self.settings.registry_schemas)

    def quarantine(self, topic: str) -> AppendTable:
        return AppendTable(self.output / "quarantine" / topic, QUARANTINE_SCHEMA)

    def user_query(self) -> DataStreamWriter:
        return self._decoding("user_frames", decode_users, self.users.apply)

    def view_query(self) -> DataStreamWriter:
        def process_views(views: DataFrame, batch_id: int) -> None:
            self.take(views.select(*REQUIRED_FIELDS, "arrived_at"), batch_id)

        return self._decoding("pageview_frames", decode_views, process_views)

    def _decoding(
        self,
        topic: str,
        decode: Callable,
        process_batch: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        def decode_batch(frames: DataFrame, batch_id: int) -> None:
            with cached(decode(frames, self.registry.for_frames(frames))) as decoded:
                self.quarantine(topic).append(filter_invalid_frames(decoded), batch_id)
                process_batch(filter_valid_frames(decoded), batch_id)

        return self.each_batch(topic, self.stream(topic), decode_batch)


class TopPagesFromFrames(RawTopicsJob, WindowJob):
    """Rank top pages from the raw topics, appending each ranking entry once as a frame keyed by gender."""

    name = "top_pages_from_frames"

    @cached_property
    def messages(self) -> AppendTable:
        schema = "key string, value binary, window_start timestamp_ntz, rank bigint, pageid string"
        return AppendTable(self.output / "messages", schema)

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        schema_id = self.registry.for_subject(TOP_PAGES).newest_id(TOP_PAGES)
        self.messages.append(
            with_frame(rank_windows(totals, self.settings.list_length), schema_id),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.messages.read().selectExpr(
            "window_start",
            "key AS gender",
            "rank",
            "pageid",
            "hex(value) AS payload_hex",
        )


class LiveService(RawTopicsJob, AsOfWindowJob):
    """Enrich raw views with user gender as of arrival time, and publish the full ``leaderboard`` after each run.

    If ``kafka`` is configured, the job consumes from and produces to Kafka; otherwise it reads the stored raw topics.
    In both cases, the ``outbox`` table holds the most recently published messages.
    """

    leaderboard: SnapshotTable

    @property
    def inputs(self) -> tuple[str, ...]:
        return ("registry_schemas",) if self.settings.kafka else RAW_INPUTS

    @cached_property
    def outbox(self) -> SnapshotTable:
        return SnapshotTable(
            self.output / "outbox",
            f"{self.leaderboard.schema}, key string, value binary",
        )

    def stream(self, topic: str) -> DataFrame:
        if not (kafka_settings := self.settings.kafka):
            return super().stream(topic)
        kafka_topics = {
            "pageview_frames": kafka_settings.pageviews_topic,
            "user_frames": kafka_settings.users_topic,
        }
        return kafka.stream_frames(self.spark, kafka_settings, kafka_topics[topic])

    def run_once(self) -> None:
        if not (
            output_schema := self.registry.for_subject(TOP_PAGES).newest_writable(
                TOP_PAGES
            )
        ):
            raise SettingsError(
                f"{TOP_PAGES.name} has no schema with just {', '.join(TOP_PAGES.record.names)}"
            )
        super().run_once()
        self.outbox.replace(with_frame(self.leaderboard.read(), *output_schema))
        if self.settings.kafka:
            sorted_messages = (
                self.outbox.read()
                .repartition("key")
                .sortWithinPartitions("key", "rank")
            )
            kafka.send_messages(sorted_messages, self.settings.kafka)

    def result(self) -> DataFrame:
        return (
            self.outbox.read()
            .withColumn("payload_hex", F.hex("value"))
            .drop("key", "value")
        )


class LiveTopPages(LiveService, LatestTopPages):
    """Consume the raw topics and publish each gender's top pages for its latest closed window every minute."""

    name = "live_top_pages"


class LivePeakPages(LiveService, PeakTopPages):
    """Consume the raw topics and publish each gender's top pages by all-time peak every minute."""

    name = "live_peak_pages"


def top_pages_from_frames(spark: SparkSession, topics: str) -> DataFrame:
    """Stream the raw topics and emit one encoded message per closed window, gender and rank."""
    return TopPagesFromFrames.replay(spark, topics)


def live_top_pages_service(spark: SparkSession, topics: str) -> DataFrame:
    """Return the messages the live service publishes after catching up with the stored raw topics."""
    return LiveTopPages.replay(spark, topics)


def live_peak_pages_service(spark: SparkSession, topics: str) -> DataFrame:
    """Return the messages the live service publishes when ranking by all-time peak instead of the latest window."""
    return LivePeakPages.replay(spark, topics)
