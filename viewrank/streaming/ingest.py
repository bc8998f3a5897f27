"""Jobs that ingest at-least-once topics into deduplicated tables.

A duplicate can arrive arbitrarily late, so no watermark could safely evict ``dropDuplicates`` state. The jobs
deduplicate against the output table instead: duplicates share an hour partition, so each delivery is compared
only with the partitions it touches.
"""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from viewrank.functions.times import format_hour_partition
from viewrank.operators.users import LOG_ORDER
from viewrank.operators.views import REQUIRED_FIELDS, filter_valid_views
from viewrank.schemas import PAGE_VIEWS, ddl
from viewrank.sinks.tables import AppendTable
from viewrank.sources.frames import (
    OK,
    QUARANTINE_SCHEMA,
    decode_views,
    filter_invalid_frames,
    filter_valid_frames,
)
from viewrank.sources.registry import RegistryClient, StoredRegistry, open_registry
from viewrank.storage import cached
from viewrank.streaming.job import StreamJob
from viewrank.streaming.views import VIEW_SCHEMA


class DeduplicatedViews(StreamJob):
    """Append valid views to a table, dropping duplicates caused by log redelivery or producer retries."""

    name = "deduplicated_views"
    inputs = ("pageviews",)

    @cached_property
    def views(self) -> AppendTable:
        return AppendTable(self.output / "views", f"{VIEW_SCHEMA}, hour string", "hour")

    def queries(self) -> Iterator[DataStreamWriter]:
        yield self.each_batch(
            "views",
            filter_valid_views(self.stream("pageviews")).select(*REQUIRED_FIELDS),
            self._store,
        )

    def result(self) -> DataFrame:
        return self.views.read().drop("hour")

    def _store(self, views: DataFrame, batch_id: int) -> None:
        self.views.append_unseen(
            views.distinct().withColumn("hour", format_hour_partition("ts")),
            REQUIRED_FIELDS,
            batch_id,
        )


class PageviewIngest(StreamJob):
    """Decode and deduplicate raw page views into a typed table, and quarantine invalid records."""

    name = "pageview_ingest"
    inputs = ("pageview_frames", "registry_schemas")

    @cached_property
    def registry(self) -> StoredRegistry | RegistryClient:
        return open_registry(self.spark, self.settings.registry_schemas)

    @cached_property
    def views(self) -> AppendTable:
        return AppendTable(
            self.output / "views",
            f"{ddl(PAGE_VIEWS)}, arrival_hour string",
            "arrival_hour",
        )

    @cached_property
    def quarantine(self) -> AppendTable:
        return AppendTable(
            self.output / "quarantine",
            f"{QUARANTINE_SCHEMA}, arrival_hour string",
            "arrival_hour",
        )

    def queries(self) -> Iterator[DataStreamWriter]:
        yield self.each_batch("frames", self.stream("pageview_frames"), self.take)

    def take(self, frames: DataFrame, batch_id: int) -> None:
        with cached(
            decode_views(frames, self.registry.for_frames(frames)).distinct()
        ) as decoded:
            self.store(decoded, batch_id)

    def store(self, decoded: DataFrame, batch_id: int) -> None:
        """Append the decoded frames that are not already stored. The input must be deduplicated."""
        decoded = decoded.withColumn(
            "arrival_hour", format_hour_partition("arrived_at")
        )
        self.views.append_unseen(filter_valid_frames(decoded), LOG_ORDER, batch_id)
        self.quarantine.append_unseen(
            filter_invalid_frames(decoded), LOG_ORDER, batch_id
        )

    def result(self) -> DataFrame:
        valid_records = self.views.read().withColumn("status", lit(OK))
        all_records = valid_records.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_records.select(
            "log_partition",
            "log_offset",
            "status",
            "ts",
            "viewtime",
            "userid",
            "pageid",
        )


def deduplicated_views_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream views into a table deduplicated by timestamp, user, page and view time."""
    return DeduplicatedViews.replay(spark, topics)


def pageview_frame_ingest(spark: SparkSession, topics: str) -> DataFrame:
    """Stream raw page views into typed and quarantine tables, and return every record with its status."""
    return PageviewIngest.replay(spark, topics)
