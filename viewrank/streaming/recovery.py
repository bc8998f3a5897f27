"""Raw page view ingestion that retries frames whose schemas are not registered yet."""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substring, when
from pyspark.sql.streaming import DataStreamWriter

from viewrank.functions.avro import HEADER_BYTES, frame_schema_id
from viewrank.functions.times import format_hour_partition
from viewrank.operators.lookup import lookup_join
from viewrank.operators.users import LOG_ORDER
from viewrank.schemas import FRAMES, VIEW_RECORD, ddl
from viewrank.sinks.tables import AppendTable, SnapshotTable
from viewrank.sources.frames import OK, decode_views
from viewrank.sources.registry import is_url
from viewrank.storage import cached, materialize
from viewrank.streaming.ingest import PageviewIngest
from viewrank.streaming.job import union_topics


class RecoveringIngest(PageviewIngest):
    """Ingest raw views, buffering frames with an unknown schema and retrying them once it is registered.

    Each micro-batch checks the registry for the pending schema IDs. A change to a stored registry also triggers
    a micro-batch. Buffered frames are reread only on release, and only from their hourly partitions.
    """

    name = "recovering_ingest"
    whole_deliveries = True

    @cached_property
    def held(self) -> AppendTable:
        """All frames ever buffered. ``held_in`` is the 1-based number of the batch that buffered each frame."""
        schema = f"{ddl(FRAMES)}, schema_id bigint, held_in bigint, arrival_hour string"
        return AppendTable(self.output / "held_frames", schema, "arrival_hour")

    @cached_property
    def releases(self) -> AppendTable:
        schema = f"log_offset bigint, log_partition bigint, released_in bigint, status string, {ddl(VIEW_RECORD)}"
        return AppendTable(self.output / "releases", schema)

    @cached_property
    def awaited(self) -> SnapshotTable:
        """The headers of pending frames, stored in ``payload``, and the hourly partitions containing those frames."""
        return SnapshotTable(
            self.state / "awaited_schemas", "payload binary, arrival_hour string"
        )

    def queries(self) -> Iterator[DataStreamWriter]:
        streams = {"frames": self.stream("pageview_frames")}
        if not is_url(self.settings.registry_schemas):
            streams["registry"] = self.stream("registry_schemas").select()
        yield self.each_batch("frames", union_topics(**streams), self.take)

    def take(self, frames: DataFrame, batch_id: int) -> None:
        frames = materialize(frames.where("topic = 'frames'").drop("topic").distinct())
        pending_headers = self.awaited.read(before=batch_id)
        registry = self.registry.for_frames(
            frames.select("payload").union(pending_headers.select("payload"))
        )
        schema_id = frame_schema_id("payload")
        batch_number = lit(batch_id + 1).cast("long")
        # Persist unresolved headers first, so a retried batch buffers the same frames even if schemas were added since.
        headers = frames.select(
            substring("payload", 1, HEADER_BYTES), format_hour_partition("arrived_at")
        )
        is_unknown = schema_id.isNotNull() & ~schema_id.isin(registry.ids())
        self.awaited.replace(
            pending_headers.union(headers).where(is_unknown).distinct(), batch_id
        )
        unknown_ids = (
            self.awaited.read_batch(batch_id)
            .select(schema_id.alias("schema_id"))
            .distinct()
        )

        def join_unknown_ids(df: DataFrame, how: str) -> DataFrame:
            return lookup_join(
                df.withColumn("schema_id", schema_id), unknown_ids, ["schema_id"], how
            )

        unresolved_frames = join_unknown_ids(frames, "inner").withColumns(
            {
                "held_in": batch_number,
                "arrival_hour": format_hour_partition("arrived_at"),
            }
        )
        self.held.append_unseen(unresolved_frames, LOG_ORDER, batch_id)

        resolved_rows = (
            join_unknown_ids(pending_headers, "left_anti")
            .select("schema_id", "arrival_hour")
            .collect()
        )
        buffered_frames = self.held.read_partitions(
            {row.arrival_hour for row in resolved_rows}, before=batch_id
        )
        released_frames = buffered_frames.where(
            col("schema_id").isin({row.schema_id for row in resolved_rows})
        )
        frames_to_decode = (
            join_unknown_ids(frames, "left_anti")
            .unionByName(released_frames, allowMissingColumns=True)
            .drop("schema_id")
        )
        with cached(decode_views(frames_to_decode, registry)) as decoded:
            self.releases.append(
                decoded.where("held_in IS NOT NULL").withColumn(
                    "released_in", batch_number
                ),
                batch_id,
            )
            self.store(decoded.drop("held_in", "arrival_hour").distinct(), batch_id)

    def result(self) -> DataFrame:
        """Return all frames ever buffered, marked ``waiting``, ``recovered`` (with decoded fields) or ``rejected``."""
        is_recovered = col("status") == OK
        status = (
            when(col("released_in").isNull(), "waiting")
            .when(is_recovered, "recovered")
            .otherwise("rejected")
        )
        fields = (
            when(is_recovered, col(name)).alias(name) for name in VIEW_RECORD.names
        )
        frame_history = self.held.read().join(
            self.releases.read(), list(LOG_ORDER), "left"
        )
        return frame_history.select(
            "log_partition",
            "log_offset",
            "schema_id",
            "held_in",
            "released_in",
            status.alias("status"),
            "ts",
            *fields,
        )
