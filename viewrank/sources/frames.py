"""Decode raw topics using the schema ID in each frame's header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, when

from viewrank.functions.avro import frame_schema_id, read_frame
from viewrank.sources.registry import USERS, VIEWS, RegistrySnapshot, Subject

OK = "ok"

QUARANTINE_SCHEMA = (
    "log_partition bigint, log_offset bigint, arrived_at timestamp_ntz, ts timestamp_ntz, "
    "msg_key string, payload binary, status string"
)


def decode_frames(
    frames: DataFrame, registry: RegistrySnapshot, subject: Subject
) -> DataFrame:
    """Add ``schema_id``, ``status`` and the subject's required fields to every frame.

    The status is ``empty``, ``bad_header``, ``unknown_schema``, ``bad_body`` or ``ok``; the fields are
    null unless it is ``ok``. Fields are resolved by name, so schema versions may add or reorder them.
    """
    layouts = registry.layouts(subject)
    status = (
        when(col("payload").isNull(), "empty")
        .when(col("schema_id").isNull(), "bad_header")
        .when(~col("schema_id").isin(list(layouts)), "unknown_schema")
        .when(col("_record").isNull(), "bad_body")
        .otherwise(OK)
    )
    return (
        frames.withColumn("schema_id", frame_schema_id("payload"))
        # The explode blocks predicate pushdown, so each frame is decoded only once.
        .withColumn(
            "_record",
            explode(array(read_frame("payload", "schema_id", layouts, subject.record))),
        ).select(*frames.columns, "schema_id", status.alias("status"), "_record.*")
    )


def decode_views(frames: DataFrame, registry: RegistrySnapshot) -> DataFrame:
    """Decode page-view frames. Views without an event time are marked invalid with status ``no_time``."""
    status = when((col("status") == OK) & col("ts").isNull(), "no_time").otherwise(
        col("status")
    )
    return _clear_decoded_payloads(
        decode_frames(frames, registry, VIEWS).withColumn("status", status)
    )


def decode_users(frames: DataFrame, registry: RegistrySnapshot) -> DataFrame:
    """Decode user frames and add a ``deleted`` flag.

    A null payload is a valid tombstone. Frames without a key are marked invalid with status ``no_key``.
    """
    is_tombstone = col("payload").isNull()
    status = (
        when(col("msg_key").isNull(), "no_key")
        .when(is_tombstone, OK)
        .otherwise(col("status"))
    )
    decoded = decode_frames(frames, registry, USERS).withColumns(
        {"deleted": is_tombstone, "status": status}
    )
    return _clear_decoded_payloads(decoded)


def filter_valid_frames(decoded: DataFrame) -> DataFrame:
    return decoded.where(col("status") == OK)


def filter_invalid_frames(decoded: DataFrame) -> DataFrame:
    return decoded.where(col("status") != OK)


def _clear_decoded_payloads(decoded: DataFrame) -> DataFrame:
    """Set ``payload`` to null for valid frames, since only quarantined frames need it downstream."""
    return decoded.withColumn("payload", when(col("status") != OK, col("payload")))
