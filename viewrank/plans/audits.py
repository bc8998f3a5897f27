"""Data quality audits of the topics: missing records, schema versions, high-volume users and late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit

from viewrank.functions.avro import frame_schema_id
from viewrank.operators.floods import flooded_windows
from viewrank.operators.lateness import (
    count_late_views_by_grace,
    aggregate_totals_with_grace,
    with_stream_time,
)
from viewrank.operators.offsets import compute_offset_coverage
from viewrank.operators.ranking import ENTRY_KEY
from viewrank.operators.views import VIEW_COLUMNS
from viewrank.plans.inputs import read, read_enriched_views, read_valid_views
from viewrank.storage import materialize

# Candidates range from no grace period to one that keeps a window open for a day from its start.
CANDIDATE_GRACE_SECONDS = (0, 10, 60, 600, 3_600, 86_340)


def log_gap_audit(spark: SparkSession, topics: str) -> DataFrame:
    """Report missing and redelivered records for each partition of the two decoded topics."""
    view_offsets, user_offsets = (
        read(spark, topics, name).select(
            lit(name).alias("source_table"), "log_partition", "log_offset"
        )
        for name in ("pageviews", "user_changes")
    )
    return compute_offset_coverage(
        view_offsets.union(user_offsets), ["source_table", "log_partition"]
    )


def frame_schema_usage(spark: SparkSession, topics: str) -> DataFrame:
    """Report the schema IDs that producers use on each raw topic and whether they are registered for that topic."""
    view_frames, user_frames = (
        read(spark, topics, name).withColumn("topic", lit(topic))
        for topic, name in (("pageviews", "pageview_frames"), ("users", "user_frames"))
    )
    usage = (
        view_frames.union(user_frames)
        .groupBy("topic", frame_schema_id("payload").alias("schema_id"))
        .agg(
            count("*").alias("frames"),
            F.sum(length("payload")).alias("payload_bytes"),
            F.max("arrived_at").alias("last_arrived"),
        )
        .where(col("schema_id").isNotNull())
    )
    is_expected = (
        col("subject").eqNullSafe(concat("topic", lit("-value"))).alias("expected")
    )
    return usage.join(
        read(spark, topics, "registry_schemas"), "schema_id", "left"
    ).select(
        "topic",
        "schema_id",
        "subject",
        "schema_version",
        is_expected,
        "frames",
        "payload_bytes",
        "last_arrived",
    )


def flooding_users(spark: SparkSession, topics: str) -> DataFrame:
    """Summarize the users, with or without a profile, who exceed the view limit in a hopping window."""
    return (
        flooded_windows(read_valid_views(spark, topics))
        .groupBy("userid")
        .agg(
            count("*").alias("windows"),
            F.max("views").alias("peak_views"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )


def grace_loss_profile(
    spark: SparkSession,
    topics: str,
    grace_seconds: Sequence[int] = CANDIDATE_GRACE_SECONDS,
) -> DataFrame:
    """Count the views that each candidate grace period would drop from some or all of their hopping windows."""
    return count_late_views_by_grace(read_valid_views(spark, topics), grace_seconds)


def window_totals_with_grace(spark: SparkSession, topics: str) -> DataFrame:
    """Compute on-time totals and late view counts per window, reading each log partition in offset order."""
    # Computing stream time takes up to three passes over the views, so materialize to avoid repeating the user join.
    views = materialize(
        read_enriched_views(spark, topics).select("gender", *VIEW_COLUMNS)
    )
    totals = aggregate_totals_with_grace(with_stream_time(views), "stream_time")
    return totals.select(*ENTRY_KEY, "views", "viewtime", "distinctusers", "late_views")
