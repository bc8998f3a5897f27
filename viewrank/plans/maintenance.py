"""Batch table maintenance jobs: backfill, corrections, validation, erasure, reconciliation and the user lookup table.

Each job writes its tables to the ``output`` directory and is safe to rerun against it. If ``output`` is
omitted, the job does a dry run in a scratch directory.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, to_date, zeroifnull

from viewrank.functions.times import HOUR, period_start
from viewrank.functions.windows import RANKING_WINDOWS
from viewrank.operators.fates import view_fates
from viewrank.operators.lateness import aggregate_on_time_and_final_totals
from viewrank.operators.lookup import lookup_join
from viewrank.operators.ranking import (
    LIST_KEY,
    RANKING_SCHEMA,
    apply_corrections,
    diff_rankings,
    rank_windows,
    top_k,
)
from viewrank.operators.totals import MEASURES, hopping_totals, sum_columns
from viewrank.operators.users import (
    LOG_ORDER,
    latest_by_key,
    get_users_with_gender,
    get_latest_user_states,
)
from viewrank.operators.views import is_valid, validation_status
from viewrank.plans.inputs import read, read_enriched_views, read_user_records
from viewrank.schemas import PAGE_VIEWS, ddl
from viewrank.sinks.tables import AppendTable, PartitionedTable, SnapshotTable
from viewrank.sources.frames import (
    QUARANTINE_SCHEMA,
    decode_users,
    filter_invalid_frames,
    filter_valid_frames,
)
from viewrank.sources.registry import StoredRegistry
from viewrank.sources.topics import validate_topic_schema, topic_path
from viewrank.storage import materialize, output_folder

BACKFILL_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, gender string, pageid string, "
    "distinctusers bigint, viewtime bigint, rank bigint, views bigint, day date"
)
HISTORY_SCHEMA = f"{ddl(PAGE_VIEWS)}, arrival_day date"
USER_LOOKUP_SCHEMA = "msg_key string, userid string, gender string, regionid string, registertime bigint, schema_id bigint"
AUDIT_SCHEMA = "log_partition bigint, log_offset bigint, arrived_at timestamp_ntz, viewtime bigint, fate string, arrival_day date"


class ReconciliationError(RuntimeError):
    """Raised when views are missing from or duplicated in the audit table."""


def top_pages_backfill(
    spark: SparkSession, topics: str, output: str | None = None
) -> DataFrame:
    """Backfill all hopping window rankings into a table partitioned by day, overwriting the affected partitions."""
    table = PartitionedTable(
        output_folder(spark, output) / "ranking", BACKFILL_SCHEMA, "day"
    )
    ranking = rank_windows(hopping_totals(read_enriched_views(spark, topics), MEASURES))
    table.replace(_with_day(ranking).withColumn("window_end", RANKING_WINDOWS.end()))
    return table.read().drop("day")


def late_ranking_corrections(
    spark: SparkSession, topics: str, output: str | None = None
) -> DataFrame:
    """Write each window's ranking as of the end of its grace period, then correct it for late-arriving views."""
    table = PartitionedTable(
        output_folder(spark, output) / "published_ranking",
        f"{RANKING_SCHEMA}, day date",
        "day",
    )
    totals = aggregate_on_time_and_final_totals(
        read_enriched_views(spark, topics), clock="arrived_at"
    )
    rankings = materialize(top_k(totals, [*LIST_KEY, "is_final"]))
    table.replace(_with_day(rankings.where("NOT is_final")))
    return repair_ranking(table, rankings.where("is_final"))


def repair_ranking(table: PartitionedTable, final: DataFrame) -> DataFrame:
    """Diff the stored ranking against ``final``, merge the changes into the table and return them.

    Only day partitions with changes are rewritten; a second call finds no changes.
    """
    table.recover()
    changes = materialize(_with_day(diff_rankings(table.read(), final)))
    table.update(changes, lambda stored: apply_corrections(stored, changes))
    return changes.drop("day")


def view_validation(
    spark: SparkSession, topics: str, output: str | None = None
) -> DataFrame:
    """Write valid views, quarantine invalid ones with the names of their missing fields, and count both per day.

    Raises a schema mismatch error before writing anything if the stored columns don't match the declared schema.
    """
    validate_topic_schema(spark, topic_path(topics, "pageviews"), PAGE_VIEWS)
    output_dir = output_folder(spark, output)
    valid_table = PartitionedTable(
        output_dir / "valid_views", HISTORY_SCHEMA, "arrival_day"
    )
    quarantine_table = PartitionedTable(
        output_dir / "invalid_views", f"{HISTORY_SCHEMA}, verdict string", "arrival_day"
    )

    views = _with_arrival_day(read(spark, topics, "pageviews")).withColumn(
        "verdict", validation_status()
    )
    valid_table.replace(views.where(is_valid()))
    quarantine_table.replace(views.where(~is_valid()))
    stored_views = (
        valid_table.read()
        .withColumn("verdict", lit("ok"))
        .unionByName(quarantine_table.read())
    )
    return stored_views.groupBy("arrival_day", "verdict").agg(
        count("*").alias("records")
    )


def deleted_user_erasure(
    spark: SparkSession, topics: str, output: str | None = None
) -> DataFrame:
    """Maintain a view history table partitioned by day, erase deleted users' rows from it, and count them per day.

    Rows are upserted by log partition and offset. Erased offsets are recorded so that the rows are never reloaded,
    even if the user is recreated. The report covers every day in the topic, plus any older day with erased rows.
    """
    output_dir = output_folder(spark, output)
    history = PartitionedTable(
        output_dir / "view_history", HISTORY_SCHEMA, "arrival_day"
    )
    erasure_log = AppendTable(
        output_dir / "erased_positions", "log_offset bigint, log_partition bigint"
    )
    views = _with_arrival_day(read(spark, topics, "pageviews"))
    history.recover()
    history.upsert(
        (
            views
            if history.is_empty()
            else _find_uncopied_views(views, history.read(), erasure_log.read())
        ),
        LOG_ORDER,
    )

    deleted_users = get_latest_user_states(
        read_user_records(spark, topics), "deleted"
    ).where("deleted")
    report = erase_users(
        history, materialize(deleted_users.select("userid")), erasure_log
    )
    days = (
        views.select("arrival_day")
        .union(report.where("erased_rows > 0").select("arrival_day"))
        .distinct()
    )
    return days.join(report, "arrival_day", "left").fillna(0)


def _find_uncopied_views(
    views: DataFrame, copied: DataFrame, erased: DataFrame
) -> DataFrame:
    """Return the views at log positions that have not been erased and have more source rows than copied rows."""

    def weight_positions(df: DataFrame, weight: float) -> DataFrame:
        return df.select(*LOG_ORDER, lit(weight).alias("missing"))

    weights = (
        weight_positions(views, 1.0)
        .union(weight_positions(copied, -1.0))
        .union(weight_positions(erased, -math.inf))
    )
    missing_positions = (
        weights.groupBy(*LOG_ORDER)
        .agg(*sum_columns("missing"))
        .where("missing > 0")
        .drop("missing")
    )
    return lookup_join(views, materialize(missing_positions), LOG_ORDER)


def erase_users(
    history: PartitionedTable, user_ids: DataFrame, erasure_log: AppendTable
) -> DataFrame:
    """Delete rows whose ``userid`` or ``msg_key`` is in ``user_ids``, which must be distinct, and count them per day.

    Their log positions are appended to ``erasure_log`` first. Only day partitions with matching rows are rewritten.
    """

    def with_erase_flag(views: DataFrame) -> DataFrame:
        for join_key in ("userid", "msg_key"):
            erasure_keys = user_ids.selectExpr(
                f"userid AS {join_key}", f"true AS erase_{join_key}"
            )
            views = lookup_join(views, erasure_keys, [join_key], "left")
        return views.withColumn(
            "erase", expr("coalesce(erase_userid, erase_msg_key, false)")
        )

    history.recover()
    counts = (
        count_if("erase").alias("erased_rows"),
        count_if(~col("erase")).alias("kept_rows"),
    )
    report = materialize(
        with_erase_flag(history.read()).groupBy("arrival_day").agg(*counts)
    )
    affected_days = report.where("erased_rows > 0")
    if days := history.partitions_of(affected_days):
        erasure_log.append(
            with_erase_flag(history.read().where(history.in_partitions(days))).where(
                "erase"
            ),
            erasure_log.next_batch(),
        )
        history.update(
            affected_days, lambda stored: with_erase_flag(stored).where("NOT erase")
        )
    return report


def view_reconciliation(
    spark: SparkSession, topics: str, output: str | None = None
) -> DataFrame:
    """Write the processing outcome of each delivered view to an audit table, and count outcomes per arrival hour.

    :raises ReconciliationError: if the audit table's row count differs from the topic's.
    """
    audit = PartitionedTable(
        output_folder(spark, output) / "view_fates", AUDIT_SCHEMA, "arrival_day"
    )
    views = _with_arrival_day(read(spark, topics, "pageviews"))
    audit.replace(
        view_fates(
            views.drop("msg_key"),
            get_users_with_gender(read_user_records(spark, topics)),
        )
    )
    audit.update(
        audit.read().where(~audit.in_partitions(audit.partitions_of(views))),
        lambda expired: expired.limit(0),
    )

    by_outcome = audit.read().groupBy(
        period_start("arrived_at", HOUR).alias("arrival_hour"), "fate"
    )
    report = materialize(
        by_outcome.agg(
            count("*").alias("records"), zeroifnull(F.sum("viewtime")).alias("viewtime")
        )
    )
    audit_count = report.agg(zeroifnull(F.sum("records"))).first()[0]
    source_count = views.count()
    if audit_count != source_count:
        raise ReconciliationError(
            f"the audit holds {audit_count} fates for {source_count} views"
        )
    return report


def user_frame_ingest(
    spark: SparkSession, topics: str, output: str | None = None
) -> DataFrame:
    """Rebuild the user lookup table from the raw user topic, quarantining frames that lack a key or fail to decode."""
    output_dir = output_folder(spark, output)
    users_table = SnapshotTable(output_dir / "users", USER_LOOKUP_SCHEMA)
    quarantine_table = SnapshotTable(
        output_dir / "unusable_user_frames", QUARANTINE_SCHEMA
    )

    frames = read(spark, topics, "user_frames")
    registry = StoredRegistry(spark, topic_path(topics, "registry_schemas")).for_frames(
        frames
    )
    decoded = materialize(decode_users(frames, registry))
    records = filter_valid_frames(decoded).select(
        *users_table.columns, *LOG_ORDER, "deleted"
    )
    quarantine_table.replace(filter_invalid_frames(decoded))
    users_table.replace(latest_by_key(records, "msg_key").where("NOT deleted"))
    return users_table.read()


def _with_day(ranking: DataFrame) -> DataFrame:
    return ranking.withColumn("day", to_date("window_start"))


def _with_arrival_day(records: DataFrame) -> DataFrame:
    return records.withColumn("arrival_day", to_date("arrived_at"))
