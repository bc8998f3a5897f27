"""Build the current snapshot and history of the user changelog, and join views to them.

These functions take *user records*: flat rows of ``msg_key``, the log position, ``arrived_at``,
``deleted`` and the profile fields, as produced by :func:`flatten_user_changes` and the frame decoder. A user
is identified by the record key. The last write wins by log position, regardless of timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from viewrank.operators.lookup import lookup_join
from viewrank.operators.ordered import (
    SkewAwareWindow,
    as_of_join,
    next_value,
    previous,
    running_sum,
)
from viewrank.operators.samples import Sample

LOG_ORDER = ("log_offset", "log_partition")


def flatten_user_changes(changes: DataFrame) -> DataFrame:
    """Flatten the decoded user topic. Records with a null key identify no user and are dropped."""
    return changes.where(col("msg_key").isNotNull()).select(
        "msg_key",
        *LOG_ORDER,
        "arrived_at",
        col("profile").isNull().alias("deleted"),
        "profile.*",
    )


def latest_by_key(
    rows: DataFrame, *key: str, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest row for each key. Partial aggregation reduces hot keys before the shuffle."""
    row_struct = struct(*rows.drop(*key).columns)
    return (
        rows.groupBy(*key)
        .agg(max_by(row_struct, struct(*order)).alias("row"))
        .select(*key, "row.*")
    )


def earliest_by_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the earliest row for each key."""
    row_struct = struct(*rows.drop(key).columns)
    return (
        rows.groupBy(key)
        .agg(min_by(row_struct, struct(*order)).alias("row"))
        .select(key, "row.*")
    )


def get_latest_user_states(records: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` from each key's latest record, including tombstones, with the key renamed to ``userid``."""
    keyed = records.select(col("msg_key").alias("userid"), *LOG_ORDER, *fields)
    return latest_by_key(keyed, "userid").select("userid", *fields)


def get_users_with_gender(records: DataFrame, *fields: str) -> DataFrame:
    """Return current users with a non-null gender, which rankings require, plus any additional ``fields``."""
    return get_latest_user_states(records, "gender", *fields).where(
        col("gender").isNotNull()
    )


def enrich_views(views: DataFrame, records: DataFrame, *fields: str) -> DataFrame:
    """Add the current gender and ``fields`` of each view's user; drop the views that have no gender."""
    return lookup_join(views, get_users_with_gender(records, *fields), ["userid"])


def with_user_as_of_arrival(
    views: DataFrame, records: DataFrame, *fields: str, sample: Sample | None = None
) -> DataFrame:
    """Add a ``user`` struct with the log position and ``fields`` of the user record as of each view's arrival.

    :param sample: a sample of ``views`` used to detect hot users without an extra scan.
    """
    versions = records.select(
        col("msg_key").alias("userid"),
        "arrived_at",
        struct(*LOG_ORDER, *fields).alias("user"),
    )
    return as_of_join(views, versions, ["userid"], ["arrived_at"], "user", sample)


def enrich_on_arrival(
    views: DataFrame, records: DataFrame, *fields: str, sample: Sample | None = None
) -> DataFrame:
    """Like :func:`enrich_views`, but use the user record as of arrival and add its offset as ``user_offset``."""
    user_cols = {name: col("user")[name] for name in ("gender", *fields)}
    return (
        with_user_as_of_arrival(views, records, "gender", *fields, sample=sample)
        .withColumns({**user_cols, "user_offset": col("user")["log_offset"]})
        .where(col("gender").isNotNull())
        .drop("user")
    )


def build_user_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per change in deletion status, gender or region."""
    states = records.select(
        "msg_key",
        *LOG_ORDER,
        col("arrived_at").alias("valid_from"),
        struct("deleted", "gender", "regionid").alias("state"),
    )
    user_window = SkewAwareWindow(states, ["msg_key"], LOG_ORDER)
    with_previous = user_window.scan(
        user_window.thin_copies(states), before=previous(col("state"))
    )
    state_changes = with_previous.where(~col("state").eqNullSafe(col("before")))
    versions = user_window.scan(
        state_changes,
        version=running_sum(lit(1)),
        valid_to=next_value(col("valid_from")),
    )
    return versions.select("msg_key", "version", "state.*", "valid_from", "valid_to")
