"""Helpers to validate page views, extract their site section and find their latest timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_substr,
    when,
)

from viewrank.functions.times import epoch_micros, from_epoch_micros

REQUIRED_FIELDS = ("ts", "userid", "pageid", "viewtime")
# The unique key and payload columns of a stored view.
VIEW_COLUMNS = ("log_partition", "log_offset", *REQUIRED_FIELDS)


def is_valid(require_time: bool = True) -> Column:
    """Check that a view's required fields are non-null. Empty IDs and zero or negative view times are valid."""
    required_cols = [name for name in REQUIRED_FIELDS if require_time or name != "ts"]
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def filter_valid_views(page_views: DataFrame, require_time: bool = True) -> DataFrame:
    """Keep only valid views. The filter is pushed down to the Parquet scan."""
    return page_views.where(is_valid(require_time))


def validation_status() -> Column:
    """Return ``ok`` for a valid view, or a comma-separated list of its missing fields."""
    missing_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in REQUIRED_FIELDS)
    )
    return when(is_valid(), "ok").otherwise(missing_fields)


def page_section() -> Column:
    """Extract the top-level directory of a page's path, such as ``/music/``, or ``/`` if there is none."""
    return coalesce(regexp_substr("pageid", lit("^/[^/]+/")), lit("/"))


def get_max_timestamp(views: DataFrame, time_col: str = "ts") -> Column:
    """Return the maximum timestamp, or null for empty input. Evaluated eagerly to allow Parquet predicate pushdown."""
    return from_epoch_micros(
        lit(views.agg(epoch_micros(F.max(time_col))).first()[0]).cast("long")
    )
