"""Analysis of late-arriving views per window, computed from the stored log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline_outer

from viewrank.functions.times import epoch_micros, micros
from viewrank.functions.windows import GRACE_PERIOD, RANKING_WINDOWS, Hopping
from viewrank.operators.ordered import SkewAwareWindow, running_max
from viewrank.operators.totals import (
    MEASURES,
    PAGE_KEY,
    WindowSlot,
    hopping_sums,
    with_window_range,
)


def first_open_window(
    clock: Column | str,
    grace: timedelta = GRACE_PERIOD,
    windows: Hopping = RANKING_WINDOWS,
) -> Column:
    """Return the number of the first window that ends less than ``grace`` before ``clock``; earlier ones are closed."""
    return windows.first_ending_after(epoch_micros(clock) - micros(grace))


def with_stream_time(views: DataFrame) -> DataFrame:
    """Add ``stream_time``: the running maximum of event time in each log partition, ordered by offset."""
    log_window = SkewAwareWindow(views, ["log_partition"], ["log_offset"])
    return log_window.scan(views, stream_time=running_max(col("ts")))


def aggregate_on_time_and_final_totals(
    views: DataFrame,
    clock: str,
    grace: timedelta = GRACE_PERIOD,
    windows: Hopping = RANKING_WINDOWS,
) -> DataFrame:
    """Compute window totals for the views on time by ``clock`` and for all views (``is_final``), in one pass."""

    def build_sum_exprs(window: WindowSlot) -> dict[str, str]:
        return {
            "final": "viewtime",
            "timely": f"if({window.number} >= first_open, viewtime, NULL)",
        }

    unpivot_expr = "stack(2, true, final_users, final, false, timely_users, timely) AS (is_final, distinctusers, viewtime)"
    windowed_views = _with_first_open_window(views, clock, grace, windows)
    totals = hopping_sums(
        windowed_views,
        windows,
        PAGE_KEY,
        build_sum_exprs,
        {"final_users": "final", "timely_users": "timely"},
    )
    return totals.selectExpr("window_start", *PAGE_KEY, unpivot_expr).where(
        "distinctusers > 0"
    )


def aggregate_totals_with_grace(
    views: DataFrame,
    clock: str,
    grace: timedelta = GRACE_PERIOD,
    windows: Hopping = RANKING_WINDOWS,
) -> DataFrame:
    """Compute window totals for the views on time by their ``clock`` column, and count the rest as ``late_views``."""

    def build_sum_exprs(window: WindowSlot) -> dict[str, str]:
        is_on_time = f"{window.number} >= first_open"
        return {
            "views": f"if({is_on_time}, 1, NULL)",
            "viewtime": f"if({is_on_time}, viewtime, NULL)",
            "late_views": f"if({is_on_time}, NULL, 1)",
        }

    windowed_views = _with_first_open_window(views, clock, grace, windows)
    totals = hopping_sums(
        windowed_views, windows, PAGE_KEY, build_sum_exprs, {"distinctusers": "views"}
    )
    return totals.fillna(0, [*MEASURES, "late_views"])


def count_late_views_by_grace(
    views: DataFrame, grace_seconds: Sequence[int], windows: Hopping = RANKING_WINDOWS
) -> DataFrame:
    """Count the views that would miss some or all of their windows for each candidate grace period, in one pass."""
    events = with_stream_time(
        views.select("log_partition", "log_offset", "ts", "viewtime")
    )
    first_open_cols = {
        f"open_{seconds}": first_open_window(
            "stream_time", timedelta(seconds=seconds), windows
        )
        for seconds in grace_seconds
    }

    def build_loss_metrics(seconds: int) -> Column:
        misses_some = f"open_{seconds} > first_window"
        misses_all = f"open_{seconds} > last_window"
        return expr(f"""struct(
                bigint({seconds}) AS grace_seconds,
                count(*) AS views,
                count_if({misses_some} AND NOT {misses_all}) AS partly_lost,
                count_if({misses_all}) AS fully_lost,
                coalesce(sum(if({misses_all}, viewtime, 0)), 0) AS lost_viewtime)""")

    return (
        with_window_range(events, windows)
        .withColumns(first_open_cols)
        .agg(array(*map(build_loss_metrics, grace_seconds)).alias("losses"))
        .select(inline_outer("losses"))
    )


def _with_first_open_window(
    views: DataFrame, clock: str, grace: timedelta, windows: Hopping
) -> DataFrame:
    return with_window_range(views, windows).withColumn(
        "first_open", first_open_window(clock, grace, windows)
    )
