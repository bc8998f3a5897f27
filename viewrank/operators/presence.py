"""Peak viewer concurrency and cohort retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    stack,
    struct,
    to_date,
)

from viewrank.functions.times import (
    MINUTE,
    epoch_micros,
    floor_div,
    from_epoch_micros,
    micros,
)
from viewrank.operators.ordered import SkewAwareWindow, preceding_max, running_sum
from viewrank.operators.totals import sum_columns
from viewrank.storage import materialize

# A view capped here still ends after any valid date, but its end time in microseconds fits in 64 bits.
MAX_VIEWTIME_MILLIS = 10**15
# Each gender's distinct timestamps are sorted in slices of this duration, so a busy period is split across tasks.
SLICE_DURATION = timedelta(seconds=10)


def peak_concurrency(views: DataFrame, period: timedelta = MINUTE) -> DataFrame:
    """Return each gender's peak concurrent users and earliest peak time for every period in which a view starts.

    A sweep line over each user's views emits start and end events, which are aggregated per time slice. A running
    sum over the slices then adds the users already active. No single user (e.g. a crawler) or gender must fit in one task.
    """
    slices = materialize(
        _aggregate_time_slices(_compute_concurrency_deltas(views, period), period)
    )
    running_totals = SkewAwareWindow(slices, ["gender"], ["slice"]).scan(
        slices, users_after=running_sum(col("change"))
    )
    slice_peaks = running_totals.withColumn(
        "users", col("users_after") - col("change") + col("rise")
    )
    peak_at = min_by("rise_at", struct(-col("users"), "rise_at"))
    return (
        slice_peaks.groupBy(_floor_time("slice", period).alias("start"), "gender")
        .agg(
            F.max("users").alias("peak_users"),
            peak_at.alias("peak"),
            bool_or("reported").alias("reported"),
        )
        .where("reported")
        .select(
            from_epoch_micros(col("start")).alias("minute_start"),
            "gender",
            "peak_users",
            from_epoch_micros(col("peak")).alias("peak_at"),
        )
    )


def _compute_concurrency_deltas(views: DataFrame, period: timedelta) -> DataFrame:
    """Compute the ``change`` in users per gender and ``time``. ``reported`` flags the start of a period with a new view."""
    start = epoch_micros("ts")
    end = start + least("viewtime", lit(MAX_VIEWTIME_MILLIS)) * 1000
    intervals = materialize(
        views.groupBy("userid", "gender", start.alias("start")).agg(
            F.max(end).alias("end")
        )
    )
    with_prior_end = SkewAwareWindow(intervals, ["userid"], ["start"]).scan(
        intervals, watched_until=preceding_max(col("end"))
    )

    # Trim any overlap with the user's earlier views to avoid double counting.
    effective_start = greatest("start", "watched_until")
    delta = (effective_start < col("end")).cast("int")
    start_event = (effective_start, delta, lit(False))
    end_event = (col("end"), -delta, lit(False))
    # Emit a zero delta so concurrency is measured at the period start even if no view starts or ends there.
    period_start_event = (_floor_time("start", period), lit(0), lit(True))
    events = stack(lit(3), *start_event, *end_event, *period_start_event).alias(
        "time", "change", "reported"
    )
    return (
        with_prior_end.select("gender", events)
        .where("change != 0 OR reported")
        .groupBy("gender", "time")
        .agg(*sum_columns("change"), bool_or("reported").alias("reported"))
        .where("change != 0 OR reported")
    )


def _aggregate_time_slices(deltas: DataFrame, period: timedelta) -> DataFrame:
    """Per gender and slice, compute the net ``change``, its peak running sum (``rise``) and when that first occurs.

    A slice is keyed by its start time and never crosses a period boundary.
    """
    sliced = deltas.withColumn(
        "slice",
        greatest(_floor_time("time", SLICE_DURATION), _floor_time("time", period)),
    )
    cumulative_window = (
        Window.partitionBy("gender", "slice")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumn("offset", col("time") - col("slice"))
        .withColumn("gained", F.sum("change").over(cumulative_window))
        .groupBy("gender", "slice")
        .agg(
            *sum_columns("change"),
            F.max("gained").alias("rise"),
            (col("slice") + min_by("offset", struct(-col("gained"), "offset"))).alias(
                "rise_at"
            ),
            bool_or("reported").alias("reported"),
        )
    )


def _floor_time(time_col: str, duration: timedelta) -> Column:
    return floor_div(col(time_col), micros(duration)) * micros(duration)


def cohort_retention(views: DataFrame) -> DataFrame:
    """Compute retention per ``first_day`` and gender cohort, for every day with any views from ``first_day`` onward."""
    user_days = views.select("userid", "gender", to_date("ts").alias("day")).distinct()
    # Each user here, and each cohort below, has at most one row per day, so the date range bounds their size.
    with_first_day = user_days.withColumn(
        "first_day", F.min("day").over(Window.partitionBy("userid"))
    )
    daily_active = materialize(
        with_first_day.groupBy("first_day", "gender", "day").agg(
            count("*").alias("active_users")
        )
    )

    all_days = daily_active.agg(collect_set("day")).scalar()
    cohorts = daily_active.where("day = first_day").selectExpr(
        "first_day", "gender", "active_users AS cohort_users"
    )
    date_spine = (
        cohorts.withColumn("days", all_days)
        .withColumn("day", explode("days"))
        .where("day >= first_day")
    )
    return (
        date_spine.join(daily_active, ["first_day", "gender", "day"], "left")
        .fillna(0, ["active_users"])
        .selectExpr(
            "first_day",
            "gender",
            "bigint(datediff(day, first_day)) AS days_since",
            "cohort_users",
            "active_users",
            "active_users / cohort_users AS retention",
        )
    )
