"""A log-linear forecast of each page's views in the next minute.

A page's view count for a single minute is mostly noise. The best predictor is its share of the trailing day's
traffic multiplied by the current site-wide view rate, so the features include both.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    second,
)

from viewrank.functions.times import DAY, MINUTE, floor_div, period_index
from viewrank.functions.windows import Hopping
from viewrank.operators.lookup import lookup_join
from viewrank.storage import materialize

MINUTES_PER_DAY = DAY // MINUTE
FEATURES = (
    "views",
    "last_half",
    "minute_before",
    "last_ten_minutes",
    "expected_by_minute",
    "expected_by_pace",
)
# Just enough regularization to keep the fit solvable when features are collinear.
RIDGE_PENALTY = 1e-4
MAX_COUNT = 2**63 - 1


def build_minute_features(views: DataFrame) -> DataFrame:
    """Build end-of-minute :data:`FEATURES` and the ``next_views`` target for each page and clock minute with views."""
    minute_counts = materialize(
        views.groupBy("pageid", period_index("ts", MINUTE).alias("minute")).agg(
            count("*").alias("views"),
            count_if(second("ts") >= 30).alias("last_half"),
            count_if(second("ts") >= 50).alias("last_sixth"),
        )
    )

    def sum_page_views(start: int, end: int) -> Column:
        window = Window.partitionBy("pageid").orderBy("minute").rangeBetween(start, end)
        return coalesce(F.sum("views").over(window), lit(0))

    traffic_share = _trailing_day_sum("views", "pageid") / col("site_last_day")
    return lookup_join(
        minute_counts, materialize(_site_traffic(minute_counts)), ["minute"]
    ).select(
        Hopping.tumbling(MINUTE).start(col("minute")).alias("window_start"),
        "pageid",
        "views",
        "last_half",
        sum_page_views(-1, -1).alias("minute_before"),
        sum_page_views(-9, 0).alias("last_ten_minutes"),
        (traffic_share * col("site_views")).alias("expected_by_minute"),
        (traffic_share * col("site_pace")).alias("expected_by_pace"),
        sum_page_views(1, 1).alias("next_views"),
    )


def with_forecast(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``forecast`` from a model fitted on ``training``. If that is empty, use the current minute's views."""
    if training.isEmpty():
        return df.withColumn("forecast", col("views").cast("double"))
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(
        _assemble_features(training).withColumn("label", log1p("next_views"))
    )
    forecast = least(greatest(expm1("prediction"), lit(0)), lit(MAX_COUNT))
    return model.transform(_assemble_features(df)).select(
        *df.columns, forecast.alias("forecast")
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    log_features = {f"log_{name}": log1p(name) for name in FEATURES}
    return VectorAssembler(
        inputCols=list(log_features), outputCol="features"
    ).transform(df.withColumns(log_features))


def _trailing_day_sum(value_col: str, partition_col: str) -> Column:
    """Sum over the trailing day by subtracting two running totals; a sliding window frame would be quadratic."""
    window = Window.partitionBy(partition_col).orderBy("minute")
    until_now, until_day_ago = (
        window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -MINUTES_PER_DAY)
    )
    return F.sum(value_col).over(until_now) - coalesce(
        F.sum(value_col).over(until_day_ago), lit(0)
    )


def _site_traffic(minute_counts: DataFrame) -> DataFrame:
    """Aggregate site-wide traffic per minute. Each day's window partition includes a copy of the previous day."""
    day = floor_div(col("minute"), MINUTES_PER_DAY)
    return (
        minute_counts.groupBy("minute")
        .agg(
            F.sum("views").alias("site_views"),
            (6 * F.sum("last_sixth")).alias("site_pace"),
        )
        .withColumn("scanned_day", explode(array(day, day + 1)))
        .withColumn("site_last_day", _trailing_day_sum("site_views", "scanned_day"))
        .where(col("scanned_day") == day)
        .drop("scanned_day")
    )
