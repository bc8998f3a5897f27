"""Exponentially decayed scores. Each has an ``as_of`` time, so stored scores and new views merge the same way."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewrank.functions.times import epoch_micros, micros, period_start
from viewrank.operators.totals import PAGE_KEY
from viewrank.operators.views import get_max_timestamp
from viewrank.storage import materialize

SCORE_SCHEMA = "gender string, pageid string, score double, as_of timestamp_ntz"


def views_to_scores(views: DataFrame) -> DataFrame:
    """Convert each view to a score equal to its view time, as of its event time."""
    return views.selectExpr(*PAGE_KEY, "double(viewtime) AS score", "ts AS as_of")


def decayed_scores(scores: DataFrame, half_life: timedelta) -> DataFrame:
    """Compute one score per gender and page as of the latest timestamp in ``scores``, in a single pass.

    That timestamp is unknown until the pass ends, so scores are first summed as of the start of their own
    half-life period. No factor then exceeds 2, which prevents overflow however long the history grows.
    """

    def sum_with_decay(from_ts: Column, to_ts: Column) -> Column:
        half_lives = (epoch_micros(to_ts) - epoch_micros(from_ts)) / micros(half_life)
        return F.sum(col("score") * F.pow(0.5, half_lives)).alias("score")

    period_scores = materialize(
        scores.withColumn("period", period_start("as_of", half_life))
        .groupBy(*PAGE_KEY, "period")
        .agg(
            sum_with_decay(col("as_of"), col("period")), F.max("as_of").alias("newest")
        )
    )
    latest_ts = get_max_timestamp(period_scores, "newest")
    return (
        period_scores.groupBy(*PAGE_KEY)
        .agg(sum_with_decay(col("period"), latest_ts))
        .withColumn("as_of", latest_ts)
    )
