"""Train the models on part of the history and apply them to the holdout data for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from viewrank.functions.times import DAY, MINUTE, interval, period_start
from viewrank.models.forecast import build_minute_features, with_forecast
from viewrank.models.gender import GenderModel, section_interest
from viewrank.models.recommendations import recommend
from viewrank.models.segments import build_viewer_features, with_segment
from viewrank.operators.lookup import lookup_join
from viewrank.operators.users import get_users_with_gender
from viewrank.operators.views import get_max_timestamp
from viewrank.plans.inputs import read_user_records, read_valid_views
from viewrank.storage import materialize

HOLDOUT_SUFFIXES = ("0", "1", "2")


def gender_model(spark: SparkSession, topics: str) -> DataFrame:
    """Predict gender from page views for the viewers dropped by the user join.

    Labeled viewers whose ID ends in 0, 1 or 2 are held out of training and returned with their true
    ``label``, so that prediction accuracy can be measured.
    """
    labels = get_users_with_gender(read_user_records(spark, topics)).withColumnRenamed(
        "gender", "label"
    )
    viewers = materialize(
        lookup_join(
            section_interest(read_valid_views(spark, topics)),
            labels,
            ["userid"],
            "left",
        )
    )
    is_training = col("label").isNotNull() & ~right("userid", lit(1)).isin(
        *HOLDOUT_SUFFIXES
    )
    predictions = GenderModel.fit(viewers.where(is_training)).predict(
        viewers.where(~is_training)
    )
    return predictions.join(labels, "userid", "left").select(
        "userid", "label", "predicted", "confidence"
    )


def next_minute_forecast(spark: SparkSession, topics: str) -> DataFrame:
    """Forecast next-minute views for each active page throughout the last day, training on the earlier days."""
    features = materialize(build_minute_features(read_valid_views(spark, topics)))
    incomplete_minute = get_max_timestamp(features, "window_start")
    last_day_start = period_start(incomplete_minute, DAY)
    next_minute = col("window_start") + interval(MINUTE)
    holdout = features.where(
        (col("window_start") >= last_day_start) & (next_minute < incomplete_minute)
    )
    forecasts = with_forecast(
        holdout, training=features.where(next_minute < last_day_start)
    )
    return forecasts.select("window_start", "pageid", "views", "next_views", "forecast")


def viewer_segments(spark: SparkSession, topics: str) -> DataFrame:
    """Cluster viewers into six segments by viewing behavior, as an alternative to gender for ranking pages."""
    return with_segment(
        materialize(build_viewer_features(read_valid_views(spark, topics)))
    )


def page_recommendations(spark: SparkSession, topics: str) -> DataFrame:
    """Recommend ten unseen pages per viewer, holding out the last day for evaluation."""
    views = read_valid_views(spark, topics)
    return recommend(
        views.where(col("ts") < period_start(get_max_timestamp(views), DAY))
    )
