"""Audience segmentation using k-means on viewing volume, frequency and duration."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr, lit, log1p

from viewrank.functions.times import HOUR, period_index
from viewrank.operators.totals import sum_columns

NUM_SEGMENTS = 6
MAX_ITERATIONS = 40
# Convergence tolerance in standard deviations. Once no centroid moves further than this, few viewers change segment.
CENTRE_TOLERANCE = 0.01


def build_viewer_features(views: DataFrame) -> DataFrame:
    """Aggregate each viewer's ``views``, distinct clock ``hours`` and total ``viewtime``."""
    hours = count_distinct(period_index("ts", HOUR))
    return views.groupBy("userid").agg(
        count("*").alias("views"), hours.alias("hours"), *sum_columns("viewtime")
    )


def with_segment(
    viewer_features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each viewer's zero-based ``segment``. ``viewer_features`` is scanned several times."""
    if viewer_features.isEmpty():
        return viewer_features.withColumn("segment", lit(0))
    log_features = {
        "amount": log1p("views"),
        "regularity": log1p("hours"),
        "attention": expr("log1p(greatest(viewtime, 0) / views / 1000)"),
    }
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(log_features), outputCol="traits"),
            StandardScaler(inputCol="traits", outputCol="features", withMean=True),
            KMeans(
                k=num_segments,
                predictionCol="segment",
                maxIter=MAX_ITERATIONS,
                tol=CENTRE_TOLERANCE,
                seed=1,
            ),
        ]
    )
    model_input = viewer_features.withColumns(log_features)
    return (
        pipeline.fit(model_input)
        .transform(model_input)
        .select(*viewer_features.columns, "segment")
    )
