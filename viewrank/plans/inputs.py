"""Readers that load the batch plan inputs from a directory of topics."""

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators.users import enrich_views, flatten_user_changes
from viewrank.operators.views import filter_valid_views
from viewrank.schemas import TOPIC_SCHEMAS
from viewrank.sources.topics import read_topic, topic_path


def read(spark: SparkSession, topics: str, topic_name: str) -> DataFrame:
    """Read all stored records of a topic."""
    return read_topic(spark, topic_path(topics, topic_name), TOPIC_SCHEMAS[topic_name])


def read_valid_views(spark: SparkSession, topics: str) -> DataFrame:
    """Read the page views that have all required fields. Redelivered views are not deduplicated."""
    return filter_valid_views(read(spark, topics, "pageviews"))


def read_user_records(spark: SparkSession, topics: str) -> DataFrame:
    """Read the user changelog as flattened records."""
    return flatten_user_changes(read(spark, topics, "user_changes"))


def read_enriched_views(spark: SparkSession, topics: str, *fields: str) -> DataFrame:
    """Read valid views joined to the user's current gender and profile ``fields``, dropping views with no gender."""
    return enrich_views(
        read_valid_views(spark, topics), read_user_records(spark, topics), *fields
    )
