"""Rankings based on page transitions, complementing the rankings by total view time."""

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators.journeys import compute_transition_probabilities
from viewrank.operators.page_rank import page_rank
from viewrank.operators.ranking import top_k
from viewrank.plans.inputs import read_valid_views


def top_next_pages(spark: SparkSession, topics: str) -> DataFrame:
    """Return the most frequent next pages for each page, with their transition probabilities."""
    return top_k(
        compute_transition_probabilities(read_valid_views(spark, topics)),
        ["pageid"],
        score="moves",
        item="next_pageid",
    )


def page_flow_rank(spark: SparkSession, topics: str) -> DataFrame:
    """Compute each page's PageRank over the page transition graph."""
    views = read_valid_views(spark, topics)
    return page_rank(
        views.select("pageid").distinct(), compute_transition_probabilities(views)
    )
