"""Personalized top-k recommendations of unseen pages, from a mixture model of each viewer's section affinity.

A viewer is modelled as picking a section (the ``shelf`` column) in proportion to the pages they have seen
there, or the site-wide pseudo-section, and then a page in proportion to its unique viewers. Scores decrease
with rank within a section, so the top ``k`` unseen pages are within the first ``k + seen`` ranks of the viewer's
sections. Scoring only these candidates gives exactly the same result as scoring all pages, at a cost linear in
the number of views.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from viewrank.operators.lookup import lookup_join
from viewrank.operators.ordered import SkewAwareWindow, tied_rank
from viewrank.operators.ranking import LIST_LENGTH, top_k
from viewrank.operators.views import page_section
from viewrank.session import shuffle_partitions
from viewrank.storage import materialize

SITE_WIDE_SECTION = ""
# Site-wide popularity has the same weight as a section in which the viewer has seen this many pages.
SITE_WEIGHT = 6.0
# Spread candidate ranks across tasks in chunks of this size to avoid skew from crawlers.
RANKS_PER_CHUNK = 1024


def recommend(views: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each viewer's ``k`` highest-scoring unseen pages from ``views``, with their ``rank``."""
    seen_pages = materialize(views.select("userid", "pageid").distinct())
    section_views = seen_pages.withColumn(
        "shelf", explode(array(page_section(), lit(SITE_WIDE_SECTION)))
    )
    candidate_ranks = _candidate_ranks(section_views, k)

    affinity = when(
        col("shelf") != SITE_WIDE_SECTION, col("seen") / col("shelf_users")
    ).otherwise(0)
    score = col("users") * (affinity + SITE_WEIGHT / max(seen_pages.count(), 1))
    unseen_pages = (
        lookup_join(
            candidate_ranks, _rank_section_pages(section_views), ["shelf", "place"]
        )
        .select("userid", "pageid", score.alias("score"))
        .unionByName(seen_pages, allowMissingColumns=True)
        .groupBy("userid", "pageid")
        .agg(
            F.max("score").alias("score"),
            bool_and(col("score").isNotNull()).alias("is_unseen"),
        )
        .where("is_unseen")
    )
    return top_k(unseen_pages, ["userid"], k, score="score").select(
        "userid", "rank", "pageid"
    )


def _rank_section_pages(section_views: DataFrame) -> DataFrame:
    """Rank each section's pages by unique viewers (``place``), and add the section's sum of those viewer counts."""
    pages = materialize(
        section_views.groupBy("shelf", "pageid").agg(count("*").alias("users"))
    )
    with_sort_key = pages.withColumn("obscurity", -col("users"))
    ranked = SkewAwareWindow(with_sort_key, ["shelf"], ["obscurity", "pageid"]).scan(
        with_sort_key, place=tied_rank()
    )
    section_totals = materialize(
        pages.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    )
    return materialize(lookup_join(ranked.drop("obscurity"), section_totals, ["shelf"]))


def _candidate_ranks(section_views: DataFrame, k: int) -> DataFrame:
    max_rank = col("seen") + k
    return (
        section_views.groupBy("userid", "shelf")
        .agg(count("*").alias("seen"))
        .withColumn("piece", explode(sequence(lit(1), max_rank, lit(RANKS_PER_CHUNK))))
        .repartition(shuffle_partitions(section_views.sparkSession), "userid", "piece")
        .withColumn(
            "place",
            explode(
                sequence("piece", least(col("piece") + RANKS_PER_CHUNK - 1, max_rank))
            ),
        )
    )
