"""Compute, nest, diff and correct top-k rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewrank.operators.ordered import SkewAwareWindow, tied_rank
from viewrank.operators.totals import RANKING_MEASURES, group_totals
from viewrank.session import shuffle_partitions

LIST_LENGTH = 10
LIST_KEY = ("window_start", "gender")
ENTRY_KEY = ("window_start", "gender", "pageid")
ENTRY_VALUES = ("rank", "viewtime", "distinctusers")
RANKING_SCHEMA = "window_start timestamp_ntz, gender string, pageid string, distinctusers bigint, viewtime bigint, rank bigint"


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int = LIST_LENGTH,
    score: Column | str = "viewtime",
    item: str = "pageid",
) -> DataFrame:
    """Return each group's top ``k`` rows by score descending, then item ascending, with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle (``WindowGroupLimit``), so groups of any
    size are safe. If ``k`` exceeds that optimization's threshold, groups are salted and limited per salt first.
    """
    if k < 1:
        raise ValueError(f"a list must have at least one place, not {k}")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = pmod(xxhash64(item), lit(shuffle_partitions(df.sparkSession)))
        local_rank = row_number().over(
            Window.partitionBy(*group_cols, salt).orderBy(desc(score), item)
        )
        df = df.withColumn("rank", local_rank).where(col("rank") <= k)
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(desc(score), item))
    return (
        df.withColumn("rank", rank)
        .where(col("rank") <= k)
        .withColumn("rank", col("rank").cast("long"))
    )


def rank_windows(totals: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` pages by view time for each window and gender."""
    return top_k(totals, LIST_KEY, k)


def top_pages_per_group(
    views: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str] = RANKING_MEASURES,
) -> DataFrame:
    """Aggregate views per group and page, and return each group's top pages by view time."""
    return top_k(group_totals(views, [*group_cols, "pageid"], measures), group_cols)


def top_scores(
    df: DataFrame, group_cols: Sequence[str], score: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each group's distinct ``score`` values with a descending ``rank`` (as in SQL ``RANK``) of at most ``k``.

    Ties are collapsed into counts, so each group yields at most ``k`` rows regardless of how many rows tie.
    """
    top_counts = top_k(
        df.groupBy(*group_cols, score).count(), group_cols, k, score, item="count"
    )
    num_higher = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(desc(score))
    ) - col("count")
    return top_counts.select(*group_cols, score, (num_higher + 1).alias("rank")).where(
        col("rank") <= k
    )


def with_tied_ranks(
    df: DataFrame, group_cols: Sequence[str], **scores: str
) -> DataFrame:
    """Add a named rank column for each integer score, descending within each group, with SQL ``RANK`` semantics.

    Every row needs a rank, so none can be pruned before the shuffle; large groups are ranked in sorted ranges.
    """
    # Bitwise NOT reverses the order of any long, whereas negation overflows on the minimum value.
    sort_keys = {f"_by_{name}": bitwise_not(score) for name, score in scores.items()}
    ranked = keyed = df.withColumns(sort_keys)
    for name in scores:
        ranked = SkewAwareWindow(keyed, group_cols, [f"_by_{name}"]).scan(
            ranked, **{name: tied_rank()}
        )
    return ranked.drop(*sort_keys)


def get_latest_lists(ranking: DataFrame) -> DataFrame:
    """Return each gender's ranking for its own latest window."""
    recency_rank = F.rank().over(
        Window.partitionBy("gender").orderBy(desc("window_start"))
    )
    return ranking.withColumn("_age", recency_rank).where(col("_age") == 1).drop("_age")


def nest_lists(
    ranking: DataFrame, group_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Collect each group's entries into a ``pages`` array ordered by rank."""
    sorted_entries = sort_array(
        collect_list(struct("rank", struct(*fields).alias("entry")))
    )
    return ranking.groupBy(*group_cols).agg(sorted_entries["entry"].alias("pages"))


def flatten_lists(lists: DataFrame) -> DataFrame:
    """Explode ``pages`` into one row per non-null entry. This is the inverse of :func:`nest_lists`."""
    other_cols = lists.drop("pages").columns
    return (
        lists.select(*other_cols, posexplode("pages").alias("_place", "_entry"))
        .where(col("_entry").isNotNull())
        .select(*other_cols, (col("_place") + 1).cast("long").alias("rank"), "_entry.*")
    )


def diff_rankings(published: DataFrame, final: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``published`` into ``final``, with the final values."""
    old, new = col("old"), col("new")
    joined = published.select(*ENTRY_KEY, struct(*ENTRY_VALUES).alias("old")).join(
        final.select(*ENTRY_KEY, struct(*ENTRY_VALUES).alias("new")),
        list(ENTRY_KEY),
        "full",
    )
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return joined.where(~old.eqNullSafe(new)).select(
        *ENTRY_KEY, action.alias("action"), "new.*"
    )


def apply_corrections(ranking: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`diff_rankings` to a ranking. The operation is idempotent."""
    unchanged = ranking.join(changes, list(ENTRY_KEY), "left_anti")
    return unchanged.unionByName(
        changes.where(col("action") != "delete").drop("action")
    )
