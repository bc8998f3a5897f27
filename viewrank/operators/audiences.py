"""Exact, non-additive distinct-user metrics: subtotals, shares and overlaps."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    sort_array,
    when,
)

from viewrank.functions.windows import RANKING_WINDOWS, Hopping
from viewrank.operators.lookup import lookup_join
from viewrank.operators.ranking import (
    ENTRY_KEY,
    LIST_KEY,
    LIST_LENGTH,
    nest_lists,
    rank_windows,
    top_pages_per_group,
)
from viewrank.operators.totals import (
    PAGE_KEY,
    hopping_sums,
    range_totals,
    sum_columns,
    with_window_range,
)
from viewrank.storage import materialize


def audience_cube(views: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate views, view time, distinct users and distinct pages for every subset of ``dimensions``.

    ``level`` has one bit per dimension that is not grouped by. A plain cube with two distinct counts
    would expand each view 24 times for three dimensions. Here each view is expanded twice, to pre-aggregate
    by user and by page, and only those aggregates are expanded into the grouping sets.
    """
    group_cols = ["userid", "pageid", *dimensions]
    pre_aggregated = views.groupingSets(
        [["userid", *dimensions], ["pageid", *dimensions]], *group_cols
    ).agg(count("*").alias("views"), *sum_columns("viewtime"))
    sizes = range(len(dimensions) + 1)
    grouping_sets = [
        ["userid", "pageid", *subset]
        for size in sizes
        for subset in combinations(dimensions, size)
    ]
    is_user_row = col("userid").isNotNull()
    return (
        pre_aggregated.groupingSets(grouping_sets, *group_cols)
        .agg(
            grouping_id().cast("int").alias("level"), *sum_columns("views", "viewtime")
        )
        .groupBy("level", *dimensions)
        .agg(
            *(
                F.sum(when(is_user_row, col(name))).alias(name)
                for name in ("views", "viewtime")
            ),
            count("userid").alias("distinctusers"),
            count("pageid").alias("pages"),
        )
    )


def gender_affinity(views: DataFrame) -> DataFrame:
    """Compute each gender's share of a page's audience, divided by its share of the site's audience.

    Every user must have exactly one gender, so that the per-gender user counts add up to the total.
    """
    distinct_users = count_distinct("userid").alias("distinctusers")
    audiences = materialize(
        views.groupingSets([PAGE_KEY, ["gender"]], *PAGE_KEY).agg(distinct_users)
    )
    gender_totals = materialize(
        audiences.where("pageid IS NULL").selectExpr(
            "gender", "distinctusers AS gender_users"
        )
    )
    site_share = col("gender_users") / gender_totals.agg(F.sum("gender_users")).scalar()
    page_users = F.sum("distinctusers").over(Window.partitionBy("pageid"))
    page_totals = audiences.where("pageid IS NOT NULL").withColumn(
        "page_users", page_users
    )
    affinity = col("distinctusers") / col("page_users") / site_share
    return (
        lookup_join(page_totals, gender_totals, ["gender"])
        .withColumn("affinity", affinity)
        .drop("gender_users")
    )


def listed_page_overlap(views: DataFrame) -> DataFrame:
    """For each pair of a gender's top pages, count the users of each page and the users they share.

    Each user is reduced to a bitmask with one bit per rank, and users with the same bitmask are counted
    together. Pairs are generated from the ten ranks, which avoids a self-join.
    """
    top_pages = materialize(
        top_pages_per_group(views, ["gender"], ["viewtime"]).select(*PAGE_KEY, "rank")
    )
    bitmask_counts = (
        lookup_join(views, top_pages, PAGE_KEY)
        .groupBy("gender", "userid")
        .agg(expr("bit_or(shiftleft(1, int(rank - 1))) AS places"))
        .groupBy("gender", "places")
        .agg(count("*").alias("users"))
    )
    rank_pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(LIST_LENGTH), 2)
    )
    pair_counts = (
        bitmask_counts.selectExpr("*", f"inline(array({rank_pairs}))")
        .groupBy("gender", "a", "b")
        .agg(
            expr("sum(users * getbit(places, a)) AS users_a"),
            expr("sum(users * getbit(places, b)) AS users_b"),
            expr("sum(users * getbit(places, a) * getbit(places, b)) AS shared_users"),
        )
        # A rank with no users is past the end of a short list.
        .where("users_b > 0")
    )
    page_structs = (
        expr(f"struct(pages[{side}].pageid AS page, users_{side} AS users)")
        for side in "ab"
    )
    return (
        pair_counts.join(nest_lists(top_pages, ["gender"], ["pageid"]), "gender")
        .withColumn("sides", sort_array(array(*page_structs)))
        .selectExpr(
            "gender",
            "sides[0].page AS page_a",
            "sides[1].page AS page_b",
            "sides[0].users AS users_a",
            "sides[1].users AS users_b",
            "shared_users",
        )
    )


def top_list_share(views: DataFrame, windows: Hopping = RANKING_WINDOWS) -> DataFrame:
    """Compute page count, distinct users and view time per window and gender, and the top pages' share."""
    windowed_views = with_window_range(views, windows)
    page_totals = range_totals(windowed_views, ["viewtime"], windows)
    page_counts = page_totals.groupBy(*LIST_KEY).agg(count("*").alias("pages"))
    top_pages = materialize(rank_windows(page_totals).join(page_counts, list(LIST_KEY)))
    totals = hopping_sums(
        windowed_views,
        windows,
        ["gender"],
        lambda window: {
            "viewtime": "viewtime",
            "top_viewtime": f"if({window.marked}, viewtime, NULL)",
        },
        {"distinctusers": "viewtime", "top_users": "top_viewtime"},
        marks=top_pages.select(*ENTRY_KEY),
    )
    share = when(col("viewtime") > 0, col("top_viewtime") / col("viewtime"))
    return totals.join(
        top_pages.where("rank = 1").select(*page_counts.columns), list(LIST_KEY)
    ).withColumn("share", share)
