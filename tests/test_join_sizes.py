"""Test that non-broadcast lookup joins add tasks as the view count grows, keeping task size bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    sql,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.operators import lookup
from viewrank.operators.lookup import LookupTable, lookup_join
from viewrank.plans import (
    maintenance,
    maintenance_sql,
    peaks,
    peaks_sql,
    rankings,
    rankings_sql,
)

TASK_ROWS = 100
# Hash partitioning is uneven, and a hot key cannot be split more finely than its input partitions.
MAX_ROWS_PER_TASK = 4 * TASK_ROWS
REPORTS = {
    rankings.top_pages: rankings_sql.TOP_PAGES,
    peaks.top_peaks: peaks_sql.TOP_PEAKS,
    rankings.day_window_top_pages: rankings_sql.DAY_WINDOW_TOP_PAGES,
    rankings.top_pages_without_floods: rankings_sql.TOP_PAGES_WITHOUT_HIGH_VOLUME_USERS,
    rankings.window_totals: rankings_sql.WINDOW_TOTALS,
    maintenance.top_pages_backfill: maintenance_sql.TOP_PAGES_BACKFILL,
}


@pytest.fixture
def small_joins(as_if_huge, monkeypatch):
    monkeypatch.setattr(lookup, "JOIN_TASK_ROWS", TASK_ROWS)


def max_partition_rows(df) -> int:
    return max(
        row_count
        for _, row_count in collect_sorted_rows(
            df.groupBy(spark_partition_id()).count()
        )
    )


def create_views_and_users(spark, num_views, key="id % 700"):
    views_df = spark.range(num_views, numPartitions=20).selectExpr(
        "id", f"{key} AS userid"
    )
    return views_df, spark.range(1_000).groupBy((col("id") % 500).alias("userid")).agg(
        F.max("id").alias("version")
    )


@pytest.mark.parametrize("size", [1_000, 4_000])
@pytest.mark.parametrize(
    "key, how",
    [
        ("id % 700", "inner"),
        ("if(id % 3 = 0, 0, id % 700)", "inner"),
        ("if(id % 3 = 0, NULL, id % 700)", "left"),
    ],
)
def test_task_size_is_bounded_regardless_of_input_size_or_skew(
    spark, small_joins, size, key, how
):
    views_df, users_df = create_views_and_users(spark, size, key)
    joined_df = lookup_join(views_df, users_df, ["userid"], how)
    assert max_partition_rows(joined_df) <= MAX_ROWS_PER_TASK
    assert_same_rows(joined_df, records(views_df.join(users_df, ["userid"], how)))


def test_task_size_is_bounded_with_many_hot_keys(spark, small_joins):
    views_df, users_df = create_views_and_users(spark, 6_000, "id % 12")
    assert (
        max_partition_rows(lookup_join(views_df, users_df, ["userid"]))
        <= MAX_ROWS_PER_TASK
    )


def test_join_skips_repartition_when_views_fit_shuffle_partitions(spark, small_joins):
    views_df, users_df = create_views_and_users(spark, 3 * TASK_ROWS)
    assert "REPARTITION" not in get_physical_plan(
        lookup_join(views_df, users_df, ["userid"])
    )


@pytest.mark.parametrize("report", REPORTS)
def test_report_joins_have_bounded_task_size(
    spark, topics, mixed_site, small_joins, monkeypatch, report
):
    assert_same_rows(report(spark, mixed_site), sql(mixed_site, REPORTS[report]))
    topics.add(
        pageviews=[view(f"u{n % 600}", f"/{n % 13}", n, n % 90) for n in range(3_000)],
        user_changes=[user(f"u{n}", "FEMALE" if n % 2 else "MALE") for n in range(600)],
    )
    max_partition_sizes = []
    original_join = LookupTable.join

    def join_spy(*args):
        joined_df = original_join(*args)
        max_partition_sizes.append(max_partition_rows(joined_df))
        return joined_df

    monkeypatch.setattr(LookupTable, "join", join_spy)
    assert_same_rows(report(spark, topics.path), sql(topics.path, REPORTS[report]))
    assert max(max_partition_sizes) <= MAX_ROWS_PER_TASK
