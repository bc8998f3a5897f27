"""Hopping-window aggregations scale the task count with the input while keeping task size bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    sql,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.operators import task_sizes, totals
from viewrank.operators.task_sizes import in_bounded_tasks
from viewrank.plans import (
    maintenance,
    maintenance_sql,
    peaks,
    peaks_sql,
    rankings,
    rankings_sql,
)

TASK_ROWS = 200
# Hash partitioning is uneven, and a single key may exceed the target task size.
MAX_ROWS_PER_TASK = 5 * TASK_ROWS
REPORTS = {
    peaks.page_peaks: peaks_sql.PAGE_PEAKS,
    rankings.top_pages: rankings_sql.TOP_PAGES,
    peaks.top_peaks: peaks_sql.TOP_PEAKS,
    rankings.day_window_top_pages: rankings_sql.DAY_WINDOW_TOP_PAGES,
    rankings.top_pages_without_floods: rankings_sql.TOP_PAGES_WITHOUT_HIGH_VOLUME_USERS,
    rankings.window_totals: rankings_sql.WINDOW_TOTALS,
    maintenance.top_pages_backfill: maintenance_sql.TOP_PAGES_BACKFILL,
}


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(task_sizes, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(task_sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(task_sizes, "SAMPLE_FRACTION", 1.0)


def max_partition_rows(df) -> int:
    return max(
        row_count
        for _, row_count in collect_sorted_rows(
            df.groupBy(spark_partition_id()).count()
        )
    )


def create_single_partition_df(spark, num_rows, page_expr="id % 500", user_expr="id"):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        f"{page_expr} AS page", f"{user_expr} AS userid"
    )


@pytest.mark.parametrize("size", [2_000, 12_000])
@pytest.mark.parametrize("page", ["id % 500", "if(id % 3 = 0, 0, id)"])
def test_task_size_is_bounded_for_large_or_skewed_input(spark, small_tasks, size, page):
    df = create_single_partition_df(spark, size, page)
    repartitioned_df = in_bounded_tasks(df, ["page"], ["userid"])
    assert max_partition_rows(repartitioned_df) <= MAX_ROWS_PER_TASK
    assert_same_rows(repartitioned_df, records(df))


@pytest.mark.parametrize("member", [[], ["userid"]])
def test_duplicate_rows_do_not_skew_partitions(spark, small_tasks, member):
    key_expr = "if(id % 3 = 0, NULL, id)"
    df = spark.range(6_000, numPartitions=12).selectExpr(
        f"{key_expr} AS page", f"{key_expr} AS userid"
    )
    repartitioned_df = in_bounded_tasks(df, ["page"], member)
    assert max_partition_rows(repartitioned_df) <= MAX_ROWS_PER_TASK
    assert_same_rows(repartitioned_df, records(df))


def test_two_level_aggregation_of_unsplit_groups_shuffles_once(spark, small_tasks):
    repartitioned_df = in_bounded_tasks(
        create_single_partition_df(spark, 2_000), ["page"], ["userid"]
    )
    aggregated_df = (
        repartitioned_df.groupBy("page", "userid").count().groupBy("page").sum("count")
    )
    assert get_physical_plan(aggregated_df).count("Exchange") == 1


@pytest.mark.parametrize("size", [0, 2_000])
def test_low_cardinality_input_relies_on_partial_aggregation(spark, small_tasks, size):
    df = create_single_partition_df(spark, 2_000, "id % 5", "id % 7").limit(size)
    assert in_bounded_tasks(df, ["page"], ["userid"]) is df


@pytest.mark.parametrize("report", REPORTS)
def test_report_aggregates_windows_in_bounded_tasks(
    spark, mixed_site, small_tasks, monkeypatch, report
):
    partition_sizes = []

    def in_bounded_tasks_spy(*args):
        df = in_bounded_tasks(*args)
        partition_sizes.append(max_partition_rows(df))
        return df

    monkeypatch.setattr(totals, "in_bounded_tasks", in_bounded_tasks_spy)
    assert_same_rows(report(spark, mixed_site), sql(mixed_site, REPORTS[report]))
    assert max(partition_sizes) <= MAX_ROWS_PER_TASK


def test_hot_pages_from_different_days_use_separate_partitions(
    spark, topics, small_tasks, monkeypatch
):
    # Synthetic traffic: every other day, all users view one hot page and a few also view a long-tail page.
    user_ids = [f"u{i}" for i in range(TASK_ROWS * 3 // 2)]
    event_times = range(0, 20 * 86_400, 2 * 86_400)
    hot_page_views = [
        view(userid, "/home", 5, seconds)
        for seconds in event_times
        for userid in user_ids
    ]
    long_tail_views = [
        view(userid, f"/{userid}", 7, seconds)
        for seconds in event_times
        for userid in user_ids[:30]
    ]
    topics_path = topics.add(
        pageviews=hot_page_views + long_tail_views,
        user_changes=[user(userid, "FEMALE") for userid in user_ids],
    ).path
    partition_sizes = []

    def in_bounded_tasks_spy(*args):
        df = in_bounded_tasks(*args)
        partition_sizes.append(max_partition_rows(df))
        return df

    monkeypatch.setattr(totals, "in_bounded_tasks", in_bounded_tasks_spy)
    ranking_df = rankings.day_window_top_pages(spark, topics_path)
    assert max(partition_sizes) == len(user_ids)
    assert "hashpartitioning(_block" not in get_physical_plan(ranking_df)
    assert_same_rows(ranking_df, sql(topics_path, rankings_sql.DAY_WINDOW_TOP_PAGES))
