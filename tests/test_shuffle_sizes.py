"""Shuffles after the initial hopping-window aggregation must not collapse rows into the session's few partitions."""

import pytest

from tests.support import assert_same_rows, sql, user, view
from viewrank.operators import task_sizes
from viewrank.plans import (
    audits,
    audits_sql,
    maintenance,
    maintenance_sql,
    peaks,
    peaks_sql,
    rankings,
    rankings_sql,
)

TASK_ROWS = 3_200
MAX_ROWS_PER_TASK = 2 * TASK_ROWS
NUM_USERS = 601
NUM_SPIKE_VIEWS = 7_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(task_sizes, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(task_sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(task_sizes, "SAMPLE_FRACTION", 1.0)


def write_synthetic_traffic(topics, rush_users=0) -> str:
    """Write four hours of uniform synthetic traffic, plus a spike on one page if ``rush_users`` is nonzero."""
    uniform_views = [
        view(f"u{i % NUM_USERS}", f"/{i % 500}", i % 97, i % 14_400)
        for i in range(21_600)
    ]
    spike_views = [
        view(f"u{i % rush_users}", "/home", 5, 30)
        for i in range(NUM_SPIKE_VIEWS if rush_users else 0)
    ]
    for file_index in range(3):
        topics.add(pageviews=(uniform_views + spike_views)[file_index::3])
    return topics.add(
        user_changes=[user(f"u{i}", "FEMALE") for i in range(NUM_USERS)]
    ).path


def max_mean_shuffle_rows(df) -> float:
    """Execute ``df`` and return the highest mean row count per partition across its shuffles."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    means = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            means.append(
                node.metrics().apply("shuffleRecordsWritten").value()
                / node.numPartitions()
            )
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return max(means)


def assert_bounded_and_correct(spark, topics_path, report, reference_sql):
    result_df = report(spark, topics_path)
    assert max_mean_shuffle_rows(result_df) <= MAX_ROWS_PER_TASK
    assert_same_rows(result_df, sql(topics_path, reference_sql))


def test_top_peaks_bounds_task_size_with_hot_page(spark, topics):
    assert_bounded_and_correct(
        spark,
        write_synthetic_traffic(topics, NUM_USERS),
        peaks.top_peaks,
        peaks_sql.TOP_PEAKS,
    )


def test_day_windows_bound_task_size_with_single_user_spike(spark, topics):
    topics_path = write_synthetic_traffic(topics, rush_users=1)
    assert_bounded_and_correct(
        spark,
        topics_path,
        rankings.day_window_top_pages,
        rankings_sql.DAY_WINDOW_TOP_PAGES,
    )


def test_high_volume_users_are_detected_and_excluded_in_bounded_tasks(spark, topics):
    topics_path = write_synthetic_traffic(topics, rush_users=1)
    assert_bounded_and_correct(
        spark, topics_path, audits.flooding_users, audits_sql.HIGH_VOLUME_USERS
    )
    assert_bounded_and_correct(
        spark,
        topics_path,
        rankings.top_pages_without_floods,
        rankings_sql.TOP_PAGES_WITHOUT_HIGH_VOLUME_USERS,
    )


def test_hot_page_totals_are_merged_in_bounded_tasks(spark, topics):
    assert_bounded_and_correct(
        spark,
        write_synthetic_traffic(topics, NUM_USERS),
        rankings.window_totals,
        rankings_sql.WINDOW_TOTALS,
    )


def test_backfill_prunes_most_pages_before_ranking_shuffle(spark, topics, monkeypatch):
    topics_path = write_synthetic_traffic(topics)
    shuffle_sizes = []
    rank_windows = maintenance.rank_windows

    def rank_windows_spy(totals_df):
        ranking_df = rank_windows(totals_df)
        shuffle_sizes.append(max_mean_shuffle_rows(ranking_df))
        return ranking_df

    monkeypatch.setattr(maintenance, "rank_windows", rank_windows_spy)
    assert_same_rows(
        maintenance.top_pages_backfill(spark, topics_path),
        sql(topics_path, maintenance_sql.TOP_PAGES_BACKFILL),
    )
    assert max(shuffle_sizes) <= MAX_ROWS_PER_TASK
