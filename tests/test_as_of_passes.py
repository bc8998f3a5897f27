"""The as-of ranking joins views in a single pass and still finds the latest view with a known gender."""

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_tombstone,
    sql,
    collect_stage_metrics,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.operators import task_sizes
from viewrank.streaming.rankings import TopPagesAsOf, top_pages_as_of_stream
from viewrank.streaming.rankings_sql import CLOSED_TOP_PAGES_AS_OF

NUM_VIEWS = 20_000


@pytest.fixture
def sampled(monkeypatch):
    """Lower the size thresholds so that small inputs are sampled and split across multiple tasks."""
    monkeypatch.setattr(task_sizes, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(task_sizes, "SAMPLE_FRACTION", 0.1)
    monkeypatch.setattr(task_sizes, "TASK_ROWS", 2_000)


def test_backlog_is_sampled_once_and_joined_once(spark, topics, sampled):
    pageviews = [view(f"u{n % 20}", f"/{n % 3}", n, n / 100) for n in range(NUM_VIEWS)]
    topics.add(
        user_changes=[user(f"u{n}", "AB"[n % 2]) for n in range(20)],
        pageviews=pageviews,
    )
    job = TopPagesAsOf(spark, topics.settings(grace_seconds=0))
    stages = collect_stage_metrics(spark, job.run_once)
    # All views are shuffled once for the write and once for the join; no other scan feeds a shuffle of that size.
    assert (
        sum(
            shuffle_rows >= NUM_VIEWS / 2
            for input_rows, shuffle_rows in stages
            if input_rows
        )
        == 2
    )
    assert sum(input_rows for input_rows, _ in stages) < 5.5 * NUM_VIEWS


def test_small_batch_joins_only_referenced_users(spark, topics, sampled):
    pageviews = [view(f"u{n % 2}", "/", 1, n) for n in range(200)]
    topics.add(
        user_changes=[user(f"u{n}", "A") for n in range(5_000)], pageviews=pageviews
    )
    stages = collect_stage_metrics(
        spark, TopPagesAsOf(spark, topics.settings()).run_once
    )
    assert max(shuffle_rows for _, shuffle_rows in stages) < 1_000


@pytest.mark.parametrize("strangers", [3, 500])
def test_newer_views_without_gender_do_not_close_windows(spark, topics, strangers):
    matched_views = [view("ann", "/closed", 1, 0), view("ann", "/open", 1, 130)]
    unmatched_views = [
        view("bob", "/", 1, start + n)
        for start in (1_000, 90_000)
        for n in range(strangers)
    ]
    topics.add(
        user_changes=[user("ann", "A"), user("bob", "B"), make_tombstone("bob", 500)],
        pageviews=matched_views + unmatched_views,
    )
    ranking_df = top_pages_as_of_stream(spark, topics.path)
    assert collect_sorted_rows(ranking_df, "window_start", "pageid") == [
        (timestamp_at(start), "/closed") for start in range(-50, 10, 10)
    ]


def test_ranking_with_shared_sample_matches_sql_for_nulls_duplicates_and_hot_keys(
    spark, mixed_site, as_if_huge, sampled
):
    assert_same_rows(
        top_pages_as_of_stream(spark, mixed_site),
        sql(mixed_site, CLOSED_TOP_PAGES_AS_OF),
    )


def test_ranking_is_empty_without_users(spark, topics, sampled):
    topics.add(pageviews=[view("ann", "/", 1, n) for n in range(200)])
    assert collect_sorted_rows(top_pages_as_of_stream(spark, topics.path)) == []
