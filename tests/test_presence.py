"""Test concurrent viewer counts: sweep-line read volume and view, time slice and period boundaries."""

from datetime import datetime, timedelta

from tests.support import (
    assert_same_rows,
    timestamp_at,
    sql,
    collect_stage_metrics,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.operators import ordered
from viewrank.operators.presence import peak_concurrency
from viewrank.plans.audiences import concurrent_viewers
from viewrank.plans.audiences_sql import CONCURRENT_VIEWERS
from viewrank.plans.inputs import read_enriched_views

NUM_VIEWS = 5_000


def test_sweep_events_are_not_materialized_and_reread(spark, topics, monkeypatch):
    monkeypatch.setattr(ordered, "SMALL_INPUT_BYTES", 0)
    views = [view(f"u{n % 50}", "/", 7, n / 100) for n in range(NUM_VIEWS)]
    topics.add(user_changes=[user(f"u{n}", "A") for n in range(50)], pageviews=views)
    stage_metrics = collect_stage_metrics(
        spark, lambda: concurrent_viewers(spark, topics.path).collect()
    )
    assert sum(rows_read for rows_read, _ in stage_metrics) < 3.5 * NUM_VIEWS


def test_overlapping_nested_adjacent_and_duplicate_views_count_user_once(spark, topics):
    ann_views = [
        view("ann", "/", millis, seconds)
        for seconds, millis in [(0, 30_000), (0, 1), (5, 1_000), (20, 50_000)]
    ]
    bob_views = [
        view("bob", "/", 10_000, seconds, log_offset=seconds)
        for seconds in (25, 25, 35, 70)
    ]
    invalid_views = [view("eve", "/", millis, 26) for millis in (0, -5, None)]
    invalid_views += [
        view(None, "/", 9, 26),
        view("eve", None, 9, 26),
        view("eve", "/", 9, 26, ts=None),
    ]
    topics.add(
        user_changes=[user(userid, "A") for userid in ("ann", "bob", "eve", None)],
        pageviews=ann_views + bob_views + invalid_views,
    )
    assert collect_sorted_rows(concurrent_viewers(spark, topics.path)) == [
        (timestamp_at(0), "A", 2, timestamp_at(25)),
        (timestamp_at(60), "A", 1, timestamp_at(60)),
    ]


def test_max_duration_view_spans_all_range_buckets_of_hot_user(
    spark, topics, as_if_huge
):
    crawler_views = [
        view("crawler", "/", 2**63 - 1, 0),
        *(view("crawler", "/", 500, n) for n in range(1, 400)),
    ]
    ann_views = [view("ann", "/", 1_500, n * 7) for n in range(50)]
    pre_epoch_view = view("ann", "/", 30_000, 0, ts=datetime(1969, 12, 31, 23, 59, 45))
    topics.add(
        user_changes=[user("crawler", "A"), user("ann", "A")],
        pageviews=[*crawler_views, *ann_views, pre_epoch_view],
    )
    assert_same_rows(
        concurrent_viewers(spark, topics.path), sql(topics.path, CONCURRENT_VIEWERS)
    )


def test_period_can_end_inside_time_slice(spark, topics):
    views = [view("ann", "/", 9_000, 11), view("bob", "/", 1_000, 16)]
    topics.add(user_changes=[user("ann", "A"), user("bob", "A")], pageviews=views)
    peaks_df = peak_concurrency(
        read_enriched_views(spark, topics.path), timedelta(seconds=15)
    )
    assert collect_sorted_rows(peaks_df) == [
        (timestamp_at(0), "A", 1, timestamp_at(11)),
        (timestamp_at(15), "A", 2, timestamp_at(16)),
    ]


def test_empty_input_produces_no_peaks(spark, topics):
    assert collect_sorted_rows(concurrent_viewers(spark, topics.path)) == []
