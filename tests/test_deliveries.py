"""Tests for backdated, size-limited, out-of-order and late deliveries, and for the I/O cost of small incremental runs."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_users, generate_edge_case_views
from tests.support import (
    assert_same_rows,
    timestamp_at,
    list_parquet_files,
    make_tombstone,
    encode_frame,
    records,
    make_registry_row,
    sql,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.sinks.tables import AppendTable
from viewrank.streaming.ingest import DeduplicatedViews, PageviewIngest
from viewrank.streaming.leaderboards import DecayedTopPages
from viewrank.streaming.peaks import PeakChangelog, PeakTopPages
from viewrank.streaming.rankings import (
    MinuteFeed,
    TopPages,
    TopPagesAsOf,
    top_pages_across_restarts,
)
from viewrank.streaming.rankings_sql import CLOSED_TOP_PAGES
from viewrank.streaming.traffic import HourlyTotals, ViewerSessions
from viewrank.streaming.users import UserTable, ViewsAwaitingUsers

MINUTE_WINDOW_SETTINGS = {"window_seconds": 60, "advance_seconds": 60}
SECONDS_PER_HOUR = 3_600


def capture_written_rows(action, directory) -> list[dict]:
    """Run ``action`` and return the rows of the Parquet files it adds under ``directory``."""
    existing_files = set(list_parquet_files(directory.path))
    action()
    return [
        row
        for file in set(list_parquet_files(directory.path)) - existing_files
        for row in pq.read_table(file).to_pylist()
    ]


def test_files_with_epoch_mtime_are_fully_processed(spark, topics):
    topics.add(
        user_changes=[user("ann", "A"), user("bob", "B")],
        pageviews=[view("ann", "/", 1, 0)],
    )
    job = HourlyTotals(spark, topics.settings())
    job.run_once()
    existing_files = set(list_parquet_files(topics.path))
    topics.add(
        user_changes=[make_tombstone("bob")],
        pageviews=[view("ann", "/", 2, 1), view("bob", "/", 4, 1)],
    )
    for file in set(list_parquet_files(topics.path)) - existing_files:
        os.utime(file, (0, 0))
    job.run_once()
    assert collect_sorted_rows(job.result(), "gender", "viewtime") == [("A", 3)]


def test_out_of_order_backlog_in_bounded_batches_resumes_after_crash(spark, topics):
    published_batch_ids = []

    class CrashingTopPages(TopPages):
        def publish(self, totals_df, batch_id):
            super().publish(totals_df, batch_id)
            published_batch_ids.append(batch_id)
            if published_batch_ids == [0, 1]:
                raise RuntimeError("crash made up for the test")

    newest_first = sorted(
        (row for row in generate_edge_case_views() if row["ts"]),
        key=lambda row: row["ts"],
        reverse=True,
    )
    chunk_size = len(newest_first) // 3 + 1
    for i in range(3):
        topics.add(
            pageviews=newest_first[i * chunk_size :][:chunk_size],
            user_changes=generate_edge_case_users()[i::3],
        )
    job = CrashingTopPages(spark, topics.settings(batch_files=2, backlog_days=1))
    with pytest.raises(RuntimeError):
        job.run_once()
    job.run_once()
    assert job.held.table.batch_ids() == [0, 1] and published_batch_ids[:3] == [0, 1, 1]
    assert_same_rows(job.result(), sql(topics.path, CLOSED_TOP_PAGES))


def test_view_joins_late_arriving_user_record(spark, topics):
    topics.add(
        user_changes=[user("bob", "B")],
        pageviews=[view("ann", "/", 7, 10), view("bob", "/", 1, 20)],
    )
    job = TopPagesAsOf(spark, topics.settings(**MINUTE_WINDOW_SETTINGS))
    job.run_once()
    topics.add(
        user_changes=[user("ann", "A", 5), user("ann", "LATER", 11)],
        pageviews=[view("bob", "/", 1, 120)],
    )
    job.run_once()
    assert collect_sorted_rows(job.result(), "gender", "viewtime") == [
        ("A", 7),
        ("B", 1),
    ]


def test_early_views_match_earliest_user_record_from_lagging_partition(spark, topics):
    topics.add(
        pageviews=[view("ann", "/a", 1, 0), view("bob", "/b", 1, 0)],
        user_changes=[user("bob", "SECOND", 5_000, log_partition=1)],
    )
    job = ViewsAwaitingUsers(spark, topics.settings())
    job.run_once()
    topics.add(
        user_changes=[
            user(key, "FIRST", 590, log_partition=2) for key in ("ann", "bob")
        ]
    )
    job.run_once()
    assert collect_sorted_rows(job.result(), "pageid", "gender") == [
        ("/a", "FIRST"),
        ("/b", "FIRST"),
    ]


def test_drops_late_views_only_for_published_sessions(spark, topics):
    topics.add(user_changes=[user(key, "A") for key in ("ann", "bob", "eve")])
    topics.add(
        pageviews=[
            view("bob", "/", 1, 3_000),
            *(view("ann", "/", 1, n * 1_700) for n in range(4)),
        ]
    )
    job = ViewerSessions(spark, topics.settings())
    job.run_once()
    late_views = [
        view("ann", "/", 1, 100),
        *(view("bob", "/", 1, seconds) for seconds in (3_300, 1_200, 1_199)),
    ]
    topics.add(pageviews=[*late_views, view("eve", "/", 1, 20_000)])
    job.run_once()
    expected_sessions = [
        ("ann", timestamp_at(0), 5),
        ("bob", timestamp_at(1_199), 1),
        ("bob", timestamp_at(3_000), 1),
    ]
    assert (
        collect_sorted_rows(job.result(), "userid", "first_ts", "views")
        == expected_sessions
    )


@pytest.mark.parametrize("kind", [UserTable, TopPages])
def test_incremental_run_writes_only_changed_users(spark, topics, kind):
    job = kind(
        spark,
        topics.add(user_changes=[user(f"u{n}", "A") for n in range(50)]).settings(
            hold_views=True
        ),
    )
    users_dir = (job.output if kind is UserTable else job.state) / "users"
    job.run_once()
    topics.add(pageviews=[view("u1", "/", 1, 0)])
    assert capture_written_rows(job.run_once, users_dir) == []

    for file in list_parquet_files(topics.folder("user_changes")):
        file.unlink()
    topics.add(user_changes=[user("u2", "B")])
    assert [
        row["msg_key"] for row in capture_written_rows(job.run_once, users_dir)
    ] == ["u2"]
    assert job.users.read().count() == 50


@pytest.mark.parametrize(
    "kind, table",
    [(PeakChangelog, "records"), (DecayedTopPages, "scores"), (HourlyTotals, "totals")],
)
def test_incremental_run_does_not_rewrite_unaffected_pages_or_hours(
    spark, topics, kind, table
):
    history = [view("ann", f"/{hour}", 1, hour * SECONDS_PER_HOUR) for hour in range(5)]
    topics.add(
        user_changes=[user("ann", "A")],
        pageviews=[*history, view("ann", "/new", 1, 9 * SECONDS_PER_HOUR)],
    )
    job = kind(spark, topics.settings(hold_views=True))
    job.run_once()
    topics.add(pageviews=[view("ann", "/new", 2, 9 * SECONDS_PER_HOUR + 200)])
    written_rows = capture_written_rows(
        job.run_once, (job.output if kind is HourlyTotals else job.state) / table
    )
    assert {row["pageid"] for row in written_rows} == {"/new"}


@pytest.mark.parametrize("kind", [DeduplicatedViews, PageviewIngest])
def test_deduplication_scans_only_affected_hour_partitions(
    spark, topics, kind, monkeypatch
):
    def ingest_hours(*hours):
        views = [
            view(
                "ann",
                "/",
                1,
                hour * SECONDS_PER_HOUR,
                payload=encode_frame(1, 1, "ann", "/"),
            )
            for hour in hours
        ]
        topics.add(pageviews=views, pageview_frames=views)
        kind(spark, topics.settings()).run_once()

    scanned_hours = set()
    original_matching = AppendTable.matching

    def matching_spy(*args, **kwargs):
        df = original_matching(*args, **kwargs)
        scanned_hours.update(
            Path(file).parent.name.partition("=")[2]
            for file in df.inputFiles()
            if "hour=" in file
        )
        return df

    topics.add(
        registry_schemas=[
            make_registry_row(
                1, "pageviews-value", viewtime="long", userid="string", pageid="string"
            )
        ]
    )
    ingest_hours(0, 1, 2)
    monkeypatch.setattr(AppendTable, "matching", matching_spy)
    ingest_hours(1)
    assert scanned_hours == {"2025-03-30T02"}


def test_daily_runs_are_idempotent_and_incremental(spark, topics, tmp_path):
    def run_and_collect():
        return collect_sorted_rows(
            top_pages_across_restarts(spark, topics.path, f"{tmp_path}/tables"),
            "pageid",
        )

    topics.add(
        user_changes=[user("ann", "A")],
        pageviews=[view("ann", "/1", 1, 0), view("ann", "/2", 1, 500)],
    )
    assert run_and_collect() == run_and_collect() == [("/1",)] * 6
    topics.add(pageviews=[view("ann", "/3", 1, 1_000)])
    assert run_and_collect() == [("/1",)] * 6 + [("/2",)] * 6


def test_messages_are_keyed_by_gender(spark, topics):
    views = [
        view("ann", "/a", 5, 0),
        view("ann", "/a", 1, 0),
        view("ann", "/b", 9, 0),
        view("ann", "/", 1, 90_000),
    ]
    settings = topics.add(user_changes=[user("ann", "A")], pageviews=views).settings()
    pages = [
        {"pageid": "/b", "distinctusers": 1, "viewtime": 9},
        {"pageid": "/a", "distinctusers": 1, "viewtime": 6},
    ]
    feed_job = MinuteFeed(spark, settings)
    peaks_job = PeakTopPages(spark, settings)
    feed_job.run_once()
    peaks_job.run_once()
    assert records(feed_job.messages.read()) == [
        {"key": "A", "window_end": timestamp_at(60), "gender": "A", "pages": pages}
    ]
    assert collect_sorted_rows(peaks_job.messages.read()) == [
        ("A", rank, {"gender": "A", **page}) for rank, page in enumerate(pages, 1)
    ]
