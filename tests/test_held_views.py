"""Test that a restart rereads the views in open windows and skips most others."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    list_parquet_files,
    sql,
    collect_stage_metrics,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.streaming.rankings import (
    DailyTopPages,
    TopPages,
    top_pages_across_restarts,
)
from viewrank.streaming.rankings_sql import CLOSED_TOP_PAGES, TOP_PAGES_ACROSS_RESTARTS

SECONDS_PER_DAY = 86_400
NUM_VIEWS = 6_000


@pytest.fixture
def many_files(spark):
    """Disable AQE partition coalescing so a small batch writes as many files as a large one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_restart_skips_views_in_published_windows(spark, topics, many_files):
    topics.add(
        user_changes=[user("ann", "A")],
        pageviews=[view("ann", "/", 1, n * 10) for n in range(NUM_VIEWS)],
    )
    settings = topics.settings(hold_views=True)
    DailyTopPages(spark, settings, date(2025, 3, 30)).run_once()
    topics.add(pageviews=[view("ann", "/", 1, SECONDS_PER_DAY)])
    job = DailyTopPages(spark, settings, date(2025, 3, 31))
    assert (
        sum(rows_read for rows_read, _ in collect_stage_metrics(spark, job.run_once))
        < NUM_VIEWS / 2
    )
    assert_same_rows(job.ranking.read(), sql(topics.path, TOP_PAGES_ACROSS_RESTARTS))


def test_buffered_views_without_minute_column_are_counted(spark, topics):
    topics.add(
        user_changes=[user("ann", "A")],
        pageviews=[view("ann", "/", 1, 0), view("ann", "/open", 2, 500)],
    )
    job = TopPages(spark, topics.settings(hold_views=True))
    job.run_once()
    for file in list_parquet_files(job.held.table.folder.path):
        pq.write_table(
            pq.read_table(
                file, columns=["ts", "userid", "pageid", "viewtime", "gender"]
            ),
            file,
        )
    topics.add(pageviews=[view("ann", "/open", 4, 510), view("ann", "/", 1, 1_000)])
    job.run_once()
    assert_same_rows(job.result(), sql(topics.path, CLOSED_TOP_PAGES))


def test_open_windows_survive_batches_of_only_null_unmatched_or_late_views(
    spark, topics
):
    settings = topics.add(user_changes=[user("ann", "A"), user(None, "B")]).settings(
        hold_views=True
    )
    invalid_views = [
        view(None, "/", 1, 600),
        view("ann", None, 1, 600),
        view("stranger", "/", 1, 600),
    ]
    duplicate_views = [view("ann", "/open", 2, 500, log_offset=7)] * 2
    for batch in (
        invalid_views,
        duplicate_views,
        invalid_views,
        [view("ann", "/late", 1, 0)],
        [view("ann", "/", 1, SECONDS_PER_DAY)],
    ):
        topics.add(pageviews=batch)
        TopPages(spark, settings).run_once()
    assert (
        collect_sorted_rows(TopPages(spark, settings).result(), "pageid", "viewtime")
        == [("/open", 4)] * 6
    )


def test_empty_topics_produce_empty_ranking(spark, topics):
    assert collect_sorted_rows(top_pages_across_restarts(spark, topics.path)) == []
