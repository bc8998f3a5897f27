"""A job that is restarted between input batches and crashes before committing matches an uninterrupted run."""

import pytest

from tests.awkward import generate_edge_case_users, generate_edge_case_views
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_tombstone,
    records,
    run_with_crashes,
    sql,
    read_topic_rows,
    user,
    view,
)
from viewrank.plans.inputs_sql import windows
from viewrank.streaming.ingest import DeduplicatedViews, PageviewIngest
from viewrank.streaming.ingest_sql import DISTINCT_VIEWS
from viewrank.streaming.leaderboards import (
    DecayedTopPages,
    LatestTopPages,
    LeaderChanges,
)
from viewrank.streaming.leaderboards_sql import (
    DECAYED_TOP_PAGES,
    LATEST_TOP_PAGES,
    LEADER_CHANGES,
)
from viewrank.streaming.peaks import PeakChangelog, PeakTopPages
from viewrank.streaming.peaks_sql import PEAK_CHANGELOG, PEAK_TOP_PAGES
from viewrank.streaming.rankings import MinuteFeed, TopPages, TopPagesAsOf
from viewrank.streaming.rankings_sql import (
    CLOSED_TOP_PAGES,
    CLOSED_TOP_PAGES_AS_OF,
    MINUTE_MESSAGES,
)
from viewrank.streaming.traffic import HourlyTotals, JoinCoverage, ViewerSessions
from viewrank.streaming.traffic_sql import ENDED_SESSIONS, HOURLY_TOTALS, JOIN_COVERAGE
from viewrank.streaming.users import UserActivity, UserTable, ViewsAwaitingUsers
from viewrank.streaming.users_sql import (
    DAILY_USER_ACTIVITY,
    EARLY_ARRIVING_VIEWS,
    USER_TABLE,
)
from viewrank.streaming.wire import TopPagesFromFrames

# Stop in the middle of a traffic burst so that windows and sessions stay open across the restart.
STOP_TIME = timestamp_at(90_070)
UNEVEN_TOP_PAGES = CLOSED_TOP_PAGES.replace(windows(), windows(size=25))


def run_with_two_deliveries(spark, topics, kind, first, second, **settings):
    kind(spark, topics.add(**first).settings(**settings)).run_once()
    job = kind(spark, topics.add(**second).settings(**settings))
    run_with_crashes(job)
    return job.result()


def split(rows, column, cutoff=STOP_TIME):
    earlier = [row for row in rows if row[column] and row[column] < cutoff]
    return earlier, [row for row in rows if not row[column] or row[column] >= cutoff]


@pytest.mark.parametrize(
    "kind, statement, settings",
    [
        pytest.param(TopPages, CLOSED_TOP_PAGES, {}, id="top_pages"),
        pytest.param(
            TopPages,
            CLOSED_TOP_PAGES,
            {"hold_views": True},
            id="top_pages_holding_views",
        ),
        pytest.param(
            TopPages,
            UNEVEN_TOP_PAGES,
            {"window_seconds": 25},
            id="top_pages_in_uneven_windows",
        ),
        pytest.param(MinuteFeed, MINUTE_MESSAGES, {}, id="minute_feed"),
        pytest.param(LatestTopPages, LATEST_TOP_PAGES, {}, id="latest_top_pages"),
        pytest.param(LeaderChanges, LEADER_CHANGES, {}, id="leader_changes"),
        pytest.param(PeakTopPages, PEAK_TOP_PAGES, {}, id="peak_top_pages"),
        pytest.param(PeakChangelog, PEAK_CHANGELOG, {}, id="peak_changelog"),
        pytest.param(JoinCoverage, JOIN_COVERAGE, {}, id="join_coverage"),
        pytest.param(ViewerSessions, ENDED_SESSIONS, {}, id="viewer_sessions"),
    ],
)
def test_restart_with_views_in_event_time_order(
    spark, topics, kind, statement, settings
):
    earlier, later = split(generate_edge_case_views(), "ts")
    first = {"pageviews": earlier, "user_changes": generate_edge_case_users()}
    second = {"pageviews": later}
    assert_same_rows(
        run_with_two_deliveries(spark, topics, kind, first, second, **settings),
        sql(topics.path, statement),
    )


@pytest.mark.parametrize(
    "kind, statement",
    [
        pytest.param(HourlyTotals, HOURLY_TOTALS, id="hourly_totals"),
        pytest.param(DecayedTopPages, DECAYED_TOP_PAGES, id="decayed_top_pages"),
        pytest.param(DeduplicatedViews, DISTINCT_VIEWS, id="deduplicated_views"),
    ],
)
def test_restart_with_out_of_order_and_duplicate_views(spark, topics, kind, statement):
    views = generate_edge_case_views()
    first = {"pageviews": views[::2], "user_changes": generate_edge_case_users()}
    second = {"pageviews": views[:700:3]}
    assert_same_rows(
        run_with_two_deliveries(spark, topics, kind, first, second),
        sql(topics.path, statement),
    )


@pytest.mark.parametrize(
    "kind, statement, stop",
    [
        pytest.param(
            TopPagesAsOf, CLOSED_TOP_PAGES_AS_OF, STOP_TIME, id="top_pages_as_of"
        ),
        pytest.param(
            ViewsAwaitingUsers,
            EARLY_ARRIVING_VIEWS,
            timestamp_at(1_760),
            id="views_awaiting_users",
        ),
    ],
)
def test_restart_with_both_topics_in_arrival_order(
    spark, topics, kind, statement, stop
):
    views = split(
        [
            view | {"arrived_at": view["ts"]}
            for view in generate_edge_case_views()
            if view["ts"]
        ],
        "arrived_at",
        stop,
    )
    changes = split(
        [
            change
            for change in generate_edge_case_users()
            if change["arrived_at"] >= timestamp_at(0)
        ],
        "arrived_at",
        stop,
    )
    first, second = (
        {"pageviews": views[i], "user_changes": changes[i]} for i in (0, 1)
    )
    result_df = run_with_two_deliveries(spark, topics, kind, first, second).drop(
        "window_end"
    )
    assert_same_rows(result_df, sql(topics.path, statement))


def test_stale_user_record_does_not_overwrite_newer_record_or_tombstone(spark, topics):
    first, second = ({"user_changes": generate_edge_case_users()[i::2]} for i in (0, 1))
    assert_same_rows(
        run_with_two_deliveries(spark, topics, UserTable, first, second),
        sql(topics.path, USER_TABLE),
    )


def test_daily_user_activity_matches_sql_after_restart(spark, topics):
    first = {
        "user_changes": [
            user("ann", "A", 0, log_offset=5),
            user("bob", "A", 0),
            make_tombstone("eve", 0, log_offset=2_000),
        ],
        "pageviews": [view("ann", "/", 1, 0), view("joe", "/", 2, 0)],
    }
    next_day_changes = [
        user("ann", "B", 86_400, log_offset=1),
        user("eve", "B", 86_400),
        user("joe", "C", 86_400),
    ]
    second = {
        "user_changes": [*next_day_changes, make_tombstone("bob", 86_400)],
        "pageviews": [view("joe", "/", 4, 86_400)],
    }
    result_df = run_with_two_deliveries(
        spark, topics, UserActivity, first, second, compact_every=1
    )
    assert_same_rows(result_df, sql(topics.path, DAILY_USER_ACTIVITY))


@pytest.mark.parametrize(
    "kind, redelivered", [(PageviewIngest, 200), (TopPagesFromFrames, 0)]
)
def test_restart_with_raw_frames_matches_replay(
    spark, topics, small_site, kind, redelivered
):
    earlier, later = split(read_topic_rows(small_site, "pageview_frames"), "ts")
    topics.add(
        **{
            name: read_topic_rows(small_site, name)
            for name in ("user_frames", "registry_schemas")
        }
    )
    first = {"pageview_frames": earlier}
    second = {"pageview_frames": later + earlier[:redelivered]}
    result_df = run_with_two_deliveries(spark, topics, kind, first, second)
    assert_same_rows(result_df, records(kind.replay(spark, small_site)))
