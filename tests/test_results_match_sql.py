"""Compare every result that can be expressed in SQL against a DuckDB reference query."""

import pytest

from tests.support import assert_same_rows, sql
from viewrank.plans import (
    audiences,
    audiences_sql,
    audits,
    audits_sql,
    journeys,
    journeys_sql,
    maintenance,
    maintenance_sql,
    peaks,
    peaks_sql,
    rankings,
    rankings_sql,
    trends,
    trends_sql,
    users,
    users_sql,
)
from viewrank.streaming import (
    ingest,
    ingest_sql,
    leaderboards,
    leaderboards_sql,
    traffic,
    traffic_sql,
)
from viewrank.streaming import peaks as peak_streams
from viewrank.streaming import peaks_sql as peak_streams_sql
from viewrank.streaming import rankings as ranking_streams
from viewrank.streaming import rankings_sql as ranking_streams_sql
from viewrank.streaming import users as user_streams
from viewrank.streaming import users_sql as user_streams_sql

SQL_BY_REPORT = {
    rankings.top_pages: rankings_sql.TOP_PAGES,
    rankings.day_window_top_pages: rankings_sql.DAY_WINDOW_TOP_PAGES,
    rankings.window_totals: rankings_sql.WINDOW_TOTALS,
    rankings.windowed_views: rankings_sql.WINDOWED_VIEWS,
    rankings.tumbling_totals: rankings_sql.TUMBLING_TOTALS,
    rankings.latest_window_top: rankings_sql.LATEST_WINDOW_TOP,
    rankings.overall_top_pages: rankings_sql.OVERALL_TOP_PAGES,
    rankings.overall_top_lists: rankings_sql.OVERALL_TOP_LISTS,
    rankings.region_top_pages: rankings_sql.REGION_TOP_PAGES,
    rankings.cohort_top_pages: rankings_sql.COHORT_TOP_PAGES,
    rankings.top_pages_by_reach: rankings_sql.TOP_PAGES_BY_REACH,
    rankings.top_pages_without_floods: rankings_sql.TOP_PAGES_WITHOUT_HIGH_VOLUME_USERS,
    peaks.page_peaks: peaks_sql.PAGE_PEAKS,
    peaks.top_peaks: peaks_sql.TOP_PEAKS,
    trends.rank_movements: trends_sql.RANK_MOVEMENTS,
    trends.trending_pages: trends_sql.TRENDING_PAGES,
    trends.top_ten_streaks: trends_sql.TOP_TEN_STREAKS,
    trends.top_ten_share: trends_sql.TOP_TEN_SHARE,
    trends.gender_list_overlap: trends_sql.GENDER_LIST_OVERLAP,
    audiences.audience_rollup: audiences_sql.AUDIENCE_ROLLUP,
    audiences.page_gender_affinity: audiences_sql.PAGE_GENDER_AFFINITY,
    audiences.top_page_audience_overlap: audiences_sql.TOP_PAGE_AUDIENCE_OVERLAP,
    audiences.concurrent_viewers: audiences_sql.CONCURRENT_VIEWERS,
    audiences.viewer_retention: audiences_sql.VIEWER_RETENTION,
    users.users_latest: users_sql.USERS_LATEST,
    users.user_history: users_sql.USER_HISTORY,
    users.linked_accounts: users_sql.LINKED_ACCOUNTS,
    users.enriched_views: users_sql.ENRICHED_VIEWS,
    users.enriched_views_as_of: users_sql.ENRICHED_VIEWS_AS_OF,
    users.discarded_views: users_sql.DISCARDED_VIEWS,
    users.gender_restatement: users_sql.GENDER_RESTATEMENT,
    audits.log_gap_audit: audits_sql.LOG_GAP_AUDIT,
    audits.frame_schema_usage: audits_sql.FRAME_SCHEMA_USAGE,
    audits.flooding_users: audits_sql.HIGH_VOLUME_USERS,
    audits.grace_loss_profile: audits_sql.GRACE_LOSS_PROFILE,
    audits.window_totals_with_grace: audits_sql.WINDOW_TOTALS_WITH_GRACE,
    journeys.top_next_pages: journeys_sql.TOP_NEXT_PAGES,
    maintenance.top_pages_backfill: maintenance_sql.TOP_PAGES_BACKFILL,
    maintenance.late_ranking_corrections: maintenance_sql.LATE_RANKING_CORRECTIONS,
    maintenance.view_validation: maintenance_sql.VIEW_VALIDATION,
    maintenance.deleted_user_erasure: maintenance_sql.DELETED_USER_ERASURE,
    maintenance.view_reconciliation: maintenance_sql.VIEW_RECONCILIATION,
    ranking_streams.top_pages_stream: ranking_streams_sql.CLOSED_TOP_PAGES,
    ranking_streams.top_pages_as_of_stream: ranking_streams_sql.CLOSED_TOP_PAGES_AS_OF,
    ranking_streams.minute_top_pages_feed: ranking_streams_sql.MINUTE_MESSAGES,
    ranking_streams.top_pages_across_restarts: ranking_streams_sql.TOP_PAGES_ACROSS_RESTARTS,
    leaderboards.latest_top_pages_stream: leaderboards_sql.LATEST_TOP_PAGES,
    leaderboards.leader_changes_stream: leaderboards_sql.LEADER_CHANGES,
    leaderboards.decayed_top_pages_stream: leaderboards_sql.DECAYED_TOP_PAGES,
    peak_streams.peak_top_pages_stream: peak_streams_sql.PEAK_TOP_PAGES,
    peak_streams.peak_changelog_stream: peak_streams_sql.PEAK_CHANGELOG,
    traffic.hourly_totals_stream: traffic_sql.HOURLY_TOTALS,
    traffic.join_coverage_stream: traffic_sql.JOIN_COVERAGE,
    traffic.viewer_sessions_stream: traffic_sql.ENDED_SESSIONS,
    ingest.deduplicated_views_stream: ingest_sql.DISTINCT_VIEWS,
    user_streams.user_table_upsert: user_streams_sql.USER_TABLE,
    user_streams.user_table_join_stream: user_streams_sql.DAILY_USER_ACTIVITY,
    user_streams.views_awaiting_users_stream: user_streams_sql.EARLY_ARRIVING_VIEWS,
}

SKEW_AWARE_REPORTS = [
    rankings.top_pages_by_reach,
    rankings.top_pages_without_floods,
    trends.top_ten_share,
    audiences.concurrent_viewers,
    users.user_history,
    users.linked_accounts,
    users.enriched_views,
    users.enriched_views_as_of,
    audits.window_totals_with_grace,
    journeys.top_next_pages,
    maintenance.deleted_user_erasure,
    ranking_streams.top_pages_stream,
    traffic.viewer_sessions_stream,
]


@pytest.mark.parametrize("query", SQL_BY_REPORT)
def test_result_matches_sql(spark, mixed_site, query):
    expected = sql(mixed_site, SQL_BY_REPORT[query])
    assert expected
    assert_same_rows(query(spark, mixed_site), expected)


@pytest.mark.parametrize("query", SKEW_AWARE_REPORTS)
def test_result_matches_sql_when_hot_keys_are_split(
    spark, awkward_site, as_if_huge, query
):
    assert_same_rows(
        query(spark, awkward_site), sql(awkward_site, SQL_BY_REPORT[query])
    )
