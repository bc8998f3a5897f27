"""Registry of the reports and jobs available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from viewrank.plans import (
    audiences,
    audits,
    journeys,
    maintenance,
    peaks,
    predictions,
    rankings,
    trends,
    users,
)
from viewrank.streaming.ingest import DeduplicatedViews, PageviewIngest
from viewrank.streaming.job import StreamJob
from viewrank.streaming.leaderboards import (
    DecayedTopPages,
    LatestTopPages,
    LeaderChanges,
)
from viewrank.streaming.peaks import PeakChangelog, PeakTopPages
from viewrank.streaming.rankings import (
    ApproxTopPages,
    MinuteFeed,
    TopPages,
    TopPagesAsOf,
    top_pages_across_restarts,
)
from viewrank.streaming.recovery import RecoveringIngest
from viewrank.streaming.traffic import HourlyTotals, JoinCoverage, ViewerSessions
from viewrank.streaming.users import (
    UserActivity,
    UserTable,
    ViewsAwaitingUsers,
    user_table_join_stream,
)
from viewrank.streaming.wire import LivePeakPages, LiveTopPages, TopPagesFromFrames


def _index_by_name(
    *functions: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {function.__name__: function for function in functions}


# Each report takes a SparkSession and the topics directory.
REPORTS = _index_by_name(
    rankings.top_pages,
    rankings.day_window_top_pages,
    rankings.window_totals,
    rankings.windowed_views,
    rankings.tumbling_totals,
    rankings.latest_window_top,
    rankings.overall_top_pages,
    rankings.overall_top_lists,
    rankings.region_top_pages,
    rankings.cohort_top_pages,
    rankings.top_pages_by_reach,
    rankings.top_pages_without_floods,
    peaks.page_peaks,
    peaks.top_peaks,
    peaks.peak_top_list_updates,
    peaks.legacy_message_replay,
    trends.rank_movements,
    trends.trending_pages,
    trends.top_ten_streaks,
    trends.top_ten_share,
    trends.gender_list_overlap,
    audiences.audience_rollup,
    audiences.page_gender_affinity,
    audiences.top_page_audience_overlap,
    audiences.concurrent_viewers,
    audiences.viewer_retention,
    audiences.heavy_hitter_pages,
    audiences.viewtime_quantiles,
    users.users_latest,
    users.user_history,
    users.linked_accounts,
    users.enriched_views,
    users.enriched_views_as_of,
    users.discarded_views,
    users.gender_restatement,
    audits.log_gap_audit,
    audits.frame_schema_usage,
    audits.flooding_users,
    audits.grace_loss_profile,
    audits.window_totals_with_grace,
    journeys.top_next_pages,
    journeys.page_flow_rank,
    predictions.gender_model,
    predictions.next_minute_forecast,
    predictions.viewer_segments,
    predictions.page_recommendations,
)

# Table jobs also take the output directory for the tables they maintain.
TABLE_JOBS = _index_by_name(
    maintenance.top_pages_backfill,
    maintenance.late_ranking_corrections,
    maintenance.view_validation,
    maintenance.deleted_user_erasure,
    maintenance.user_frame_ingest,
    maintenance.view_reconciliation,
    audiences.reach_from_hourly_summaries,
    top_pages_across_restarts,
    user_table_join_stream,
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        TopPages,
        TopPagesAsOf,
        ApproxTopPages,
        MinuteFeed,
        LatestTopPages,
        LeaderChanges,
        DecayedTopPages,
        PeakTopPages,
        PeakChangelog,
        HourlyTotals,
        JoinCoverage,
        ViewerSessions,
        DeduplicatedViews,
        PageviewIngest,
        RecoveringIngest,
        UserTable,
        UserActivity,
        ViewsAwaitingUsers,
        TopPagesFromFrames,
        LiveTopPages,
        LivePeakPages,
    )
}
