"""Compare estimates with exact results, using user and page cardinalities high enough to saturate the sketches."""

from bisect import bisect_left, bisect_right
from operator import itemgetter

import pytest

from tests.awkward import generate_edge_case_users, generate_edge_case_views
from tests.support import (
    Topics,
    assert_same_rows,
    records,
    sql,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.operators import estimates
from viewrank.plans.audiences import (
    heavy_hitter_pages,
    reach_from_hourly_summaries,
    viewtime_quantiles,
)
from viewrank.plans.inputs_sql import IS_CLOSED, ENRICHED_VIEWS_CTES, windows
from viewrank.streaming.rankings import ApproxTopPages, approx_top_pages_stream

LARGE_AUDIENCE_SIZE = 20_000


@pytest.fixture(scope="module")
def crowded_site(tmp_path_factory):
    hot_page_views = [
        view(f"fan{n}", "/final", n * n % 9_973, n % 600 + hour * 3_600)
        for n in range(LARGE_AUDIENCE_SIZE)
        for hour in (0, 1)
    ]
    long_tail_views = [
        view(f"fan{n}", f"/rare/{n}", 1, n) for n in range(LARGE_AUDIENCE_SIZE)
    ]
    near_threshold_views = [
        view("fan0", f"/near/{num_views}", 1, 0)
        for num_views in range(200, 360, 20)
        for _ in range(num_views)
    ]
    views = (
        generate_edge_case_views()
        + hot_page_views
        + near_threshold_views
        + long_tail_views
    )
    topics = Topics(tmp_path_factory.mktemp("crowded"))
    for start in range(0, len(views), LARGE_AUDIENCE_SIZE):
        topics.add(pageviews=views[start : start + LARGE_AUDIENCE_SIZE])
    return topics.add(
        user_changes=generate_edge_case_users()
        + [user(f"fan{n}", "FEMALE") for n in range(LARGE_AUDIENCE_SIZE)]
    ).path


@pytest.fixture(params=[estimates.MERGE_FAN_IN, 1], ids=["one_lane", "many_lanes"])
def merge_lanes(request, monkeypatch):
    monkeypatch.setattr(estimates, "MERGE_FAN_IN", request.param)


def assert_audiences_are_close(df, exact_rows, key):
    """Assert that ``distinctusers`` is within tolerance and all other columns match exactly.

    The error must be at most max(5%, 2) in 99% of rows and at most max(20%, 3) in every row.
    """
    exact_counts = {
        itemgetter(*key)(row): row.pop("distinctusers") for row in exact_rows
    }
    assert_same_rows(df.drop("distinctusers"), exact_rows)
    pairs = [
        (row["distinctusers"], exact_counts[itemgetter(*key)(row)])
        for row in records(df)
    ]
    assert all(
        estimate >= 1 and abs(estimate - exact) <= max(0.2 * exact, 3)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)
    assert max(pairs, key=itemgetter(1)) == pytest.approx(
        (LARGE_AUDIENCE_SIZE, LARGE_AUDIENCE_SIZE), rel=0.05
    )


def test_estimates_daily_reach_from_compact_hourly_summaries(
    spark, crowded_site, tmp_path
):
    exact_sql = f"""{ENRICHED_VIEWS_CTES}
        SELECT ts::DATE AS day, gender, pageid, count(*) AS views, sum(viewtime) AS viewtime,
               count(DISTINCT userid) AS distinctusers
        FROM known GROUP BY ALL"""
    reach_df = reach_from_hourly_summaries(spark, crowded_site, str(tmp_path))
    assert_audiences_are_close(
        reach_df, sql(crowded_site, exact_sql), ["day", "gender", "pageid"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/hourly_summaries")
        .selectExpr("max(length(audience))")
        .first()[0]
        < 4_200
    )


def test_approximate_ranking_is_exact_except_for_distinct_users(spark, crowded_site):
    exact_sql = f"""{windows(3_600, 600)}
        SELECT window_start, gender, pageid, distinctusers, viewtime, rank FROM ranking WHERE {IS_CLOSED}"""
    ranking_df = approx_top_pages_stream(spark, crowded_site)
    assert_audiences_are_close(
        ranking_df, sql(crowded_site, exact_sql), ["window_start", "gender", "pageid"]
    )


def test_sketch_state_deduplicates_users_across_restarts(spark, topics):
    settings = topics.settings(window_seconds=60, advance_seconds=60)
    topics.add(user_changes=[user(key, "MALE") for key in ("", "a", "b")])
    for batch in ([("", 1), ("a", 2)], [("a", 3), ("b", 4), ("b", 500)]):
        topics.add(pageviews=[view(key, "/", 1, seconds) for key, seconds in batch])
        ApproxTopPages(spark, settings).run_once()
    assert collect_sorted_rows(
        ApproxTopPages(spark, settings).result(), "distinctusers", "viewtime"
    ) == [(3, 4)]


def test_heavy_hitters_are_within_error_bounds(spark, crowded_site, merge_lanes):
    exact_sql = f"""{ENRICHED_VIEWS_CTES}
        SELECT gender, pageid, count(*) AS views, sum(count(*)) OVER (PARTITION BY gender) AS total
        FROM known GROUP BY gender, pageid"""
    heavy_hitters = {
        (row["gender"], row["pageid"]): row
        for row in records(heavy_hitter_pages(spark, crowded_site))
    }
    for exact in sql(crowded_site, exact_sql):
        if estimate := heavy_hitters.pop((exact["gender"], exact["pageid"]), None):
            assert (
                exact["views"] >= 0.004 * exact["total"]
                and estimate["gender_views"] == exact["total"]
            )
            assert abs(estimate["views"] - exact["views"]) <= 0.001 * exact["total"]
        else:
            assert exact["views"] < 0.005 * exact["total"]
    assert not heavy_hitters


def test_quantiles_are_observed_values_within_rank_error(
    spark, crowded_site, merge_lanes
):
    exact_sql = f"{ENRICHED_VIEWS_CTES} SELECT gender, pageid, list(viewtime ORDER BY viewtime) AS times FROM known GROUP BY ALL"
    groups = {
        (row["gender"], row["pageid"]): row["times"]
        for row in sql(crowded_site, exact_sql)
    }
    for row in records(viewtime_quantiles(spark, crowded_site)):
        viewtimes = groups.pop((row["gender"], row["pageid"]))
        assert row["views"] == len(viewtimes) and row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (50, 90, 99):
            min_rank = bisect_left(viewtimes, row[f"p{percentile}"]) + 1
            max_rank = bisect_right(viewtimes, row[f"p{percentile}"])
            tolerance = 0.01 * len(viewtimes) + 1
            target_rank = percentile / 100 * len(viewtimes)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )
    assert not groups
