"""Test the models for accuracy on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    Topics,
    assert_same_rows,
    timestamp_at,
    records,
    sql,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.models.gender import SMOOTHING
from viewrank.models.recommendations import SITE_WEIGHT
from viewrank.plans.inputs_sql import INPUT_CTES
from viewrank.plans.predictions import (
    gender_model,
    next_minute_forecast,
    page_recommendations,
    viewer_segments,
)

LAST_DAY_SQL = "(SELECT max(ts)::DATE FROM valid)"


def pages_by_user(site, condition):
    query = f"{INPUT_CTES} SELECT userid, list(DISTINCT pageid) AS pages FROM valid WHERE {condition} GROUP BY userid"
    return {row["userid"]: set(row["pages"]) for row in sql(site, query)}


def collect_recommendations(spark, site):
    recommendations = defaultdict(list)
    for userid, rank, page in collect_sorted_rows(page_recommendations(spark, site)):
        recommendations[userid].append(page)
        assert rank == len(recommendations[userid])
    return recommendations


def test_gender_model_beats_majority_class_baseline_on_held_out_viewers(
    spark, larger_site
):
    labels_sql = f"{INPUT_CTES} SELECT userid, u.profile.gender FROM valid LEFT JOIN last_records u ON u.msg_key = userid"
    labels = {row["userid"]: row["gender"] for row in sql(larger_site, labels_sql)}
    train_labels = {
        userid: label
        for userid, label in labels.items()
        if label is not None and not userid.endswith(tuple("012"))
    }
    predictions = records(gender_model(spark, larger_site))

    assert sorted(row["userid"] for row in predictions) == sorted(
        labels.keys() - train_labels.keys()
    )
    assert all(
        row["label"] == labels[row["userid"]] and 0 <= row["confidence"] <= 1
        for row in predictions
    )
    assert {row["predicted"] for row in predictions} <= set(train_labels.values())
    held_out = [row for row in predictions if row["label"] is not None]
    majority_label = Counter(train_labels.values()).most_common(1)[0][0]
    assert (
        np.mean(
            [
                (row["predicted"] == row["label"]) - (majority_label == row["label"])
                for row in held_out
            ]
        )
        >= 0.1
    )


def test_gender_model_ignores_held_out_labels_and_handles_unseen_sections(
    spark, topics
):
    viewers = [
        ("a5", "A", "/art/1"),
        ("b5", "B", "/beer/1"),
        ("b6", "B", "/beer/2"),
        ("x0", "C", "/art/2"),
    ]
    topics.add(
        user_changes=[user(userid, label) for userid, label, _ in viewers],
        pageviews=[
            *(view(userid, page, 1, 0) for userid, _, page in viewers),
            view("", "/new/1", 1, 0),
        ],
    )
    unlabeled, held_out = sorted(
        records(gender_model(spark, topics.path)), key=lambda row: row["userid"]
    )
    assert unlabeled == {
        "userid": "",
        "label": None,
        "predicted": "B",
        "confidence": pytest.approx(2 / 3),
    }
    assert held_out["label"] == "C" and held_out["predicted"] == "B"


def test_gender_model_scores_labels_unseen_in_viewer_sections(spark, topics):
    viewers = [
        ("a5", "A", "/art/1"),
        *((f"b{n}5", "B", "/beer/1") for n in range(99)),
        ("x0", "A", "/art/2"),
    ]
    topics.add(
        user_changes=[user(userid, label) for userid, label, _ in viewers],
        pageviews=[view(userid, page, 1, 0) for userid, _, page in viewers],
    )
    feature_weight = math.log(2)
    p_art_given_a = (feature_weight + SMOOTHING / 100) / (feature_weight + SMOOTHING)
    p_art_given_b = (SMOOTHING / 100) / (99 * feature_weight + SMOOTHING)
    score_a = 0.01 * p_art_given_a**feature_weight
    score_b = 0.99 * p_art_given_b**feature_weight
    actual = collect_sorted_rows(
        gender_model(spark, topics.path), "predicted", "confidence"
    )
    assert actual == [("B", pytest.approx(score_b / (score_a + score_b)))]


def test_gender_model_predicts_null_without_labels(spark, topics):
    topics.add(pageviews=[view("ann", "/", 1, 0)])
    assert collect_sorted_rows(gender_model(spark, topics.path)) == [
        ("ann", None, None, 0.0)
    ]


def test_forecast_beats_zero_and_persistence_baselines_on_last_day(spark, larger_site):
    minute_counts_sql = f"""{INPUT_CTES},
        counts AS (SELECT date_trunc('minute', ts) AS window_start, pageid, count(*) AS views FROM valid GROUP BY ALL)
        SELECT now.*, coalesce(later.views, 0) AS next_views
        FROM counts now LEFT JOIN counts later
          ON later.pageid = now.pageid AND later.window_start = now.window_start + INTERVAL 1 MINUTE
        WHERE now.window_start >= {LAST_DAY_SQL} AND now.window_start + INTERVAL 2 MINUTE <= (SELECT max(ts) FROM valid)"""
    result_df = next_minute_forecast(spark, larger_site)
    assert_same_rows(result_df.drop("forecast"), sql(larger_site, minute_counts_sql))

    views, next_views, forecast = np.log1p(
        collect_sorted_rows(result_df, "views", "next_views", "forecast")
    ).T
    rmsle = [
        np.sqrt(np.mean((prediction - next_views) ** 2))
        for prediction in (forecast, 0, views)
    ]
    assert forecast.min() >= 0 and rmsle[0] <= 0.95 * min(rmsle[1:])


@pytest.mark.parametrize("history_minutes", [0, 1, 30])
def test_forecast_does_not_leak_future_data(spark, tmp_path, history_minutes):
    past_views = [
        view("ann", "/", 1, 60 * n - 86_400)
        for n in range(history_minutes)
        for _ in range(n % 4 + 1)
    ]
    forecasts = []
    for next_minute_count in (1, 50):
        last_day_views = [
            view("ann", "/", 1, 5),
            *[view("ann", "/", 1, 60)] * next_minute_count,
            view("ann", "/", 1, 120),
        ]
        site = (
            Topics(tmp_path / str(next_minute_count))
            .add(pageviews=past_views + last_day_views)
            .path
        )
        [(window_start, forecast)] = collect_sorted_rows(
            next_minute_forecast(spark, site), "window_start", "forecast"
        )
        assert window_start == timestamp_at(0) and math.isfinite(forecast)
        forecasts.append(forecast)
    assert forecasts[0] == pytest.approx(forecasts[1])


def test_segments_are_compact_and_assign_viewers_to_nearest_centroid(
    spark, larger_site
):
    activity_sql = f"""{INPUT_CTES}
        SELECT userid, count(*) AS views, count(DISTINCT date_trunc('hour', ts)) AS hours, sum(viewtime) AS viewtime
        FROM valid GROUP BY userid"""
    result_df = viewer_segments(spark, larger_site)
    assert_same_rows(result_df.drop("segment"), sql(larger_site, activity_sql))

    views, hours, viewtime, segment = np.array(
        collect_sorted_rows(result_df, "views", "hours", "viewtime", "segment")
    ).T
    features = np.log1p([views, hours, viewtime.clip(0) / views / 1_000]).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(6))
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(6)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segment
        )
        >= 0.95
    )
    assert ((features - centroids[segment]) ** 2).sum() <= 0.45 * (features**2).sum()


def test_viewers_with_identical_features_share_a_segment(spark, topics):
    topics.add(pageviews=[view(userid, "/", -5, 0) for userid in ("", "a", "b")])
    assert set(collect_sorted_rows(viewer_segments(spark, topics.path), "segment")) == {
        (0,)
    }


def test_recommendations_beat_popularity_baseline(spark, larger_site):
    train_pages = pages_by_user(larger_site, f"ts < {LAST_DAY_SQL}")
    held_out_pages = pages_by_user(larger_site, f"ts >= {LAST_DAY_SQL}")
    viewer_counts = Counter(page for pages in train_pages.values() for page in pages)
    popular_pages = sorted(viewer_counts, key=lambda page: (-viewer_counts[page], page))
    baseline = {
        userid: [page for page in popular_pages if page not in pages][:10]
        for userid, pages in train_pages.items()
    }

    def count_hits(recommendations):
        return sum(
            len(held_out_pages.get(userid, set()).intersection(pages))
            for userid, pages in recommendations.items()
        )

    assert count_hits(collect_recommendations(spark, larger_site)) >= 1.3 * count_hits(
        baseline
    )


def test_recommendations_match_brute_force_scoring(spark, awkward_site):
    train_pages = pages_by_user(awkward_site, f"ts < {LAST_DAY_SQL}")
    viewer_counts = Counter(page for pages in train_pages.values() for page in pages)
    section_by_page = {
        page: page.split("/")[1] if page.count("/") > 1 else ""
        for page in viewer_counts
    }
    section_totals = Counter(map(section_by_page.get, viewer_counts.elements()))

    def score_page(viewed_pages, page):
        affinity = (
            sum(
                section_by_page[viewed] == section_by_page[page]
                for viewed in viewed_pages
            )
            / section_totals[section_by_page[page]]
        )
        return viewer_counts[page] * (affinity + SITE_WEIGHT / viewer_counts.total())

    recommendations = collect_recommendations(spark, awkward_site)
    assert {len(recommendations[userid]) for userid in train_pages} > {0, 10}
    for userid, pages in train_pages.items():
        assert (
            recommendations[userid]
            == sorted(
                viewer_counts.keys() - pages,
                key=lambda page: (-score_page(pages, page), page),
            )[:10]
        )
