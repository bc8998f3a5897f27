"""Test each ranking rule on a few hand-written rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import ArithmeticException

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_tombstone,
    sql,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.functions.times import HOUR, MINUTE
from viewrank.functions.windows import Hopping
from viewrank.operators.ranking import flatten_lists
from viewrank.plans.inputs_sql import windows
from viewrank.plans.peaks import page_peaks
from viewrank.plans.rankings import (
    day_window_top_pages,
    overall_top_pages,
    top_pages,
    window_totals,
)

MINUTE_WINDOWS = Hopping.tumbling(MINUTE)


def test_views_are_aggregated_by_gender_and_page_in_six_hopping_windows(spark, topics):
    topics.add(
        user_changes=[user("ann", "FEMALE"), user("bob", "MALE"), user("cy", "OTHER")],
        pageviews=[
            view("bob", "/one", 1, 65),
            view("bob", "/one", 3, 65),
            view("ann", "/two", 1, 65),
            view("ann", "/three", 4, 65, msg_key="cy"),
        ],
    )
    expected_per_window = [
        ("FEMALE", "/three", 1, 4, 1),
        ("FEMALE", "/two", 1, 1, 2),
        ("MALE", "/one", 1, 4, 1),
    ]
    assert collect_sorted_rows(top_pages(spark, topics.path)) == [
        (timestamp_at(start), timestamp_at(start + 60), *row)
        for start in range(10, 70, 10)
        for row in expected_per_window
    ]


def test_ranking_uses_latest_user_record_and_drops_users_without_gender(spark, topics):
    topics.add(
        user_changes=[
            *(
                user(userid, "MALE", seconds=0)
                for userid in ("changed", "deleted", "blanked")
            ),
            user("changed", "FEMALE", seconds=-10),
            make_tombstone("deleted"),
            user("blanked", None),
        ],
        pageviews=[
            view(userid, f"/{userid}", 1, 0)
            for userid in ("changed", "deleted", "blanked", "unknown")
        ],
    )
    assert collect_sorted_rows(
        overall_top_pages(spark, topics.path), "gender", "pageid"
    ) == [("FEMALE", "/changed")]


def test_ranking_keeps_top_ten_and_breaks_ties_by_ascending_pageid(spark, topics):
    topics.add(
        user_changes=[user("ann", "FEMALE"), user("bob", "MALE")],
        pageviews=[
            view(userid, f"/{n}", n if userid == "bob" else 0, 0)
            for n in range(1, 14)
            for userid in ("ann", "bob")
        ],
    )
    ranked_pages = [
        page
        for _, _, page in collect_sorted_rows(
            top_pages(spark, topics.path, MINUTE_WINDOWS), "gender", "rank", "pageid"
        )
    ]
    assert ranked_pages == [
        f"/{n}" for n in (1, 10, 11, 12, 13, 2, 3, 4, 5, 6, *range(13, 3, -1))
    ]


def test_windows_are_half_open_before_unix_epoch(spark, topics):
    boundary = datetime(1969, 12, 31, 23, 59)
    topics.add(
        user_changes=[user("ann", "FEMALE")],
        pageviews=[
            view("ann", "/on", 1, 0, ts=boundary),
            view("ann", "/before", 1, 0, ts=boundary - timedelta.resolution),
        ],
    )
    assert collect_sorted_rows(
        window_totals(spark, topics.path), "pageid", "window_start"
    ) == [
        *(
            ("/before", boundary + timedelta(seconds=start))
            for start in range(-60, 0, 10)
        ),
        *(("/on", boundary + timedelta(seconds=start)) for start in range(-50, 10, 10)),
    ]


@pytest.mark.parametrize("size, advance", [(25, 10), (100, 5)])
def test_window_totals_support_custom_size_and_advance(
    spark, awkward_site, size, advance
):
    totals_df = window_totals(
        spark,
        awkward_site,
        Hopping(timedelta(seconds=size), timedelta(seconds=advance)),
    )
    assert_same_rows(
        totals_df, sql(awkward_site, f"{windows(size, advance)} SELECT * FROM totals")
    )


@pytest.mark.parametrize(
    "bad",
    [
        {"advance": 0 * HOUR},
        {"advance": -HOUR},
        {"advance": 25 * HOUR},
        {"list_length": 0},
    ],
)
def test_invalid_window_advance_or_list_length_is_rejected(spark, topics, bad):
    with pytest.raises(ValueError):
        day_window_top_pages(spark, topics.path, **bad)


def test_peaks_are_independent_and_never_negative(spark, topics):
    topics.add(
        user_changes=[user(userid, "OTHER") for userid in "abc"],
        pageviews=[
            *(view(userid, "/up", 2, 0) for userid in "abc"),
            view("a", "/up", 9, 600),
            view("a", "/down", -4, 0),
        ],
    )
    assert collect_sorted_rows(page_peaks(spark, topics.path)) == [
        ("OTHER", "/down", 0, timestamp_at(-50), 1, timestamp_at(-50)),
        ("OTHER", "/up", 9, timestamp_at(550), 3, timestamp_at(-50)),
    ]


def test_sum_raises_on_int64_overflow(spark, topics):
    topics.add(
        user_changes=[user("ann", "FEMALE")], pageviews=[view("ann", "/", 2**62, 0)] * 2
    )
    with pytest.raises(ArithmeticException):
        top_pages(spark, topics.path).collect()


def test_flatten_lists_skips_null_entries(spark):
    lists_df = spark.sql(
        "SELECT 'MALE' AS gender, array(struct('/a' AS pageid), struct('/b' AS pageid), NULL) AS pages"
    )
    assert collect_sorted_rows(flatten_lists(lists_df)) == [
        ("MALE", 1, "/a"),
        ("MALE", 2, "/b"),
    ]
