"""Test the parallel replay of all-time top-k lists against a sequential reference implementation."""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

from pyspark.sql.functions import col, expr, lit

from tests.support import assert_same_rows, sql, collect_sorted_rows
from viewrank.functions.windows import RANKING_WINDOWS
from viewrank.operators.list_history import build_top_k_history
from viewrank.plans.inputs_sql import windows
from viewrank.plans.peaks import legacy_message_replay, peak_top_list_updates


def totals_by_window(site, condition="true"):
    totals = sql(
        site,
        f"{windows()} SELECT * FROM totals WHERE {condition} ORDER BY window_start, gender",
    )
    return groupby(totals, itemgetter("window_start", "gender"))


def test_top_k_list_is_emitted_when_pages_or_peaks_change(spark, mixed_site):
    peaks = defaultdict(dict)
    top_k_by_gender = {}
    expected = []
    for (window_start, gender), totals in totals_by_window(mixed_site):
        for row in totals:
            peaks[gender][row["pageid"]] = max(
                peaks[gender].get(row["pageid"], 0), row["viewtime"]
            )
        top_k = sorted(peaks[gender].items(), key=lambda entry: (-entry[1], entry[0]))[
            :10
        ]
        if top_k != top_k_by_gender.get(gender):
            top_k_by_gender[gender] = top_k
            expected += [
                {
                    "window_start": window_start,
                    "gender": gender,
                    "rank": rank,
                    "pageid": page,
                    "viewtime": peak,
                }
                for rank, (page, peak) in enumerate(top_k, 1)
            ]
    assert_same_rows(peak_top_list_updates(spark, mixed_site), expected)


def test_legacy_format_resends_list_with_duplicate_pages_on_every_update(
    spark, awkward_site
):
    is_closed_sql = "window_start + INTERVAL 24 HOUR <= (SELECT max(ts) FROM known)"
    peaks = defaultdict(lambda: (0, 0))
    top_k_by_gender = defaultdict(list)
    expected = []
    for (window_start, gender), totals in totals_by_window(awkward_site, is_closed_sql):
        updates = []
        for row in totals:
            page = row["pageid"]
            metrics = (row["views"], row["viewtime"])
            views, viewtime = peaks[gender, page] = tuple(
                map(max, peaks[gender, page], metrics)
            )
            updates.append(
                {"pageid": page, "distinctusers": views, "viewtime": viewtime}
            )
        for update in sorted(
            updates, key=lambda entry: (-entry["viewtime"], entry["pageid"])
        ):
            top_k_by_gender[gender] = sorted(
                [*top_k_by_gender[gender], update], key=lambda entry: -entry["viewtime"]
            )[:10]
            update_key = {
                "window_start": window_start,
                "gender": gender,
                "updated_pageid": update["pageid"],
            }
            expected += [
                {**update_key, "rank": rank, **entry}
                for rank, entry in enumerate(top_k_by_gender[gender], 1)
            ]

    assert any(
        len({entry["pageid"] for entry in top_k}) < len(top_k)
        for top_k in top_k_by_gender.values()
    )
    assert_same_rows(legacy_message_replay(spark, awkward_site), expected)


def test_hours_of_increasing_scores_emit_new_top_k_in_every_window(spark):
    candidates_df = spark.range(21_600).select(
        RANKING_WINDOWS.start(expr("id DIV 10")).alias("window_start"),
        lit("A").alias("gender"),
        expr("string(id % 10) AS pageid"),
        col("id").alias("viewtime"),
    )
    history_df = build_top_k_history(candidates_df, ["window_start"], ["pageid"])
    assert collect_sorted_rows(history_df.select("pages.viewtime")) == [
        (list(range(n + 9, n - 1, -1)),) for n in range(0, 21_600, 10)
    ]
