"""Test the physical plan properties needed to scale on a large cluster."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lag, lead, lit

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    collect_sorted_rows,
)
from viewrank.operators.hot_keys import HotKeys
from viewrank.operators.offsets import compute_offset_coverage
from viewrank.operators.ordered import (
    SkewAwareWindow,
    next_value,
    previous,
    running_max,
    running_sum,
    tied_rank,
)
from viewrank.operators.ranking import top_k, top_scores
from viewrank.plans.audits import window_totals_with_grace
from viewrank.plans.rankings import overall_top_pages, top_pages


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(3_000, numPartitions=8)
    return df.selectExpr(
        "id", "if(id % 3 = 0, 0, 1 + id % 200) AS key", "hash(id) % 50 AS value"
    )


def test_ranking_prunes_scans_and_applies_top_k_before_shuffle(spark, small_site):
    plan = get_physical_plan(top_pages(spark, small_site))
    assert (
        "ReadSchema: struct<ts:timestamp_ntz,viewtime:bigint,userid:string,pageid:string>"
        in plan
    )
    assert "profile:struct<gender:string>" in plan
    assert (
        "PushedFilters: [IsNotNull(ts), IsNotNull(userid), IsNotNull(pageid), IsNotNull(viewtime)]"
        in plan
    )
    assert "row_number(), 10, Partial" in plan
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_salted_join_preserves_column_pruning(spark, awkward_site, as_if_huge):
    plan = get_physical_plan(top_pages(spark, awkward_site))
    assert "_salt" in plan and "Broadcast" not in plan
    assert (
        "ReadSchema: struct<ts:timestamp_ntz,viewtime:bigint,userid:string,pageid:string>"
        in plan
    )


@pytest.mark.parametrize("threshold, is_broadcast", [(2_000, True), (100, False)])
def test_user_table_is_measured_when_estimate_exceeds_broadcast_threshold(
    spark, small_site, threshold, is_broadcast
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        assert (
            "BroadcastHashJoin" in get_physical_plan(top_pages(spark, small_site))
        ) == is_broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_hot_keys_are_salted(skewed, as_if_huge):
    bucket_counts = collect_sorted_rows(
        HotKeys(skewed, ["key"]).spread(skewed).groupBy("key", "_salt").count()
    )
    assert max(row_count for _, _, row_count in bucket_counts) <= 250
    assert {key for key, salt, _ in bucket_counts if salt} == {0}


def test_skew_aware_window_matches_native_window_functions(skewed, as_if_huge):
    value = col("value")
    window_spec = Window.partitionBy("key").orderBy("id")
    result_df = SkewAwareWindow(skewed, ["key"], ["id"]).scan(
        skewed,
        most=running_max(value),
        total=running_sum(value),
        before=previous(value),
        after=next_value(value),
    )
    native_functions = {"most": F.max, "total": F.sum, "before": lag, "after": lead}
    assert "_stretch" in get_physical_plan(result_df)
    assert_same_rows(
        result_df,
        records(
            skewed.withColumns(
                {
                    name: f(value).over(window_spec)
                    for name, f in native_functions.items()
                }
            )
        ),
    )


def test_large_group_of_tied_rows_shares_one_rank(skewed, as_if_huge):
    tied_df = skewed.withColumn("value", expr("if(id % 2 = 0, 0, value)"))
    native_rank = F.rank().over(Window.partitionBy("key").orderBy("value"))
    ranked_df = SkewAwareWindow(tied_df, ["key"], ["value"]).scan(
        tied_df, rank=tied_rank()
    )
    assert_same_rows(ranked_df, records(tied_df.withColumn("rank", native_rank)))


def test_offset_gaps_are_detected_across_all_bucket_boundaries(spark):
    offsets = [-2, 0, 0, 1, 5, 63, 64, 2**22 - 1, 2**22 + 1, 2**42 - 1, 2**42, 2**62]
    log_df = spark.range(1).select("id", explode(lit(offsets)).alias("log_offset"))
    assert collect_sorted_rows(compute_offset_coverage(log_df, ["id"])) == [
        (0, -2, 2**62, 11, 1, 7, 2**62 - 8, 2**62 - 2**42 - 1)
    ]


def test_top_k_uses_two_stage_ranking_for_large_k(skewed):
    ranked_df = top_k(
        skewed.withColumn("all", col("id") >= 0), ["all"], 1_500, score="id", item="id"
    )
    assert get_physical_plan(ranked_df).count("Window [") == 2
    assert collect_sorted_rows(ranked_df, "rank", "id") == [
        (rank, 3_000 - rank) for rank in range(1, 1_501)
    ]


def test_overall_ranking_is_sorted_by_gender_and_page(spark, small_site):
    pages = [
        (row.gender, row.pageid)
        for row in overall_top_pages(spark, small_site).collect()
    ]
    assert pages == sorted(pages)


@pytest.mark.parametrize("k", [1, 10, 50])
def test_top_scores_match_native_rank_with_ties(skewed, k):
    native_rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    expected_df = (
        skewed.select("key", "value", native_rank.alias("rank"))
        .where(col("rank") <= k)
        .distinct()
    )
    assert collect_sorted_rows(
        top_scores(skewed, ["key"], "value", k)
    ) == collect_sorted_rows(expected_df)


def test_stream_time_does_not_recompute_user_join(spark, awkward_site, as_if_huge):
    plan = get_physical_plan(window_totals_with_grace(spark, awkward_site))
    assert "_stretch" in plan and "user_changes" not in plan
