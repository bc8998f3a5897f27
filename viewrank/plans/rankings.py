"""Page rankings over the stored history, by window, day, region and account age."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from viewrank.functions.times import DAY, HOUR, period_index, period_start
from viewrank.functions.windows import RANKING_WINDOWS, Hopping
from viewrank.operators.floods import flooded_windows, totals_without_floods
from viewrank.operators.lookup import lookup_join
from viewrank.operators.ranking import (
    LIST_KEY,
    LIST_LENGTH,
    nest_lists,
    rank_windows,
    top_pages_per_group,
    top_scores,
    with_tied_ranks,
)
from viewrank.operators.totals import (
    MEASURES,
    PAGE_KEY,
    RANKING_MEASURES,
    explode_windows,
    group_totals,
    hopping_totals,
    with_window_range,
)
from viewrank.operators.users import enrich_views, get_latest_user_states
from viewrank.operators.views import VIEW_COLUMNS, filter_valid_views
from viewrank.plans.inputs import (
    read,
    read_enriched_views,
    read_user_records,
    read_valid_views,
)
from viewrank.storage import materialize

MILLISECOND = timedelta(milliseconds=1)
NEW_ACCOUNT_MAX_AGE = DAY
RECENT_ACCOUNT_MAX_AGE = 30 * DAY


def top_pages(
    spark: SparkSession,
    topics: str,
    windows: Hopping = RANKING_WINDOWS,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top pages by view time per hopping window and gender. This is the batch version of the main job."""
    ranking = rank_windows(
        hopping_totals(read_enriched_views(spark, topics), windows=windows), list_length
    )
    return ranking.select(
        "window_start",
        windows.end().alias("window_end"),
        *PAGE_KEY,
        *RANKING_MEASURES,
        "rank"
    )


def day_window_top_pages(
    spark: SparkSession,
    topics: str,
    size: timedelta = DAY,
    advance: timedelta = 4 * HOUR,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Rank pages over long hopping windows, by default one-day windows that advance every four hours.

    :raises ValueError: if the advance is not positive or exceeds the size.
    """
    return top_pages(spark, topics, Hopping(size, advance), list_length)


def window_totals(
    spark: SparkSession, topics: str, windows: Hopping = RANKING_WINDOWS
) -> DataFrame:
    """Aggregate distinct users, views and view time per hopping window, gender and page, without ranking."""
    totals = hopping_totals(read_enriched_views(spark, topics), MEASURES, windows)
    return totals.select(
        "window_start", windows.end().alias("window_end"), *PAGE_KEY, *MEASURES
    )


def windowed_views(
    spark: SparkSession, topics: str, windows: Hopping = RANKING_WINDOWS
) -> DataFrame:
    """Explode each enriched view into one row per containing window, to trace a total back to its source rows."""
    exploded = explode_windows(
        with_window_range(read_enriched_views(spark, topics), windows), windows
    )
    return exploded.select(
        "window_start", windows.end().alias("window_end"), "gender", *VIEW_COLUMNS
    )


def tumbling_totals(
    spark: SparkSession, topics: str, size: timedelta = HOUR
) -> DataFrame:
    """Aggregate totals over tumbling windows, hourly by default, so that each view is counted once."""
    return window_totals(spark, topics, Hopping.tumbling(size))


def latest_window_top(
    spark: SparkSession, topics: str, windows: Hopping = RANKING_WINDOWS
) -> DataFrame:
    """Return each gender's top pages in its latest non-empty window, whether open or closed.

    The latest windows are computed first, so only their views are shuffled.
    """
    views = read_enriched_views(spark, topics)
    latest_windows = views.groupBy("gender").agg(
        period_start(F.max("ts"), windows.advance).alias("window_start")
    )
    ranking = top_pages_per_group(
        lookup_join(views, materialize(latest_windows), ["gender"]).where(
            "ts >= window_start"
        ),
        LIST_KEY,
    )
    return ranking.select(
        "window_start",
        windows.end().alias("window_end"),
        *PAGE_KEY,
        *RANKING_MEASURES,
        "rank"
    )


def overall_top_pages(spark: SparkSession, topics: str) -> DataFrame:
    """Return each gender's top pages by view time over the full history, ordered by gender and page.

    Views with a null timestamp are included.
    """
    views = filter_valid_views(read(spark, topics, "pageviews"), require_time=False)
    return top_pages_per_group(
        enrich_views(views, read_user_records(spark, topics)), ["gender"]
    ).orderBy(*PAGE_KEY)


def overall_top_lists(spark: SparkSession, topics: str) -> DataFrame:
    """Return the overall ranking as one row per gender with an ordered array of pages, for serving as a document."""
    return nest_lists(
        overall_top_pages(spark, topics), ["gender"], ["pageid", *RANKING_MEASURES]
    )


def region_top_pages(spark: SparkSession, topics: str) -> DataFrame:
    """Return the hourly top pages per region and gender. Users with a null region form a separate group."""
    views = read_enriched_views(spark, topics, "regionid").withColumn(
        "hour_start", period_start("ts", HOUR)
    )
    return top_pages_per_group(views, ["hour_start", "regionid", "gender"])


def cohort_top_pages(spark: SparkSession, topics: str) -> DataFrame:
    """Return the daily top pages per account age cohort: new, recent, established or unknown."""

    def is_account_younger_than(age: timedelta) -> Column:
        # Avoid arithmetic on the registration time so that extreme values cannot overflow.
        return period_index("ts", MILLISECOND) - age // MILLISECOND < col(
            "registertime"
        )

    cohort = (
        when(col("registertime").isNull(), "unknown")
        .when(is_account_younger_than(NEW_ACCOUNT_MAX_AGE), "new")
        .when(is_account_younger_than(RECENT_ACCOUNT_MAX_AGE), "recent")
        .otherwise("established")
    )
    users = get_latest_user_states(
        read_user_records(spark, topics), "deleted", "registertime"
    ).where("NOT deleted")
    views = lookup_join(read_valid_views(spark, topics), users, ["userid"])
    return top_pages_per_group(
        views.withColumns({"day": to_date("ts"), "cohort": cohort}), ["day", "cohort"]
    )


def top_pages_by_reach(spark: SparkSession, topics: str) -> DataFrame:
    """Return each gender's daily top pages by distinct users, including ties, with each page's view time rank.

    Only pages with at least as much view time as one of the top pages affect that rank, so the rest are not sorted.
    """
    views = read_enriched_views(spark, topics)
    group_keys = ["day", "gender"]
    totals = materialize(
        group_totals(views, [to_date("ts").alias("day"), *PAGE_KEY], RANKING_MEASURES)
    )
    reach_ranks = materialize(top_scores(totals, group_keys, "distinctusers"))
    ranked_totals = lookup_join(
        totals, reach_ranks, [*group_keys, "distinctusers"], "left"
    )
    is_top_page = col("rank").isNotNull()
    thresholds = materialize(
        ranked_totals.where(is_top_page)
        .groupBy(*group_keys)
        .agg(F.min("viewtime").alias("least_listed"))
    )
    candidates = materialize(
        lookup_join(ranked_totals, thresholds, group_keys).where(
            "viewtime >= least_listed"
        )
    )
    ranking = with_tied_ranks(candidates, group_keys, viewtime_rank="viewtime")
    return ranking.where(is_top_page).select(*totals.columns, "rank", "viewtime_rank")


def top_pages_without_floods(spark: SparkSession, topics: str) -> DataFrame:
    """Rank pages in each hopping window, excluding its high-volume users so that crawlers cannot inflate a rank."""
    high_volume_windows = flooded_windows(read_valid_views(spark, topics))
    return rank_windows(
        totals_without_floods(read_enriched_views(spark, topics), high_volume_windows)
    )
