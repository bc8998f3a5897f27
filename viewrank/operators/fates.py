"""Classification of each ingested view by its outcome in the ranking pipeline."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, sequence, when

from viewrank.functions.windows import GRACE_PERIOD, RANKING_WINDOWS, Hopping
from viewrank.operators.lateness import first_open_window
from viewrank.operators.lookup import lookup_join
from viewrank.operators.ranking import rank_windows
from viewrank.operators.totals import (
    PAGE_KEY,
    range_totals,
    with_window_range,
    clip_window_range,
)
from viewrank.operators.views import is_valid
from viewrank.storage import materialize


def view_fates(
    page_views: DataFrame,
    users: DataFrame,
    grace: timedelta = GRACE_PERIOD,
    windows: Hopping = RANKING_WINDOWS,
) -> DataFrame:
    """Add a ``fate`` column with the first outcome that applies to each view.

    ``invalid``: a required field is missing. ``no_user``: its user has no gender. ``late``: it arrived after the
    grace period of all its windows. ``published``: it counts toward a closed window whose top list includes its
    page. ``pending``: it counts toward a window that is still open. Otherwise it is ``unranked``.
    """
    first_on_time_window = greatest(
        "first_window", first_open_window("arrived_at", grace, windows)
    )
    windowed_views = with_window_range(
        materialize(lookup_join(page_views, users, ["userid"], "left")), windows
    )
    windowed_views = windowed_views.withColumn("first_window", first_on_time_window)
    valid_views = windowed_views.where(is_valid() & col("gender").isNotNull())
    first_open = (
        valid_views.agg(first_open_window(F.max("ts"), grace, windows)).first()[0] or 0
    )

    # A view's windows are consecutive, so only its page's latest top-list entry up to last_window is needed.
    top_pages = rank_windows(
        range_totals(
            clip_window_range(valid_views, last=first_open - 1), ["viewtime"], windows
        )
    )
    latest_entries = (
        top_pages.withColumn(
            "last_window",
            explode(sequence(windows.number(), windows.number() + windows.overlap - 1)),
        )
        .groupBy(*PAGE_KEY, "last_window")
        .agg(F.max(windows.number()).alias("last_listed"))
    )
    outcome = (
        when(~is_valid(), "invalid")
        .when(col("gender").isNull(), "no_user")
        .when(col("first_window") > col("last_window"), "late")
        .when(col("last_listed") >= col("first_window"), "published")
        .when(col("last_window") >= first_open, "pending")
        .otherwise("unranked")
    )
    joined = lookup_join(
        windowed_views, materialize(latest_entries), [*PAGE_KEY, "last_window"], "left"
    )
    return joined.select(*page_views.columns, outcome.alias("fate"))
