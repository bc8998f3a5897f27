"""Detection and exclusion of users with bot-like view counts in a window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewrank.functions.windows import RANKING_WINDOWS, Hopping
from viewrank.operators.totals import (
    PAGE_KEY,
    hopping_sums,
    range_totals,
    with_window_range,
)

# A user with more views than this in one window is flagged as flooding it.
FLOOD_VIEW_THRESHOLD = 20


def flooded_windows(
    views: DataFrame,
    threshold: int = FLOOD_VIEW_THRESHOLD,
    windows: Hopping = RANKING_WINDOWS,
) -> DataFrame:
    """Return each ``window_start`` and ``userid`` whose ``views`` exceed ``threshold``."""
    user_totals = range_totals(
        with_window_range(views, windows), ["views"], windows, by=["userid"]
    )
    return user_totals.where(col("views") > threshold)


def totals_without_floods(
    views: DataFrame, floods: DataFrame, windows: Hopping = RANKING_WINDOWS
) -> DataFrame:
    """Aggregate view time and distinct users per window, gender and page.

    Users flagged by :func:`flooded_windows` are excluded from the windows they flooded.
    """
    return hopping_sums(
        with_window_range(views, windows),
        windows,
        PAGE_KEY,
        lambda window: {"viewtime": f"if({window.marked}, NULL, viewtime)"},
        {"distinctusers": "viewtime"},
        marks=floods.select("window_start", "userid"),
    )
