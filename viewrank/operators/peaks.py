"""All-time peaks of a page's window totals. Each measure's peak is computed independently and floored at zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, expr, greatest, lit, struct

from viewrank.operators.totals import PAGE_KEY


def clamp_non_negative(value: Column | str) -> Column:
    return greatest(value, lit(0))


def peaks(
    totals: DataFrame, measures: Sequence[str], by: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Return the maximum of each measure per group (gender and page by default)."""
    return totals.groupBy(*by).agg(
        *(clamp_non_negative(F.max(name)).alias(name) for name in measures)
    )


def peak_window(measure: str) -> Column:
    """Return an aggregate expression for the earliest ``window_start`` at which ``measure`` is highest."""
    return F.min(struct(bitwise_not(measure), "window_start"))["window_start"]


def running_peaks(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each measure with its running maximum, and set ``is_record`` where any measure reaches a new peak.

    A row with a null ``window_start`` sorts first, so it can seed the peaks from previous runs. Traffic
    does not skew the partitions, because a page has at most one row per window.
    """
    preceding_rows = (
        Window.partitionBy(*PAGE_KEY)
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_peaks = {
        f"_{name}": clamp_non_negative(F.max(name).over(preceding_rows))
        for name in measures
    }
    is_record = expr(" OR ".join(f"{name} > _{name}" for name in measures))
    updated_peaks = {name: greatest(name, f"_{name}") for name in measures}
    return (
        totals.withColumns(previous_peaks)
        .withColumns({"is_record": is_record, **updated_peaks})
        .drop(*previous_peaks)
    )
