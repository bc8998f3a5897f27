"""Clickstream analysis: page transitions and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    last,
    lit,
    sequence,
    struct,
    when,
)

from viewrank.functions.times import interval, period_index
from viewrank.operators.hot_keys import HotKeys
from viewrank.operators.lookup import lookup_join
from viewrank.operators.ordered import SkewAwareWindow, previous
from viewrank.operators.totals import sum_columns
from viewrank.operators.users import LOG_ORDER
from viewrank.storage import materialize

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)


def count_page_transitions(views: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count the transitions (``moves``) from each ``pageid`` to each different ``next_pageid`` within a session."""
    events = views.select("userid", "ts", *LOG_ORDER, "pageid")
    user_window = SkewAwareWindow(events, ["userid"], ["ts", *LOG_ORDER])
    prev_view = col("origin")
    return (
        user_window.scan(
            user_window.thin_copies(events), origin=previous(struct("ts", "pageid"))
        )
        .where(
            (prev_view.pageid != col("pageid"))
            & (col("ts") <= prev_view.ts + interval(gap))
        )
        .select(prev_view.pageid.alias("pageid"), col("pageid").alias("next_pageid"))
        .groupBy("pageid", "next_pageid")
        .agg(count("*").alias("moves"))
    )


def compute_transition_probabilities(views: DataFrame) -> DataFrame:
    """Return :func:`count_page_transitions` with each row's ``share`` of all transitions from its ``pageid``."""
    transitions = materialize(count_page_transitions(views))
    outgoing = transitions.groupBy("pageid").agg(F.sum("moves").alias("departures"))
    return lookup_join(transitions, outgoing, ["pageid"]).selectExpr(
        *transitions.columns, "moves / departures AS share"
    )


def to_partial_sessions(views: DataFrame) -> DataFrame:
    """Convert each view to a minimal partial session: one page, from ``first_ts`` to ``last_ts``."""
    return views.selectExpr(
        "userid",
        "gender",
        "pageid",
        "ts AS first_ts",
        "ts AS last_ts",
        "1L AS views",
        "viewtime",
    )


def merge_partial_sessions(
    partials: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial sessions into one row per session and page, with the session's initial ``first_ts`` and gender.

    The output rows are partial sessions too, so open sessions can be merged with the next batch. Rows of a
    hot user, such as a crawler, are salted across many tasks. Each task also gets a summary of all that
    user's activity, so every task finds the same session boundaries.
    """
    keys = ["userid"]
    if hot_keys := HotKeys(partials, keys):
        activity_spans = hot_keys.replicate(
            _aggregate_slot_spans(partials.where(hot_keys.includes_row()), gap)
        )
        partials = hot_keys.spread(partials).unionByName(
            activity_spans, allowMissingColumns=True
        )
        keys = ["userid", "_salt"]

    user_window = Window.partitionBy(*keys).orderBy("first_ts", "gender")
    last_active_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(
        col("first_ts") <= last_active_ts + interval(gap), lit(False)
    )
    return (
        partials.withColumn(
            "opening", when(~is_same_session, struct("first_ts", "gender"))
        )
        .withColumn(
            "opening",
            last("opening", True).over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .where(col("pageid").isNotNull())
        .select("userid", "opening.*", "pageid", "last_ts", "views", "viewtime")
        .groupBy("userid", "gender", "pageid", "first_ts")
        .agg(F.max("last_ts").alias("last_ts"), *sum_columns("views", "viewtime"))
    )


def aggregate_sessions(merged_partials: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`merge_partial_sessions` into views, distinct pages and view time per session."""
    return merged_partials.groupBy("userid", "first_ts", "gender").agg(
        F.max("last_ts").alias("last_ts"),
        count("*").alias("pages"),
        *sum_columns("views", "viewtime"),
    )


def flag_views_near_sessions(
    views: DataFrame, sessions: DataFrame, flag_col: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add ``flag_col``: whether a view is in, or within ``gap`` of, one of its user's full or partial ``sessions``.

    A session padded by ``gap`` is longer than a time slot of length ``gap``, so it covers the start or the end of
    every slot it overlaps. Two timestamps per user and slot can therefore represent any number of sessions.
    """
    padded_start = col("first_ts") - interval(gap)
    padded_end = col("last_ts") + interval(gap)
    first_slot = period_index(padded_start, gap)
    slot_bounds = (
        sessions.withColumn(
            "_slot", explode(sequence(first_slot, period_index(padded_end, gap)))
        )
        .groupBy("userid", "_slot")
        .agg(
            F.max(when(col("_slot") > first_slot, padded_end)).alias("_until"),
            F.min(when(col("_slot") == first_slot, padded_start)).alias("_since"),
        )
    )
    slotted_views = views.withColumn("_slot", period_index("ts", gap))
    is_near = expr("coalesce(ts <= _until OR ts >= _since, false)").alias(flag_col)
    return lookup_join(
        slotted_views, materialize(slot_bounds), ["userid", "_slot"], "left"
    ).select(*views.columns, is_near)


def _aggregate_slot_spans(partials: DataFrame, gap: timedelta) -> DataFrame:
    """Return one time span, with no ``pageid``, per user, gender and slot of length ``gap``.

    Partial sessions that end in the same slot belong to the same session.
    """
    by_slot = partials.groupBy(
        "userid", "gender", period_index("last_ts", gap).alias("slot")
    )
    return by_slot.agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    ).drop("slot")
