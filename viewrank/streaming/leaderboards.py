"""Jobs that maintain current leaderboards and emit alerts on leader changes."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewrank.operators.decay import SCORE_SCHEMA, views_to_scores, decayed_scores
from viewrank.operators.lookup import lookup_join
from viewrank.operators.ranking import (
    RANKING_SCHEMA,
    get_latest_lists,
    rank_windows,
    top_k,
)
from viewrank.operators.samples import Sample
from viewrank.operators.totals import PAGE_KEY, RANKING_MEASURES
from viewrank.operators.trends import leader_changes
from viewrank.operators.users import latest_by_key
from viewrank.sinks.tables import AppendTable, MergedTable, SnapshotTable
from viewrank.storage import materialize
from viewrank.streaming.views import ViewJob, with_gender
from viewrank.streaming.windows import WindowJob

ALERT_SCHEMA = "window_start timestamp_ntz, gender string, pageid string, viewtime bigint, previous_pageid string"


class LatestTopPages(WindowJob):
    """Maintain each gender's ranking for its latest closed window. Genders with no new data keep their ranking."""

    name = "latest_top_pages"

    @cached_property
    def leaderboard(self) -> SnapshotTable:
        return SnapshotTable(self.output / "leaderboard", RANKING_SCHEMA)

    def totals(self, closed: DataFrame, sample: Sample | None = None) -> DataFrame:
        """Aggregate only each gender's latest window, to avoid shuffling a large backlog."""
        closed = materialize(closed)
        latest_windows = materialize(
            closed.groupBy("gender").agg(F.max("last_window").alias("last_window"))
        )
        latest_rows = lookup_join(closed, latest_windows, ["gender", "last_window"])
        return super().totals(
            latest_rows.withColumn("first_window", col("last_window"))
        )

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        rankings = rank_windows(totals, self.settings.list_length).unionByName(
            self.leaderboard.read(before=batch_id)
        )
        self.leaderboard.replace(get_latest_lists(rankings), batch_id)

    def result(self) -> DataFrame:
        window_end = self.windows.end().alias("window_end")
        return self.leaderboard.read().select(
            "window_start", window_end, *PAGE_KEY, *RANKING_MEASURES, "rank"
        )


class LeaderChanges(WindowJob):
    """Append an alert whenever a gender's top-ranked page changes in a closed window."""

    name = "leader_changes"
    measures = ("viewtime",)

    @cached_property
    def alerts(self) -> AppendTable:
        return AppendTable(self.output / "alerts", ALERT_SCHEMA)

    @cached_property
    def leaders(self) -> SnapshotTable:
        """State table holding the latest alert for each gender."""
        return SnapshotTable(self.state / "leaders", ALERT_SCHEMA)

    def publish(self, totals: DataFrame, batch_id: int) -> None:
        prev_leaders = self.leaders.read(before=batch_id)
        window_leaders = materialize(rank_windows(totals, 1)).withColumn(
            "is_new", lit(True)
        )
        changes = leader_changes(
            window_leaders.unionByName(prev_leaders, allowMissingColumns=True)
        )
        self.alerts.append(changes.where("is_new"), batch_id)
        self.leaders.replace(
            get_latest_lists(prev_leaders.union(self.alerts.read_batch(batch_id))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class DecayedTopPages(ViewJob):
    """Maintain a leaderboard ranked by exponentially decayed view time. Views are never dropped for being late."""

    name = "decayed_top_pages"
    pinned_settings = ("half_life_seconds",)

    @cached_property
    def scores(self) -> MergedTable:
        def get_latest_scores(versions: DataFrame) -> DataFrame:
            return latest_by_key(versions, *PAGE_KEY, order=["version"])

        schema = f"{SCORE_SCHEMA}, version bigint"
        return MergedTable(
            self.state / "scores",
            schema,
            PAGE_KEY,
            get_latest_scores,
            self.settings.compact_every,
        )

    @cached_property
    def leaderboard(self) -> SnapshotTable:
        return SnapshotTable(
            self.output / "leaderboard", f"{SCORE_SCHEMA}, rank bigint"
        )

    def take(self, views: DataFrame, batch_id: int) -> None:
        half_life = self.settings.half_life
        scores = decayed_scores(
            views_to_scores(with_gender(views.where("viewtime > 0"), self.users)),
            half_life,
        )
        if batch_id > 0:
            prev_scores = self.scores.lookup(scores, before=batch_id).drop("version")
            scores = decayed_scores(scores.unionByName(prev_scores), half_life)
        self.scores.apply(
            scores.withColumn("version", lit(batch_id).cast("long")), batch_id
        )

        # All scores decay at the same rate, so only pages with new views can enter the leaderboard.
        updated = self.scores.changes.read_batch(batch_id).drop("version")
        unchanged = (
            self.leaderboard.read(before=batch_id)
            .drop("rank")
            .join(updated, list(PAGE_KEY), "left_anti")
        )
        candidates = decayed_scores(updated.unionByName(unchanged), half_life)
        self.leaderboard.replace(
            top_k(candidates, ["gender"], self.settings.list_length, score="score"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.leaderboard.read().drop("as_of")


def latest_top_pages_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream views into a leaderboard of each gender's top pages in its latest closed window."""
    return LatestTopPages.replay(spark, topics)


def leader_changes_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream views and emit an alert each time a gender's top-ranked page changes."""
    return LeaderChanges.replay(spark, topics)


def decayed_top_pages_stream(spark: SparkSession, topics: str) -> DataFrame:
    """Stream views into a per-gender leaderboard where view time decays with a six-hour half-life."""
    return DecayedTopPages.replay(spark, topics)
