"""Two strategies for emitting each event-time window once, as rows with a window range.

A window closes when the maximum event time is at least ``grace`` past its end. Lateness is based on earlier
deliveries, and a late view still counts in any of its windows that are open. Both strategies produce identical rows.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from viewrank.functions.times import DAY, from_instant, interval, micros, to_instant
from viewrank.functions.windows import Hopping
from viewrank.operators.lateness import first_open_window
from viewrank.operators.samples import Sample
from viewrank.operators.totals import sum_columns, with_window_range, clip_window_range
from viewrank.sinks.tables import TimeClusteredTable
from viewrank.storage import Folder, materialize

# Number of a day's latest views to join first when looking for the maximum event time after enrichment.
LATEST_VIEWS_LIMIT = 100


def aggregate_with_watermark(
    views: DataFrame,
    first_open: int | None,
    windows: Hopping,
    grace: timedelta,
    keys: Sequence[str],
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate windows from ``first_open`` onward using a watermark, with one state row per window and key."""
    if first_open is not None:
        views = views.where(col("ts") >= windows.start(first_open))
    window_index = windows.number(from_instant("window.start"))
    closed_windows = (
        views.withColumn("event_time", to_instant("ts"))
        .withWatermark("event_time", f"{micros(grace)} microseconds")
        .groupBy(windows.grouping("event_time"), *keys)
        .agg(F.count("*").alias("views"), *sum_columns("viewtime"), *extra_aggregates)
        .withColumns({"first_window": window_index, "last_window": window_index})
    )
    return clip_window_range(closed_windows.drop("window"), first=first_open)


class WindowCloseIntent(NamedTuple):
    """A write-ahead log entry that records which windows to close.

    Covers the stored batches in ``[first_batch, end_batch)``; batches from ``next_batch`` onward are still needed
    for open windows. Each step publishes the windows between two consecutive ``bounds``, upper bound exclusive.
    """

    first_batch: int = 0
    end_batch: int = 0
    next_batch: int = 0
    first_step: int = 0
    bounds: Sequence[int | None] = (None,)

    @property
    def first_open(self) -> int | None:
        return self.bounds[-1]

    @property
    def next_step(self) -> int:
        return self.first_step + len(self.bounds) - 1


class OpenWindowBuffer:
    """Buffer the views of open windows in a table partitioned by day and clustered by hour.

    Buffering is decoupled from closing, so a delivery can span any number of batches, in any order, without its
    views becoming late. This lets a job process months of backlog. It is also faster than the state store when
    hours of views are pending, because each view is stored once rather than once per window.

    :param enrich: transformation applied to buffered views when their windows close. May also return a result sample.
    :param enrich_is_join: whether ``enrich`` is a join, and so too expensive to run on a full day for one timestamp.
    """

    def __init__(
        self,
        state: Folder,
        schema: str,
        windows: Hopping,
        grace: timedelta,
        enrich: Callable[[DataFrame], tuple[DataFrame, Sample | None]],
        enrich_is_join: bool = False,
    ) -> None:
        self.table = TimeClusteredTable(state / "held_views", schema)
        self._closings = state / "closings"
        self._published = state / "published_steps"
        self._windows = windows
        self._grace = grace
        self._enrich = enrich
        self._joins = enrich_is_join

    def hold(self, views: DataFrame, batch_id: int) -> None:
        self.table.append(views, batch_id)

    def last_closing(self) -> WindowCloseIntent:
        count = self._closings.count_numbered()
        return (
            WindowCloseIntent(*json.loads(self._closings.read_note(str(count - 1))))
            if count
            else WindowCloseIntent()
        )

    def close(self, step_days: int) -> None:
        """Log an intent to close all windows the watermark has passed. The previous intent must be fully published."""
        prev = self.last_closing()
        end_batch = self.table.next_batch()
        batches = range(prev.next_batch, end_batch)
        first_day = (
            -math.inf
            if prev.first_open is None
            else prev.first_open * self._windows.advance // DAY
        )
        days = sorted(
            day for day in map(int, self.table.partitions()) if day >= first_day
        )

        bounds = [prev.first_open]
        if (
            first_open := self._first_open(
                self.table.read_batches(batches), days, prev.first_open
            )
        ) is not None:
            step_starts = (
                day * DAY // self._windows.advance for day in days[step_days::step_days]
            )
            bounds += [
                *(start for start in step_starts if start < first_open),
                first_open,
            ]
        elif end_batch == prev.end_batch:
            return

        def has_open_windows(batch_id: int) -> bool:
            return not self._in_windows(
                self.table.read_batch(batch_id), bounds[-1], None
            ).isEmpty()

        # The latest view never closes its own windows, so default to the last batch without checking it.
        next_batch = next(filter(has_open_windows, batches[:-1]), batches[-1])
        intent = WindowCloseIntent(
            batches.start, end_batch, next_batch, prev.next_step, bounds
        )
        self._closings.write_note(
            str(self._closings.count_numbered()), json.dumps(intent)
        )

    def unpublished_steps(self) -> range:
        return range(self._published.count_numbered(), self.last_closing().next_step)

    def publish(
        self, step: int, sink: Callable[[DataFrame, int, Sample | None], None]
    ) -> None:
        """Pass the next unpublished step's window-range rows and optional sample to ``sink``, then mark it done."""
        intent = self.last_closing()
        first, end = intent.bounds[step - intent.first_step :][:2]

        def assign_windows(views: DataFrame) -> DataFrame:
            return clip_window_range(
                with_window_range(views, self._windows), first, end - 1
            )

        buffered = self.table.read_batches(range(intent.first_batch, intent.end_batch))
        enriched, sample = self._enrich(
            self._in_windows(buffered, first, end).drop("batch", "day", "minute")
        )
        sink(
            assign_windows(enriched),
            step,
            sample.through(assign_windows) if sample else None,
        )
        (self._published / str(step)).create()

    def _first_open(
        self, views: DataFrame, days: Sequence[int], prev_open: int | None
    ) -> int | None:
        """Return the first window left open by the latest enriched view, or None if no new windows close."""
        if prev_open is not None:
            views = self.table.between(
                views,
                self._windows.end(self._windows.start(prev_open))
                + interval(self._grace),
            )
        for candidates in self._newest_first(views, days):
            enriched, _ = self._enrich(candidates)
            (window_index,) = enriched.agg(
                first_open_window(F.max("ts"), self._grace, self._windows)
            ).first()
            if window_index is not None:
                return window_index
        return None

    def _newest_first(
        self, views: DataFrame, days: Sequence[int]
    ) -> Iterator[DataFrame]:
        """Yield views by day, latest day first. For a join, yield each day's latest views before the full day."""
        for day in reversed(days):
            day_views = views.where(col("day") == day)
            if self._joins:
                latest_views = materialize(
                    day_views.orderBy(desc("ts")).limit(LATEST_VIEWS_LIMIT)
                )
                yield latest_views
                if latest_views.count() < LATEST_VIEWS_LIMIT:
                    continue
            yield day_views

    def _in_windows(
        self, views: DataFrame, first: int | None, end: int | None
    ) -> DataFrame:
        """Filter to the views in windows ``[first, end)``."""
        start_ts = None if first is None else self._windows.start(first)
        end_ts = (
            None if end is None else self._windows.end(self._windows.start(end - 1))
        )
        return self.table.between(views, start_ts, end_ts)
