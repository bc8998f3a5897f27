"""Sums and distinct user counts per group, over the whole input or per hopping window.

The hopping aggregates take *ranged* rows, whose ``views`` and ``viewtime`` count toward every window from
index ``first_window`` to ``last_window``. :func:`with_window_range` converts views to ranged rows. A late
view has a clipped range, and a row from streaming state has a single-window range.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    hll_union_agg,
    inline_outer,
    least,
    lit,
    sequence,
)

from viewrank.functions.sketches import audience_sketch, estimate_merged_audience
from viewrank.functions.times import epoch_micros
from viewrank.functions.windows import RANKING_WINDOWS, Hopping
from viewrank.operators.lookup import lookup_join
from viewrank.operators.samples import Sample
from viewrank.operators.task_sizes import (
    in_bounded_tasks,
    estimate_key_sizes,
    with_salt_columns,
)
from viewrank.storage import materialize

PAGE_KEY = ("gender", "pageid")
MEASURES = ("distinctusers", "views", "viewtime")
RANKING_MEASURES = ("distinctusers", "viewtime")
MAX_BLOCK_WINDOWS = 8


class WindowSlot(NamedTuple):
    """SQL expressions for one of a row's windows: its index, and whether it is marked for that row."""

    number: str
    marked: str


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def group_totals(
    views: DataFrame, by: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate the selected :data:`MEASURES` per group."""
    agg_exprs = {
        "distinctusers": "count(DISTINCT userid)",
        "views": "count(*)",
        "viewtime": "sum(viewtime)",
    }
    return views.groupBy(*by).agg(
        *(F.expr(agg_exprs[name]).alias(name) for name in measures)
    )


def hopping_totals(
    views: DataFrame,
    measures: Sequence[str] = RANKING_MEASURES,
    windows: Hopping = RANKING_WINDOWS,
) -> DataFrame:
    """Aggregate the selected :data:`MEASURES` per ``window_start``, gender and page."""
    return range_totals(with_window_range(views, windows), measures, windows)


def with_window_range(
    views: DataFrame, windows: Hopping = RANKING_WINDOWS
) -> DataFrame:
    """Convert views to ranged rows covering all windows that contain their ``ts``."""
    ts_micros = epoch_micros("ts")
    return views.withColumns(
        {
            "first_window": windows.first_ending_after(ts_micros),
            "last_window": windows.last_starting_by(ts_micros),
            "views": lit(1),
        }
    )


def clip_window_range(
    ranged: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Clip each row's window range to [``first``, ``last``], and drop rows whose range becomes empty."""
    clipped_bounds = {
        "first_window": greatest("first_window", lit(first)),
        "last_window": least("last_window", lit(last)),
    }
    return ranged.withColumns(clipped_bounds).where("first_window <= last_window")


def explode_windows(ranged: DataFrame, windows: Hopping = RANKING_WINDOWS) -> DataFrame:
    """Explode each ranged row into one row per window, adding ``window_start``."""
    exploded = ranged.withColumn(
        "_number", explode(sequence("first_window", "last_window"))
    )
    return exploded.withColumn("window_start", windows.start(col("_number"))).drop(
        "_number"
    )


def range_totals(
    ranged: DataFrame,
    measures: Sequence[str] = RANKING_MEASURES,
    windows: Hopping = RANKING_WINDOWS,
    by: Sequence[str] = PAGE_KEY,
    sample: Sample | None = None,
) -> DataFrame:
    """Aggregate the selected :data:`MEASURES` of ranged rows per ``window_start`` and group; see :func:`hopping_sums`."""
    sum_exprs = {name: name for name in ("viewtime", "views") if name in measures}
    distinct_counts = (
        {"distinctusers": next(iter(sum_exprs))} if "distinctusers" in measures else {}
    )
    totals = hopping_sums(
        ranged, windows, by, lambda _: sum_exprs, distinct_counts, sample=sample
    )
    return totals.select("window_start", *by, *measures)


def approx_range_totals(
    ranged: DataFrame, windows: Hopping, by: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Compute exact view time and approximate distinct users from ranged rows with a ``userid`` or ``audience`` sketch."""
    sketch = (
        hll_union_agg("audience") if "audience" in ranged.columns else audience_sketch()
    )
    per_range = ranged.groupBy("first_window", "last_window", *by).agg(
        sketch.alias("audience"), *sum_columns("viewtime")
    )
    return (
        explode_windows(per_range, windows)
        .groupBy("window_start", *by)
        .agg(
            estimate_merged_audience("audience").alias("distinctusers"),
            *sum_columns("viewtime"),
        )
    )


def hopping_sums(
    ranged: DataFrame,
    windows: Hopping,
    by: Sequence[str],
    build_sum_exprs: Callable[[WindowSlot], Mapping[str, str]],
    distinct_counts: Mapping[str, str],
    marks: DataFrame | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Compute sums and exact distinct user counts per ``window_start`` and group.

    Grouping by ``window(...)`` would shuffle each view once per window that contains it. Instead, adjacent
    windows are grouped into blocks and pivoted into the columns of one row, so a view in six windows is
    shuffled as at most two rows. Both levels, per user and per group, are hash aggregates. Large input is
    first salted and repartitioned into bounded tasks to avoid skew from hot pages or users. Partial results
    for split keys are merged using the same number of tasks. A block's groups end up in few partitions, so a
    downstream ranking prunes most of them before its shuffle.

    :param build_sum_exprs: returns SQL for a row's contribution to each named sum in one of its windows.
        Nulls are ignored, and a window and group with no contributions produces no row.
    :param distinct_counts: maps an output column to a sum; it counts the distinct users contributing to that sum.
    :param marks: rows of ``window_start`` and join keys from ``ranged``; they set ``WindowSlot.marked``.
    :param sample: a sample of ``ranged`` used to size tasks. Without it, large input is computed twice.
    """
    block_size = min(windows.overlap, MAX_BLOCK_WINDOWS)
    # A block is identified by the index of its first window.
    blocks_sql = f"explode(sequence(first_window - pmod(first_window, {block_size}), last_window, {block_size}))"
    df = ranged.withColumn("_block", F.expr(blocks_sql))
    if marks is not None:
        df = _with_window_bitmask(df, marks, windows, block_size)
    group = ["_block", *by]
    partition_cols = ["_block", "_part"]
    member, member_salt = (["userid"], ["_share"]) if distinct_counts else ([], [])
    if sample:
        sample = sample.through(
            lambda sampled: sampled.withColumn("_block", F.expr(blocks_sql))
        )
    stats = estimate_key_sizes(df, group, member, sample)
    if stats.lone_groups:
        partition_cols.append("_task")
    df = in_bounded_tasks(
        with_salt_columns(df, group, member, stats), partition_cols, member_salt, stats
    )

    slot_exprs = [
        build_sum_exprs(
            WindowSlot(f"(_block + {slot})", f"(getbit(_marks, {slot}) = 1)")
        )
        for slot in range(block_size)
    ]
    sum_names = list(slot_exprs[0])
    pivot_exprs = {
        f"{name}_{slot}": f"if(_block + {slot} >= first_window AND _block + {slot} <= last_window, {expr}, NULL)"
        for slot in range(block_size)
        for name, expr in slot_exprs[slot].items()
    }
    agg_exprs = {name: f"sum({expr})" for name, expr in pivot_exprs.items()}
    if stats.divides_members:
        df, agg_exprs = _pre_aggregate(
            df, [*partition_cols, *member_salt, *by, *member, "_source"], agg_exprs
        )
        df = df.repartition(stats.tasks, *partition_cols, *member_salt)
    if distinct_counts:
        df, agg_exprs = _pre_aggregate(
            df, [*partition_cols, *member_salt, *by, *member], agg_exprs
        )
        for name, sum_name in distinct_counts.items():
            agg_exprs |= {
                f"{name}_{slot}": f"count({sum_name}_{slot})"
                for slot in range(block_size)
            }
        if stats.divides_groups:
            df, agg_exprs = _pre_aggregate(
                df, [*partition_cols, *member_salt, *by], agg_exprs
            )
            df = df.repartition(stats.tasks, *partition_cols)

    def build_window_struct(slot: int) -> Column:
        fields = (
            f"{agg_exprs[f'{name}_{slot}']} AS {name}"
            for name in (*sum_names, *distinct_counts)
        )
        return F.expr(f"struct({slot} AS _place, {', '.join(fields)})")

    return (
        df.groupBy(*partition_cols, *by)
        .agg(array(*map(build_window_struct, range(block_size))).alias("_windows"))
        .select("_block", *by, inline_outer("_windows"))
        .where(coalesce(*sum_names).isNotNull())
        .select(
            windows.start(F.expr("_block + _place")).alias("window_start"),
            *by,
            *distinct_counts,
            *sum_names,
        )
    )


def _pre_aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Aggregate by ``keys``, and return the partial results with the SQL expressions that merge them."""
    grouped = df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    return grouped, {name: f"sum({name})" for name in agg_exprs}


def _with_window_bitmask(
    blocks: DataFrame, marks: DataFrame, windows: Hopping, block_size: int
) -> DataFrame:
    """Join a bitmask of marked windows, materialized first so that its actual size determines the join strategy."""
    join_keys = marks.drop("window_start").columns
    bitmasks = (
        marks.withColumn("_number", windows.number())
        .groupBy(F.expr(f"_number - pmod(_number, {block_size}) AS _block"), *join_keys)
        .agg(
            F.expr(f"bit_or(shiftleft(1, int(pmod(_number, {block_size})))) AS _marks")
        )
    )
    return lookup_join(
        blocks, materialize(bitmasks), ["_block", *join_keys], "left"
    ).fillna({"_marks": 0})
