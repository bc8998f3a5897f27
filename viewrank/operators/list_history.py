"""Version history of an all-time top-k list.

Each version depends on all earlier updates, which suggests one sequential pass per gender. But the top k
of two periods combined is the top k of their two lists, which allows a parallel prefix scan. Adjacent
windows are grouped into a period, adjacent periods into a longer one, and so on. The up-sweep reduces
each period to its local top k, and the down-sweep gives it the top k of everything before it. No row
ever holds more than the chunks of one period.

A list is an array of *entries*: structs of ``shortfall`` (inverted view time) and ``item`` that sort from
best to worst.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    bitwise_not,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    flatten,
    inline,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from viewrank.functions.windows import RANKING_WINDOWS, Hopping
from viewrank.operators.lookup import lookup_join
from viewrank.operators.ordered import as_of_join
from viewrank.operators.ranking import LIST_LENGTH, rank_windows
from viewrank.storage import materialize

CHUNKS_PER_PERIOD = 40


def build_top_k_history(
    updates: DataFrame,
    step: Sequence[str],
    item: Sequence[str],
    k: int = LIST_LENGTH,
    windows: Hopping = RANKING_WINDOWS,
) -> DataFrame:
    """Return each gender's top-k list, as the array ``pages``, after every step that changes it.

    :param updates: at most one row per ``window_start``, ``gender`` and ``pageid``, with a ``viewtime``.
    :param step: the columns that order the updates in time, starting with ``window_start``. Any further
        columns must sort a window's higher-ranked updates first.
    :param item: the columns that identify a ranked item. Each item keeps its maximum view time, and
        ties are broken by item in ascending order.
    """

    def to_page_struct(entry: Column) -> Column:
        fields = [entry["item"][name].alias(name) for name in item]
        return struct(*fields, bitwise_not(entry.shortfall).alias("viewtime"))

    # The bitwise complement reverses the sort order of any long.
    entry = struct(
        bitwise_not("viewtime").alias("shortfall"), struct(*item).alias("item")
    )
    update = struct(struct(*step).alias("step"), entry.alias("entry"))
    # An update outside its own window's top k can never enter the all-time top k.
    by_window = (
        rank_windows(updates, k)
        .groupBy("gender", "window_start")
        .agg(collect_list(update).alias("offers"))
    )
    by_window = materialize(
        by_window.select("gender", windows.number().alias("number"), "offers")
    )
    first, last = by_window.agg(
        zeroifnull(F.min("number")), zeroifnull(F.max("number"))
    ).first()
    by_window = by_window.withColumn("number", col("number") - first)

    local_top_k = by_window.select(
        "gender", "number", col("offers.entry").alias("entries")
    )
    with_prefix = by_window.join(
        _build_prefix_top_k(local_top_k, last - first, k), ["gender", "number"]
    )
    merged = with_prefix.withColumn(
        "closing", _top_k_distinct(concat("opening", "offers.entry"), k)
    )
    # Higher-ranked updates come first, so an update that enters the list is still in it at the end of its window.
    changes = merged.withColumn("new", array_except("closing", "opening"))
    changes = changes.withColumn(
        "offers", F.filter("offers", lambda x: array_contains("new", x.entry))
    )
    steps = changes.withColumn("step", explode(array_distinct("offers.step")))
    applied = F.filter("offers", lambda x: x.step <= col("step"))["entry"]
    return steps.select(
        "gender",
        "step.*",
        transform(_top_k_distinct(concat("opening", applied), k), to_page_struct).alias(
            "pages"
        ),
    )


def build_top_k_per_update(
    updates: DataFrame, step: Sequence[str], item: Sequence[str]
) -> DataFrame:
    """Like :func:`build_top_k_history`, but return a row for every update, whether or not it changes the list."""
    versions = materialize(build_top_k_history(updates, step, item)).withColumn(
        "version", struct(*step)
    )
    # Carry only the compact version key through the as-of join; the full list is joined in afterwards.
    versioned_updates = materialize(
        as_of_join(
            updates.select("gender", *step), versions, ["gender"], step, "version"
        )
    )
    return lookup_join(
        versioned_updates, versions.drop(*step), ["gender", "version"]
    ).drop("version")


def _build_prefix_top_k(local_top_k: DataFrame, last_number: int, k: int) -> DataFrame:
    """For each ``number`` from 0 to ``last_number`` that has ``entries``, return the top k of all earlier entries."""
    chunk = struct("number", "entries")
    period = expr(f"number DIV {CHUNKS_PER_PERIOD}").alias("period")
    periods = local_top_k.groupBy("gender", period).agg(
        sort_array(collect_list(chunk)).alias("parts")
    )
    periods = periods.withColumnRenamed("period", "number")
    if last_number < CHUNKS_PER_PERIOD:
        with_prefix = periods.withColumn(
            "opening", array().cast(dict(local_top_k.dtypes)["entries"])
        )
    else:
        periods = materialize(
            periods.withColumn("entries", _top_k_distinct(flatten("parts.entries"), k))
        )
        period_prefixes = _build_prefix_top_k(
            periods.drop("parts"), last_number // CHUNKS_PER_PERIOD, k
        )
        with_prefix = periods.join(period_prefixes, ["gender", "number"])

    def append_prefix(acc: Column, entries: Column) -> Column:
        return array_append(
            acc, _top_k_distinct(concat(element_at(acc, -1), entries), k)
        )

    chunk_prefixes = aggregate("parts.entries", array("opening"), append_prefix).alias(
        "opening"
    )
    prefix_arrays = with_prefix.select(
        "gender", col("parts.number").alias("number"), chunk_prefixes
    )
    return prefix_arrays.select("gender", inline(arrays_zip("number", "opening")))


def _top_k_distinct(entries: Column, k: int) -> Column:
    """Sort ``entries``, deduplicate them by item and return the first ``k``."""

    def deduplicate(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, index: array_position(ordered["item"], entry["item"]) > index,
        )

    # Bind the sorted array to a lambda argument so it is sorted once rather than once per entry.
    return F.slice(transform(array(sort_array(entries)), deduplicate)[0], 1, k)
