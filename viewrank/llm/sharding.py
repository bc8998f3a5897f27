"""Assign documents to shards that are balanced by bytes, tokens and rows simultaneously.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for vector bin packing",
2011): each group goes to the shard whose residual capacity has the highest dot product with its load. For
parallelism, groups are hashed into bounded-size partitions (*lanes*), each with a share of every shard's capacity.
Groups too heavy to balance within a lane are assigned first in the same way, and the lanes split the remaining
capacity.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_count,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from viewrank.llm.documents import deduplicate_by_id
from viewrank.llm.jobs import materialize_result, with_exclusive_prefix_sum
from viewrank.operators.lookup import lookup_join
from viewrank.storage import materialize

LOAD_COLUMNS = ["size", "tokens", "rows"]
LANE_GROUPS = 4096
# A group is heavy if this many groups with its load would exceed a lane's share of a shard.
HEAVY_GROUPS_PER_SHARD = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column | str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a ``slot`` within it, consecutive from 0 in ``doc_id`` order.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``tokens``, ``shard`` and ``slot``. A null or empty text
    has size 1 and no tokens; see :mod:`viewrank.llm` for other edge cases.

    :param group: the grouping key. Documents with the same key, including null, share a shard. A group's documents
        are assigned individually only if it has more bytes than a whole shard.
    :param tokens: a document's token count, by default its word count. Null and negative values count as 0.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    tokens = regexp_count("text", lit(r"\S+")) if tokens is None else tokens
    loads_df = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"),
        coalesce(unhex(md5(concat(group).cast("string"))), lit(b"")).alias("group"),
        (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
        greatest(tokens.cast("long"), lit(0)).alias("tokens"),
        lit(1).alias("rows"),
    )

    def build_assignments() -> DataFrame:
        members_df = _split_oversized_groups(materialize(loads_df), num_shards)
        groups_df = materialize(members_df.groupBy("group").agg(*_load_aggregations()))
        joined_df = lookup_join(
            members_df,
            _place(groups_df, num_shards).select("group", "shard"),
            ["group"],
        )
        assignments_df = materialize(
            joined_df.select("doc_id", "size", "tokens", "shard")
        )
        return with_exclusive_prefix_sum(
            assignments_df, "slot", lit(1), "doc_id", ["shard"]
        )

    return materialize_result(docs.sparkSession, build_assignments)


def place_by_dot_product(
    loads: np.ndarray, capacity: np.ndarray, tie_break_order: np.ndarray
) -> np.ndarray:
    """Return the shard for each group. Bytes, the first dimension, are a hard limit while any shard fits the group.

    :param loads: one load vector per group.
    :param capacity: one capacity vector per shard. Each dimension's load is distributed in proportion to it.
    :param tie_break_order: shard indices in priority order for breaking ties.
    """
    demands = loads / np.maximum(loads.sum(axis=0), 1)
    residual_capacity = (capacity / capacity.sum(axis=0))[tie_break_order]
    assignments = np.empty(len(loads), np.int32)
    for group_index in _placement_order(demands.sum(axis=1), len(residual_capacity)):
        demand = demands[group_index]
        fits = residual_capacity[:, 0] >= demand[0]
        best_index = (
            np.where(fits, residual_capacity @ demand, -np.inf).argmax()
            if fits.any()
            else residual_capacity[:, 0].argmax()
        )
        residual_capacity[best_index] -= demand
        assignments[group_index] = tie_break_order[best_index]
    return assignments


def _placement_order(weights: np.ndarray, num_shards: int) -> np.ndarray:
    """Order groups for placement: the heaviest first, then most others in input order, then a reserved sample.

    The sample spans the weight range in descending order. A full sort would cluster groups with similar load
    vectors, leaving no way to rebalance a shard that is overloaded in one dimension and underloaded in another.
    """
    heaviest, remaining = np.split(
        np.argsort(-weights, kind="stable"), [4 * num_shards]
    )
    is_reserved = (
        np.arange(len(remaining)) % max(1, len(remaining) // (16 * num_shards)) == 0
    )
    return np.concatenate(
        [heaviest, np.sort(remaining[~is_reserved]), remaining[is_reserved]]
    )


def _load_aggregations() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in LOAD_COLUMNS]


def _split_oversized_groups(members_df: DataFrame, num_shards: int) -> DataFrame:
    """Split groups larger than a shard into single-document groups. Fewer than ``num_shards`` can be that large."""
    total_bytes = members_df.agg(F.sum("size")).first()[0] or 0
    group_sizes_df = members_df.groupBy("group").agg(F.sum("size").alias("size"))
    oversized_keys = [
        row.group
        for row in group_sizes_df.where(
            col("size") > total_bytes / num_shards
        ).collect()
    ]
    per_doc_key = concat("group", col("doc_id").cast("string").cast("binary"))
    return members_df.withColumn(
        "group",
        when(col("group").isin(oversized_keys), per_doc_key).otherwise(col("group")),
    )


def _place(groups_df: DataFrame, num_shards: int) -> DataFrame:
    """Assign a ``shard`` to each group in ``groups_df``, which should already be materialized."""
    num_groups, *totals = groups_df.agg(count("*"), *_load_aggregations()).first()
    max_heavy_per_lane = len(LOAD_COLUMNS) * HEAVY_GROUPS_PER_SHARD * num_shards
    num_lanes = max(1, math.ceil(num_groups / max(LANE_GROUPS, 4 * max_heavy_per_lane)))
    capacity = np.tile(np.array(totals) / num_shards, (num_shards, 1))
    if num_lanes == 1:
        return _place_in_lanes(groups_df, capacity, num_lanes)

    dominant_share = greatest(
        *(col(name) / max(total, 1) for name, total in zip(LOAD_COLUMNS, totals))
    )
    is_heavy = dominant_share > 1 / (num_lanes * num_shards * HEAVY_GROUPS_PER_SHARD)
    heavy_df = _place(groups_df.where(is_heavy), num_shards)
    for shard, *used_capacity in (
        heavy_df.groupBy("shard").agg(*_load_aggregations()).collect()
    ):
        capacity[shard] -= used_capacity
    return heavy_df.union(
        _place_in_lanes(groups_df.where(~is_heavy), capacity, num_lanes)
    )


def _place_in_lanes(
    groups_df: DataFrame, capacity: np.ndarray, num_lanes: int
) -> DataFrame:
    capacity = np.maximum(capacity, np.finfo(float).eps)

    def assign_shards_in_lane(
        lane_key: tuple[pa.Scalar, ...], table: pa.Table
    ) -> pa.Table:
        table = table.drop_columns("lane").sort_by("group")
        loads = np.column_stack([table[name].to_numpy() for name in LOAD_COLUMNS])
        tie_break_order = np.roll(np.arange(len(capacity)), lane_key[0].as_py())
        return table.append_column(
            "shard", pa.array(place_by_dot_product(loads, capacity, tie_break_order))
        )

    bucketed_df = groups_df.withColumn(
        "lane", pmod(xxhash64("group"), lit(num_lanes)).cast("int")
    )
    schema = "group binary, size long, tokens long, rows long, shard int"
    return materialize(
        bucketed_df.repartitionById(num_lanes, "lane")
        .groupBy("lane")
        .applyInArrow(assign_shards_in_lane, schema)
    )
