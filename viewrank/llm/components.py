"""Distributed connected components for graphs that may not fit in a single task's memory."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from viewrank.operators.lookup import lookup_join
from viewrank.storage import materialize

LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` with the minimum id in its connected component as ``component_id``.

    Each task contracts a bounded partition of the edges into star graphs rooted at their minimum ids. When a
    document belongs to several stars, their roots are connected and that much smaller graph is solved recursively.
    Edges are range-partitioned by a randomly chosen endpoint, so chains shrink by a constant factor, and then by
    hash, so the edges of a high-degree vertex are spread across many tasks.

    :param edges: a materialized edge list with ``left`` and ``right`` columns.
    """
    num_edges = edges.count()
    num_tasks = math.ceil(num_edges / LINKS_PER_TASK)
    if num_tasks <= 1:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _contract_edges, "doc_id long, component_id long"
            )
        )

    salt = xxhash64("left", "right", lit(num_edges))
    partitioned = edges.repartitionByRange(
        num_tasks, when(salt < 0, col("left")).otherwise(col("right")), salt
    )
    local_components = materialize(
        partitioned.mapInArrow(_contract_edges, "doc_id long, component_id long")
    )
    min_roots = materialize(
        local_components.groupBy("doc_id").agg(F.min("component_id").alias("centre"))
    )
    root_edges = (
        lookup_join(local_components, min_roots, ["doc_id"])
        .where("component_id != centre")
        .drop("doc_id")
    )
    root_components = connected_components(
        materialize(root_edges.distinct().toDF("left", "right"))
    )
    merged = lookup_join(
        min_roots,
        root_components.withColumnRenamed("doc_id", "centre"),
        ["centre"],
        "left",
    )
    return materialize(
        merged.select(
            "doc_id", coalesce("component_id", "centre").alias("component_id")
        )
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vertex ids of an edge list and the minimum id in each vertex's component."""
    ids, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[parents]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.concat_batches(buffered)
        ids, component_ids = local_connected_components(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch({"doc_id": ids, "component_id": component_ids})
