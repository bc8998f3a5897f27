"""PageRank over the graph of page-to-page transitions.

Up to a constant factor, the scores solve ``x = 1 + damping * inflow(x)``; in this form dangling nodes need
no special handling. Plain power iteration takes well over a hundred shuffles to converge to ten digits, so
iterations run in short cycles of one Spark job each. Every cycle restarts from the linear combination of the
previous cycle's iterates that minimizes the residual (reduced rank extrapolation), saving about 75% of iterations.
"""

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from viewrank.operators.hot_keys import HotKeys
from viewrank.operators.lookup import lookup_join
from viewrank.session import shuffle_partitions
from viewrank.storage import materialize

DAMPING = 0.85
# Convergence threshold on the largest relative change that another iteration would make to any score.
TOLERANCE = 1e-10
CYCLE_STEPS = 8
# Extrapolation can stall, so fall back to plain power iteration after this many cycles.
EXTRAPOLATED_CYCLES = 12
# A hash join cannot spill, so it is used only for up to this many nodes per task.
MAX_HASH_JOIN_NODES = 1_000_000

_RELATIVE_DELTAS = [
    f"((x{step + 1} - x{step}) / x{CYCLE_STEPS})" for step in range(CYCLE_STEPS)
]


def page_rank(
    pages: DataFrame, transitions: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Compute each page's ``score``: its stationary probability in a random walk with uniform teleportation.

    :param pages: one row per ``pageid``.
    :param transitions: the transition probability, ``share``, from each ``pageid`` to ``next_pageid``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, not {damping}")
    # Integer IDs are much cheaper to shuffle and hash than paths. Materialize them so they are stable across retries.
    nodes = materialize(pages.withColumn("node", monotonically_increasing_id()))
    edges = materialize(_build_indexed_edges(nodes, transitions, damping))
    if not edges.where(~col("weight").between(0, 1)).isEmpty():
        raise ValueError(
            "the walk cannot settle unless every share is a number from 0 to 1"
        )
    hot_keys = HotKeys(edges, ["node"])
    join_hint = (
        "shuffle_hash"
        if nodes.count() <= MAX_HASH_JOIN_NODES * shuffle_partitions(pages.sparkSession)
        else "merge"
    )

    scores = nodes.selectExpr("node", "1D AS x0")
    for cycle in count():
        iterates = materialize(
            _run_power_iterations(edges, hot_keys, scores, join_hint)
        )
        weights = (
            _solve_extrapolation_weights(iterates)
            if cycle < EXTRAPOLATED_CYCLES
            else np.eye(CYCLE_STEPS)[-1]
        )
        score_sql = " + ".join(
            f"{weight:.17e} * x{step + 1}" for step, weight in enumerate(weights)
        )
        residual_sql = " + ".join(
            f"{weight:.17e} * {delta}"
            for weight, delta in zip(weights, _RELATIVE_DELTAS)
        )
        scores = iterates.selectExpr("node", f"greatest({score_sql}, 1) AS x0")
        max_residual, total = iterates.selectExpr(
            f"max(abs({residual_sql}))", f"sum(greatest({score_sql}, 1))"
        ).first()
        if max_residual is None or max_residual < TOLERANCE:
            return scores.join(nodes, "node").select(
                "pageid", (col("x0") / total).alias("score")
            )


def _build_indexed_edges(
    nodes: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Build weighted edges between node IDs, plus zero-weight self-loops that carry earlier iterates forward."""
    targets = nodes.selectExpr("pageid AS next_pageid", "node AS next_node")
    edges = lookup_join(
        lookup_join(transitions, nodes, ["pageid"]), targets, ["next_pageid"]
    )
    weighted_edges = edges.select(
        "node", "next_node", (col("share") * damping).alias("weight")
    )
    return weighted_edges.union(
        nodes.selectExpr("node", "node AS next_node", "0D AS weight")
    )


def _run_power_iterations(
    edges: DataFrame, hot_keys: HotKeys, scores: DataFrame, join_hint: str
) -> DataFrame:
    """Run one cycle of power iteration from ``x0``, adding the iterates as columns ``x1``, ``x2`` and so on."""
    for step in range(CYCLE_STEPS):
        previous_iterates = (
            expr(f"sum(if(weight = 0, x{i}, 0)) AS x{i}") for i in range(step + 1)
        )
        scores = (
            hot_keys.join(edges, scores.hint(join_hint))
            .groupBy(col("next_node").alias("node"))
            .agg(*previous_iterates, expr(f"1 + sum(weight * x{step}) AS x{step + 1}"))
        )
    return scores


def _solve_extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for the weights that sum to 1 and minimize the least-squares residual of the combined iterates."""
    pairs = list(combinations_with_replacement(range(CYCLE_STEPS), 2))
    sums = iterates.selectExpr(
        *(
            f"coalesce(sum({_RELATIVE_DELTAS[i]} * {_RELATIVE_DELTAS[j]}), 0)"
            for i, j in pairs
        )
    ).first()
    gram_matrix = np.zeros((CYCLE_STEPS, CYCLE_STEPS))
    for (i, j), value in zip(pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = value
    # The deltas are nearly collinear; a small ridge term keeps the matrix nonsingular.
    regularized = gram_matrix / (gram_matrix.max() or 1) + 1e-14 * np.eye(CYCLE_STEPS)
    weights = np.linalg.solve(regularized, np.ones(CYCLE_STEPS))
    return weights / weights.sum()
