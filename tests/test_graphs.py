"""Test account grouping and PageRank against sequential reference implementations."""

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_tombstone,
    sql,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.operators.page_rank import page_rank
from viewrank.plans.inputs_sql import INPUT_CTES
from viewrank.plans.journeys import page_flow_rank
from viewrank.plans.journeys_sql import TRANSITION_PROBABILITIES
from viewrank.plans.users import linked_accounts
from viewrank.plans.users_sql import LINKED_ACCOUNTS


def test_linked_accounts_groups_long_chains_cycles_and_paths_into_cycles(spark, topics):
    edges = {f"chain{n}": f"chain{n + 1}" for n in range(40)}
    for size in (2, 3, 4, 6, 7, 16):
        edges |= {
            f"ring{size}-{n}": f"ring{size}-{(n + 1) % size}" for n in range(size)
        }
        edges |= {f"a-tail{size}-{n}": f"a-tail{size}-{n + 1}" for n in range(5)} | {
            f"a-tail{size}-5": f"ring{size}-1"
        }
    topics.add(
        user_changes=[
            *(user(src, "OTHER", names=dst) for src, dst in edges.items()),
            make_tombstone("chain35"),
        ]
    )
    assert_same_rows(
        linked_accounts(spark, topics.path), sql(topics.path, LINKED_ACCOUNTS)
    )


def test_page_rank_converges_to_stationary_distribution(spark, topics, small_site):
    cycle_views = [view("pacer", f"/trap/{step % 2}", 1, step) for step in range(6)]
    topics.add_stored(small_site).add(
        pageviews=[*cycle_views, view("loner", "/island", 1, 0)]
    )

    pages = [
        row["pageid"]
        for row in sql(topics.path, f"{INPUT_CTES} SELECT DISTINCT pageid FROM valid")
    ]
    page_index = {page: n for n, page in enumerate(pages)}
    link_matrix = np.zeros((len(pages), len(pages)))
    for edge in sql(topics.path, TRANSITION_PROBABILITIES):
        link_matrix[page_index[edge["pageid"]], page_index[edge["next_pageid"]]] = (
            0.85 * edge["share"]
        )
    transition_matrix = link_matrix + (
        1 - link_matrix.sum(axis=1, keepdims=True)
    ) / len(pages)
    stationary_probs = np.linalg.matrix_power(transition_matrix, 256)[0]

    assert dict(
        collect_sorted_rows(page_flow_rank(spark, topics.path))
    ) == pytest.approx(dict(zip(pages, stationary_probs)), rel=1e-8)


def test_page_rank_rejects_nan_transition_probabilities(spark):
    transitions_df = spark.sql(
        "SELECT '/' AS pageid, '/' AS next_pageid, double('NaN') AS share"
    )
    with pytest.raises(ValueError, match="cannot settle"):
        page_rank(transitions_df.select("pageid"), transitions_df)
