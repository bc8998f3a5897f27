"""Test that a task retried after executor loss sends every row to the same shuffle partition."""

import pytest

from tests.support import assert_stable_under_shuffle_retry
from viewrank.operators.journeys import to_partial_sessions, merge_partial_sessions
from viewrank.plans.audits import window_totals_with_grace
from viewrank.plans.inputs import read_enriched_views
from viewrank.plans.users import enriched_views, enriched_views_as_of


def visit_parts(spark, topics):
    return merge_partial_sessions(
        to_partial_sessions(read_enriched_views(spark, topics))
    )


@pytest.mark.parametrize(
    "query",
    [enriched_views, enriched_views_as_of, window_totals_with_grace, visit_parts],
)
def test_salted_results_are_stable_under_partial_shuffle_loss(
    spark, awkward_site, as_if_huge, query
):
    assert_stable_under_shuffle_retry(query(spark, awkward_site))
