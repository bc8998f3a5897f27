"""A large batch of views is not materialized before the user join."""

import pyarrow.parquet as pq
import pytest

from tests.support import make_tombstone, collect_sorted_rows, user, view
from viewrank.storage import materialize
from viewrank.streaming import views
from viewrank.streaming.rankings import top_pages_across_restarts
from viewrank.streaming.users import user_table_join_stream


@pytest.fixture
def copies(monkeypatch) -> dict[str, int]:
    """Count the view and user rows that the user join materializes to scratch storage."""
    row_counts = {"views": 0, "users": 0}

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts[
            "views" if "pageid" in df.columns else "users"
        ] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(views, "materialize", materialize_spy)
    return row_counts


@pytest.fixture
def busy_site(topics) -> str:
    pageviews = [
        view(key, f"/{n}", n, 0)
        for n in range(500)
        for key in ("ann", "bob", "unknown")
    ]
    user_changes = [user("ann", "A", 0), user("bob", "B", 0), make_tombstone("bob", 0)]
    return topics.add(
        user_changes=user_changes, pageviews=[*pageviews, view("ann", "/", 1, 500)]
    ).path


def test_batch_larger_than_user_table_is_joined_without_materializing(
    spark, busy_site, as_if_huge, copies
):
    ranking_df = top_pages_across_restarts(spark, busy_site)
    assert collect_sorted_rows(ranking_df, "gender", "rank", "pageid") == sorted(
        [("A", n, f"/{500 - n}") for n in range(1, 11)] * 6
    )
    assert copies == {"views": 0, "users": 2}


def test_small_batch_merges_only_referenced_users(spark, topics, as_if_huge, copies):
    pageviews = [view("u1", "/", 1, 0), view("u2", "/", 1, 500)]
    topics.add(
        user_changes=[user(f"u{n}", "A") for n in range(2_000)], pageviews=pageviews
    )
    assert (
        collect_sorted_rows(
            top_pages_across_restarts(spark, topics.path), "gender", "pageid"
        )
        == [("A", "/")] * 6
    )
    assert copies == {"views": 2, "users": 2}


def test_user_activity_skips_caching_and_prunes_view_message_keys(
    spark, busy_site, as_if_huge, copies, monkeypatch, tmp_path
):
    cached_columns = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "persist",
        lambda df, *_: cached_columns.append(df.columns) or df,
    )
    report_df = user_table_join_stream(spark, busy_site, f"{tmp_path}/tables")
    assert collect_sorted_rows(report_df.drop("day")) == [
        ("A", 1, 1, 0, 501, sum(range(500)) + 1, 1)
    ]
    assert cached_columns == [] and copies["views"] == 0
    delivered_files = tmp_path.glob("tables/inbox/delivery-*/pageviews/*.parquet")
    assert {"msg_key" in pq.read_schema(file).names for file in delivered_files} == {
        False
    }
