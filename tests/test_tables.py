"""Idempotency and crash recovery tests for tables and the batch jobs that maintain them."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    list_parquet_files,
    make_tombstone,
    sql,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.operators.fates import view_fates
from viewrank.operators.ranking import RANKING_SCHEMA
from viewrank.plans import maintenance
from viewrank.plans.maintenance import (
    ReconciliationError,
    deleted_user_erasure,
    late_ranking_corrections,
    repair_ranking,
    top_pages_backfill,
    view_reconciliation,
    view_validation,
)
from viewrank.plans.maintenance_sql import TOP_PAGES_BACKFILL
from viewrank.plans.rankings import top_pages
from viewrank.plans.rankings_sql import TOP_PAGES
from viewrank.schemas import SchemaMismatchError
from viewrank.sinks.tables import (
    AppendTable,
    MergedTable,
    PartitionedTable,
    SnapshotTable,
)
from viewrank.storage import Folder, materialize, scratch_scope

TODAY = date(2025, 3, 30)
TOMORROW = date(2025, 3, 31)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(Folder(spark, str(tmp_path)), "id bigint")
    for batch_id, value in [(0, 1), (0, 2), (1, 3)]:
        table.append(spark.range(value, value + 1), batch_id)
    assert collect_sorted_rows(table.read()) == [(1,), (3,)] and collect_sorted_rows(
        table.read(before=1)
    ) == [(1,)]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["batch=0", "batch=1"]


def test_snapshot_table_expires_only_its_own_old_snapshots(spark, tmp_path):
    SnapshotTable(Folder(spark, str(tmp_path)), "id bigint").replace(spark.range(1))
    table = SnapshotTable(Folder(spark, str(tmp_path)), "id bigint")
    for value in range(1, 6):
        table.replace(spark.range(value, value + 1))
    assert table.batch_ids() == [0, 3, 4, 5]
    assert collect_sorted_rows(table.read()) == [(5,)] and collect_sorted_rows(
        table.read(before=5)
    ) == [(4,)]


def test_merged_table_reads_only_snapshot_and_subsequent_changes(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").max("value").toDF("key", "value")

    table = MergedTable(
        Folder(spark, str(tmp_path)),
        "key bigint, value bigint",
        ["key"],
        get_max_per_key,
        compact_every=2,
    )
    for batch_id, (key, value) in [
        (0, (1, 5)),
        (1, (2, 1)),
        (2, (1, 3)),
        (2, (1, 9)),
        (3, (2, 7)),
    ]:
        table.apply(spark.sql(f"SELECT {key}L AS key, {value}L AS value"), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 5), (2, 7)]
    assert collect_sorted_rows(
        table.lookup(spark.sql("SELECT 2L AS key"), before=2)
    ) == [(2, 1)]
    input_dirs = {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    }
    assert input_dirs == {"snapshot/batch=2", "changes/batch=3"}


def test_writes_from_many_tasks_avoid_small_files(spark, tmp_path):
    df = spark.range(6_400, numPartitions=64).selectExpr("id", "int(id % 4) AS part")
    PartitionedTable(
        Folder(spark, f"{tmp_path}/replaced"), "id bigint, part int", "part"
    ).replace(df)
    AppendTable(
        Folder(spark, f"{tmp_path}/appended"), "id bigint, part int", "part"
    ).append(df, 0)
    assert (
        len(list_parquet_files(tmp_path / "replaced"))
        == len(list_parquet_files(tmp_path / "appended"))
        == 4
    )


def test_directory_with_unrelated_data_is_not_overwritten(spark, tmp_path):
    df = spark.range(2).selectExpr("id", "0 AS part")
    df.write.parquet(f"{tmp_path}/theirs", partitionBy="part")
    files_before = list_parquet_files(tmp_path)
    with pytest.raises(FileExistsError):
        PartitionedTable(
            Folder(spark, f"{tmp_path}/theirs"), "id bigint, part int", "part"
        ).replace(df)
    assert list_parquet_files(tmp_path) == files_before


def test_upsert_handles_extreme_partition_dates(spark, tmp_path):
    table = PartitionedTable(
        Folder(spark, str(tmp_path)), "version int, day date", "day"
    )
    days_df = spark.sql(
        "SELECT explode(array(DATE '0001-01-02', DATE '1582-10-10', DATE '9999-12-31')) AS day"
    )
    for version in (1, 2):
        table.upsert(days_df.selectExpr(f"{version} AS version", "day"), ["day"])
    assert collect_sorted_rows(table.read(), "version") == [(2,)] * 3


def test_interrupted_update_is_recovered_from_journal(spark, tmp_path, monkeypatch):
    table = PartitionedTable(
        Folder(spark, str(tmp_path)), "id bigint, part int", "part"
    )
    df = spark.range(4).selectExpr("id", "int(id % 2) AS part")
    table.replace(df)

    def delete_partition_and_fail(_df):
        for file in list_parquet_files(tmp_path / "part=0"):
            file.unlink()
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_overwrite", delete_partition_and_fail)
        table.update(
            df.where("part = 0"), lambda existing_df: existing_df.where("id != 0")
        )
    table.recover()
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,), (3,)]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_backfill_overwrites_only_recomputed_partitions(
    spark, topics, awkward_site, tmp_path
):
    top_pages_backfill(spark, awkward_site, str(tmp_path / "tables"))
    topics.add(user_changes=[user("ann", "FEMALE")], pageviews=[view("ann", "/", 1, 0)])
    unchanged_rows = [
        row
        for row in sql(awkward_site, TOP_PAGES_BACKFILL)
        if row["window_start"].date() != TODAY
    ]
    rerun_df = top_pages_backfill(spark, topics.path, str(tmp_path / "tables"))
    assert_same_rows(rerun_df, unchanged_rows + sql(topics.path, TOP_PAGES_BACKFILL))


def test_corrections_produce_final_ranking_and_are_idempotent(
    spark, awkward_site, tmp_path
):
    late_ranking_corrections(spark, awkward_site, str(tmp_path))
    table = PartitionedTable(
        Folder(spark, f"{tmp_path}/published_ranking"),
        f"{RANKING_SCHEMA}, day date",
        "day",
    )
    assert_same_rows(
        table.read().drop("day"),
        sql(awkward_site, f"SELECT * EXCLUDE (window_end) FROM ({TOP_PAGES})"),
    )

    files_before = list_parquet_files(tmp_path)
    assert repair_ranking(table, top_pages(spark, awkward_site)).isEmpty()
    assert list_parquet_files(tmp_path) == files_before


def test_erasure_empties_only_affected_partition_and_is_idempotent(
    spark, topics, tmp_path
):
    output_dir = tmp_path / "tables"
    topics.add(
        user_changes=[
            make_tombstone("gone"),
            make_tombstone("back"),
            user("back", "MALE"),
        ],
        pageviews=[
            view("gone", "/", 1, 0),
            view(None, "/", 1, 0, msg_key="gone"),
            view("back", "/kept", None, 86_400),
        ],
    )
    assert collect_sorted_rows(
        deleted_user_erasure(spark, topics.path, str(output_dir))
    ) == [(TODAY, 2, 0), (TOMORROW, 0, 1)]
    stored_rows = [
        row
        for file in list_parquet_files(output_dir / "view_history")
        for row in pq.read_table(file).to_pylist()
    ]
    assert [row["pageid"] for row in stored_rows] == ["/kept"]

    files_before = list_parquet_files(output_dir)
    assert collect_sorted_rows(
        deleted_user_erasure(spark, topics.path, str(output_dir))
    ) == [(TODAY, 0, 0), (TOMORROW, 0, 1)]
    assert list_parquet_files(output_dir) == files_before


def test_erasure_ingests_all_new_rows_without_restoring_erased_rows(
    spark, topics, tmp_path
):
    def run_erasure():
        return collect_sorted_rows(
            deleted_user_erasure(spark, topics.path, f"{tmp_path}/tables")
        )

    expiring_files = list_parquet_files(
        topics.add(pageviews=[view("ann", "/old", 1, 0)]).folder("pageviews")
    )
    topics.add(
        user_changes=[make_tombstone("gone")], pageviews=[view("gone", "/erased", 1, 1)]
    )
    assert run_erasure() == [(TODAY, 1, 1)]

    for file in expiring_files:
        file.unlink()
    redelivered_view = view("ann", "/new", 1, 2, log_offset=1_000)
    topics.add(user_changes=[user("gone", "MALE")], pageviews=[redelivered_view])
    assert run_erasure() == [(TODAY, 0, 2)]
    topics.add(pageviews=[redelivered_view, view("gone", "/back", 1, 3)])
    run_erasure()
    pages = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tables/view_history"), "pageid"
    )
    assert pages == [("/back",), ("/new",), ("/new",), ("/old",)]


def test_reconciliation_overwrites_audit_table_and_raises_on_count_mismatch(
    spark, topics, tmp_path, monkeypatch
):
    expiring_files = list_parquet_files(
        topics.add(pageviews=[view("ann", "/", 1, 0)]).folder("pageviews")
    )
    topics.add(pageviews=[view(None, "/", 1, 86_400)])
    view_reconciliation(spark, topics.path, f"{tmp_path}/tables")
    for file in expiring_files:
        file.unlink()
    view_reconciliation(spark, topics.path, f"{tmp_path}/tables")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tables/view_fates"), "fate"
    ) == [("invalid",)]

    monkeypatch.setattr(
        maintenance,
        "view_fates",
        lambda views_df, users_df: view_fates(views_df.union(views_df), users_df),
    )
    with pytest.raises(ReconciliationError, match="2 fates for 1 views"):
        view_reconciliation(spark, topics.path)


def test_validation_writes_valid_and_invalid_views_to_separate_tables(
    spark, topics, tmp_path
):
    topics.add(pageviews=[view("", " ", -1, 0, msg_key=None), view(None, None, 1, 0)])
    view_validation(spark, topics.path, f"{tmp_path}/tables")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tables/valid_views"), "viewtime"
    ) == [(-1,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tables/invalid_views"), "verdict"
    ) == [("userid,pageid",)]


def test_validation_raises_on_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"viewtime": ["long"]}), tmp_path / "pageviews.parquet")
    with pytest.raises(
        SchemaMismatchError, match="viewtime is string, not bigint; userid is missing"
    ):
        view_validation(spark, str(tmp_path), str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()
