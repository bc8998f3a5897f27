"""Parquet tables with idempotent writes, safe to retry after a failure without losing or duplicating rows.

Each table assumes a single writer and, like streaming checkpoints, a file system with atomic renames.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from viewrank.functions.times import DAY, HOUR, MINUTE, period_index
from viewrank.operators.lookup import fits_broadcast
from viewrank.sources.topics import stream_topic
from viewrank.storage import Folder, TempFolder, materialize


class _Table:
    def __init__(
        self, folder: Folder, schema: str, partition: str | None = None
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition = partition
        self.columns = StructType.fromDDL(schema).names

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values (days or hours) in ``df``, formatted as in directory names."""
        return [
            row[0]
            for row in df.select(self.partition)
            .distinct()
            .select(self._spelling())
            .collect()
        ]

    def in_partitions(self, partitions: Sequence[str]) -> Column:
        """Build a predicate on literal partition values to enable partition pruning."""
        return self._spelling().isin(list(partitions))

    def _load(self, folder: Folder) -> DataFrame:
        return folder.spark.read.schema(self.schema).parquet(folder.path)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance by partition to avoid writing one file per task per partition."""
        df = df.select(self.columns)
        return df.hint("rebalance", self.partition) if self.partition else df

    def _empty(self) -> DataFrame:
        return self.folder.spark.createDataFrame([], self.schema).limit(0)

    def _spelling(self) -> Column:
        return col(self.partition).cast("string")


class _BatchTable(_Table):
    """A table with one immutable ``batch=N`` directory per write."""

    def batch_ids(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch=")) for name in self.folder.names("batch=")
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._load(self.folder / f"batch={batch_id}").select(self.columns)

    def _write_once(self, df: DataFrame, batch_id: int) -> TempFolder | None:
        """Stage ``df`` and commit it with an atomic rename, unless the batch already exists.

        A replayed batch is still computed so that its streaming query commits its state.
        """
        staging = TempFolder(self.folder, "_draft")
        target = self.folder / f"batch={batch_id}"
        self._arranged(df).write.parquet(staging.path, partitionBy=self.partition)
        if target.exists():
            staging.discard()
            return None
        if self.partition:
            # Index batches by partition so that reading a few partitions doesn't require listing every batch.
            for name in staging.names(f"{self.partition}="):
                (self.folder / f"_batches/{name}/{batch_id}").create()
        staging.move_to(target)
        return staging


class AppendTable(_BatchTable):
    """An append-only table that commits each micro-batch exactly once."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._write_once(df, batch_id)

    def append_unseen(self, df: DataFrame, key: Sequence[str], batch_id: int) -> None:
        """Append rows whose key is not in any earlier batch. ``df`` must already be deduplicated."""
        if batch_id > 0:
            df = materialize(df)
            df = df.join(
                self.matching(df, key, before=batch_id), list(key), "left_anti"
            )
        self.append(df, batch_id)

    def matching(self, df: DataFrame, key: Sequence[str], before: int) -> DataFrame:
        """Return rows from earlier batches whose key appears in ``df``.

        Only the partitions present in ``df`` are scanned, so rows with the same key must be in the same partition.
        """
        if before == 0:
            return self._empty()
        return filter_by_keys(
            self.read_partitions(self.partitions_of(df), before), df, key
        )

    def partitions(self) -> list[str]:
        """List the partition values across all batches."""
        return [
            name.partition("=")[2]
            for name in (self.folder / "_batches").names(f"{self.partition}=")
        ]

    def read_partitions(self, partitions: Iterable[str], before: int) -> DataFrame:
        """Read the given partitions from batches with an ID less than ``before``."""
        names = [f"{self.partition}={value}" for value in partitions]
        index_entries = (
            (name, int(batch))
            for name in names
            for batch in (self.folder / f"_batches/{name}").names("")
        )
        return self._read_folders(
            f"batch={batch}/{name}" for name, batch in index_entries if batch < before
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` column, without listing other directories."""
        return self._read_folders(
            (f"batch={batch_id}" for batch_id in batch_ids), "batch"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        return (
            self._read_folders([""])
            if before is None
            else self.read_batches(range(before)).drop("batch")
        )

    def next_batch(self) -> int:
        """Return the next batch ID, assuming the table's batch IDs have no gaps."""
        return self.folder.count_numbered("batch=")

    def stream(self) -> DataFrame:
        """Read the table as a streaming source, dropping the partition column."""
        df = stream_topic(self.folder.spark, self.folder.create().path, self.schema)
        return df.drop(self.partition) if self.partition else df

    def _read_folders(self, names: Iterable[str], *extra_columns: str) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self.schema}, batch bigint").option(
            "basePath", self.folder.path
        )
        paths = [
            folder.path for name in names if (folder := self.folder / name).exists()
        ]
        df = (
            reader.parquet(*paths)
            if paths
            else self._empty().withColumn("batch", lit(None).cast("long"))
        )
        return df.select(*self.columns, *extra_columns)


class TimeClusteredTable(AppendTable):
    """An append-only table partitioned by ``day`` and clustered by hour of ``ts``, so short ranges span few files.

    Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so a ``minute`` index is stored for pushdown.
    """

    def __init__(self, folder: Folder, schema: str) -> None:
        super().__init__(folder, f"{schema}, minute bigint, day bigint", "day")

    @staticmethod
    def between(
        df: DataFrame, since: Column | None = None, until: Column | None = None
    ) -> DataFrame:
        """Filter stored rows to ``[since, until)``, pruning partitions by ``day`` and skipping files by ``minute``.

        Files written without the ``minute`` column are scanned in full.
        """
        ts = col("ts")
        day = col("day")
        minute = col("minute")
        if since is not None:
            df = df.where((ts >= since) & (day >= period_index(since, DAY)))
            df = df.where(minute.isNull() | (minute >= period_index(since, MINUTE)))
        if until is not None:
            df = df.where((ts < until) & (day <= period_index(until, DAY)))
            df = df.where(minute.isNull() | (minute <= period_index(until, MINUTE)))
        return df

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by hour and sort by day for writing. Add ``minute`` last to keep it out of the shuffle and sort."""
        by_hour = df.withColumn("hour", period_index("ts", HOUR)).hint(
            "rebalance", "hour"
        )
        by_day = by_hour.withColumn(
            "day", period_index("ts", DAY)
        ).sortWithinPartitions("day")
        return by_day.withColumn("minute", period_index("ts", MINUTE)).select(
            self.columns
        )


class SnapshotTable(_BatchTable):
    """A table stored as full snapshots. The snapshot with the highest batch ID is current."""

    KEPT_SNAPSHOTS = 3

    def __init__(self, folder: Folder, schema: str) -> None:
        super().__init__(folder, schema)
        self._own_snapshots: list[TempFolder] = []

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a new snapshot and expire the oldest one written by this instance if over the retention limit."""
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=-1) + 1
        if snapshot := self._write_once(df, batch_id):
            self._own_snapshots.append(snapshot)
        if len(self._own_snapshots) > self.KEPT_SNAPSHOTS:
            self._own_snapshots.pop(0).discard()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest with a batch ID less than ``before``."""
        ids = [
            batch_id
            for batch_id in self.batch_ids()
            if before is None or batch_id < before
        ]
        return self.read_batch(ids[-1]) if ids else self._empty()


class MergedTable:
    """A merge-on-read table stored as a ``snapshot`` plus later ``changes``, so a batch writes only its own keys.

    :param merge: reduces the rows for each key. Must be idempotent: re-merging any input rows into its result
        leaves that result unchanged.
    :param compact_every: the number of batches after which the changes are compacted into a new snapshot.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int,
    ) -> None:
        self.changes = AppendTable(folder / "changes", schema)
        self._snapshot = SnapshotTable(folder / "snapshot", schema)
        self._key = key
        self._merge = merge
        self._compact_every = compact_every

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table idempotently, compacting when due."""
        self.changes.append(self._merge(df.select(self.changes.columns)), batch_id)
        if batch_id - max(self._snapshot.batch_ids(), default=0) >= self._compact_every:
            self._snapshot.replace(self.read(before=batch_id + 1), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch ``before``."""
        return self._merge(self._unmerged(before))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but only for the keys in ``keys_df``. Other keys are filtered out during the scan."""
        return self._merge(filter_by_keys(self._unmerged(before), keys_df, self._key))

    def _unmerged(self, before: int | None) -> DataFrame:
        snapshot_ids = [
            batch_id
            for batch_id in self._snapshot.batch_ids()
            if before is None or batch_id < before
        ]
        start = snapshot_ids[-1] + 1 if snapshot_ids else 0
        end = (
            max(self.changes.batch_ids(), default=-1) + 1 if before is None else before
        )
        return self._snapshot.read(before=start).union(
            self.changes.read_batches(range(start, end)).drop("batch")
        )


class PartitionedTable(_Table):
    """A partitioned table updated through dynamic partition overwrite."""

    def __init__(self, folder: Folder, schema: str, partition: str) -> None:
        super().__init__(folder, schema, partition)

    def read(self) -> DataFrame:
        return (
            self._empty()
            if self.is_empty()
            else self._load(self.folder).select(self.columns)
        )

    def is_empty(self) -> bool:
        """Return True if no partition has ever been written."""
        return not self.folder.names(f"{self.partition}=")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        :raises FileExistsError: if the directory contains partitions that do not belong to this table.
        """
        if self.folder.read_note("_schema") is None and self.is_empty():
            self.folder.write_note("_schema", self.schema)
        if self.folder.read_note("_schema") != self.schema:
            raise FileExistsError(f"{self.folder.path} holds another table")
        self.recover()
        self._overwrite(df)

    def update(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in ``affected_df`` by applying ``transform`` to their existing rows.

        A crash during the partition swap would cause permanent data loss, so the new rows are first saved
        to a write-ahead journal that :meth:`recover` can replay. ``transform`` must be idempotent because
        it is reapplied after a failure.
        """
        self.recover()
        if partitions := self.partitions_of(affected_df):
            journal = TempFolder(self.folder, "_journal")
            updated_df = transform(self.read().where(self.in_partitions(partitions)))
            self._arranged(updated_df).write.parquet(
                (journal / "rows").path, partitionBy=self.partition
            )
            journal.write_note(
                "ready", "\n".join(f"{self.partition}={value}" for value in partitions)
            )
            self._apply(journal)
            journal.discard()

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``combine(existing, df)``."""
        self.recover()
        if self.is_empty():
            self.replace(df)
        else:
            materialized_df = materialize(df)
            self.update(
                materialized_df, lambda existing: combine(existing, materialized_df)
            )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` by ``key``. Rows with the same key must be in the same partition."""
        self.merge(
            df,
            lambda existing, updates: existing.join(
                updates, list(key), "left_anti"
            ).unionByName(updates),
        )

    def recover(self) -> None:
        """Replay the journal of any interrupted update. Call this before deriving rows from the table."""
        for name in self.folder.names("_journal"):
            journal = self.folder / name
            if (journal / "ready").exists() and not (journal / "applied").exists():
                self._apply(journal)

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._arranged(df).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.path, mode="overwrite", partitionBy=self.partition)

    def _apply(self, journal: Folder) -> None:
        self._overwrite(self._load(journal / "rows"))
        # Dynamic overwrite skips partitions with no output rows, so truncate those explicitly.
        for name in journal.read_note("ready").splitlines():
            if not (journal / "rows" / name).exists():
                self._empty().drop(self.partition).write.parquet(
                    (self.folder / name).path, mode="overwrite"
                )
        journal.write_note("applied", "")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to the keys in ``keys_df``. Small key sets are broadcast to avoid shuffling ``df``."""
    distinct_keys = materialize(keys_df.select(*key).distinct())
    return df.join(
        broadcast(distinct_keys) if fits_broadcast(distinct_keys) else distinct_keys,
        list(key),
        "left_semi",
    )
