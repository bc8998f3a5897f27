"""Directory helpers for any file system Spark supports, and shared scratch storage for the cluster."""

import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A path accessed through the Hadoop FileSystem API. Does not expose deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def matches_anything(self) -> bool:
        """Like :meth:`exists`, but the path may be a glob pattern."""
        return bool(self._files.globStatus(self._handle))

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def create(self) -> "Folder":
        self._files.mkdirs(self._handle)
        return self

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        matches = self._files.globStatus((self / f"{prefix}*")._handle) or []
        return sorted(match.getPath().getName() for match in matches)

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this directory, or return None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._files.open(file._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_file = self / f"_note-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def count_numbered(self, prefix: str = "") -> int:
        """Count consecutive entries ``<prefix>0``, ``<prefix>1``, ... by exponential search, avoiding a listing."""
        limit = 1
        while (self / f"{prefix}{limit - 1}").exists():
            limit *= 2
        return bisect_left(
            range(limit),
            True,
            limit // 2,
            key=lambda index: not (self / f"{prefix}{index}").exists(),
        )


class TempFolder(Folder):
    """A uniquely named temporary directory. The only deletable kind of folder, since the current run owns it."""

    def __init__(self, parent: Folder, label: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def move_to(self, target: Folder) -> None:
        super().move_to(target)
        self.path, self._handle = target.path, target._handle

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._handle)
        self._files.delete(self._handle, True)

    def discard_at_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._handle)


def scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """A new folder under ``spark.checkpoint.dir``. It lasts as long as its scope, or else the application."""
    folder = TempFolder(Folder(spark, _shared_root(spark)), label)
    folder.discard_at_exit()
    if scope := _scratch_scope.get():
        scope.callback(folder.discard)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so long-running services do not leak them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a batch job's output directory: ``path`` if given, otherwise a scratch directory for a trial run."""
    return Folder(spark, str(path)) if path else scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also gives the
    planner accurate size statistics and enables column pruning downstream.
    """
    path = (scratch_folder(rows.sparkSession, "step") / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="viewrank-")
