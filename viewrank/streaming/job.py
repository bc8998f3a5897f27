"""Base class for streaming jobs: settings validation, input declarations, checkpointing and query lifecycle."""

import json
import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack
from functools import reduce
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewrank.schemas import TOPIC_SCHEMAS
from viewrank.session import session_defaults
from viewrank.settings import Settings, SettingsError
from viewrank.sources.registry import is_url
from viewrank.sources.topics import stream_topic, topic_path
from viewrank.storage import Folder, scratch_folder, scratch_scope

log = logging.getLogger(__name__)

# Defaults the cluster can override: RocksDB keeps state off-heap, and each commit uploads only its changelog.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
POLL_SECONDS = 0.2


class StreamJob(ABC):
    """One or more streaming queries, with tables under ``output/<name>`` and checkpoints under ``state/<name>``."""

    name: ClassVar[str]
    inputs: tuple[str, ...] = ("pageviews", "user_changes")
    # Settings that the persisted state depends on. They cannot change after the first run.
    pinned_settings: ClassVar[tuple[str, ...]] = ()
    # Whether queries run sequentially, each catching up before the next starts. If so, ``serve`` reruns them in a loop.
    runs_in_turns: ClassVar[bool] = False
    # Whether a delivery must be processed as one micro-batch, in which case ``batch_files`` is ignored.
    whole_deliveries: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        for topic in self.inputs:
            if not (location := getattr(settings, topic)):
                raise SettingsError(f"{self.name} needs a location for {topic}")
            if not is_url(location) and not Folder(spark, location).matches_anything():
                raise SettingsError(f"{topic} is not found at {location}")
        self.output = Folder(spark, settings.output) / self.name
        self.state = Folder(spark, settings.state) / self.name
        self._stop = threading.Event()

    @abstractmethod
    def queries(self) -> Iterator[DataStreamWriter]:
        """Yield the job's queries, upstream first. Each is built lazily, just before it starts."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    @classmethod
    def replay(cls, spark: SparkSession, topics: str, **settings: Any) -> DataFrame:
        """Run the job once over a directory of topics, with fresh output and state in scratch storage."""
        job = cls(
            spark, folder_settings(topics, scratch_folder(spark, "stream"), **settings)
        )
        job.run_once()
        return job.result()

    def run_once(self) -> None:
        """Resume from the checkpoints, process all available input as one delivery, and stop."""
        self._claim_state()
        with scratch_scope():
            for query in self.queries():
                self._run([query], availableNow=True)
                if self._stop.is_set():
                    break

    def serve(self) -> None:
        """Process the backlog, then publish every ``trigger_seconds`` of processing time until stopped."""
        period = self.settings.trigger_seconds
        self.run_once()
        if self.runs_in_turns:
            while not self._stop.wait(period - time.time() % period):
                self.run_once()
        elif not self._stop.is_set():
            self._run(self.queries(), processingTime=f"{period} seconds")

    def request_stop(self) -> None:
        """Request a graceful stop from any thread. A batch unfinished after ``stop_seconds`` is reprocessed later."""
        self._stop.set()

    def stream(self, topic: str) -> DataFrame:
        batch_files = None if self.whole_deliveries else self.settings.batch_files
        return stream_topic(
            self.spark, getattr(self.settings, topic), TOPIC_SCHEMAS[topic], batch_files
        )

    def each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a checkpointed ``foreachBatch`` query. ``handler`` may receive a batch again after a failure."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        writer = df.writeStream.queryName(f"{self.name}.{name}").foreachBatch(
            process_batch
        )
        return writer.option(
            "checkpointLocation", (self.state / "checkpoints" / name).path
        )

    def run_unless_stopped(self, action: Callable[[], None]) -> bool:
        """Run a batch action between queries, cancelled on stop like a micro-batch. Return whether it completed."""
        sc = self.spark.sparkContext
        tag = uuid.uuid4().hex

        def run_with_job_tag() -> None:
            sc.addJobTag(tag)
            sc.setInterruptOnCancel(True)
            with scratch_scope():
                action()

        if self._stop.is_set():
            return False
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(run_with_job_tag)
            while not (future.done() or self._stop.is_set()):
                wait([future], POLL_SECONDS)
            if wait([future], self.settings.stop_seconds).done:
                future.result()
                return True
            while not wait([future], POLL_SECONDS).done:
                sc.cancelJobsWithTag(tag)
        return future.exception() is None

    def _claim_state(self) -> None:
        """Reject state written with different settings, or output whose state is missing: either would lose rows."""
        pinned = {name: getattr(self.settings, name) for name in self.pinned_settings}
        saved = self.state.read_note("settings.json")
        if saved is None and self.output.exists():
            raise SettingsError(
                f"{self.output.path} was written with other state than {self.state.path}"
            )
        if saved is None:
            self.state.write_note("settings.json", json.dumps(pinned))
        elif json.loads(saved) != pinned:
            raise SettingsError(
                f"the state in {self.state.path} needs the settings {saved}"
            )
        self.output.create()

    def _run(self, writers: Iterable[DataStreamWriter], **trigger: Any) -> None:
        with ExitStack() as cleanup:
            queries = []
            for writer in writers:
                with session_defaults(self.spark, STATE_STORE):
                    queries.append(writer.trigger(**trigger).start())
                cleanup.callback(self._finish, queries[-1])
            while not any(query.awaitTermination(POLL_SECONDS) for query in queries):
                if self._stop.is_set():
                    break

    def _finish(self, query: StreamingQuery) -> None:
        deadline = time.monotonic() + self.settings.stop_seconds
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(POLL_SECONDS)
        query.stop()
        batches = query.recentProgress
        dropped = sum(
            operator.numRowsDroppedByWatermark
            for batch in batches
            for operator in batch.stateOperators
        )
        log.info(
            "%s stopped after %d batches; the watermark dropped %d rows",
            query.name,
            len(batches),
            dropped,
        )


def union_topics(**topics: DataFrame) -> DataFrame:
    """Union streams, tagged with a ``topic`` column, so a delivery reads them all up to the same point in time."""
    tagged_dfs = (df.withColumn("topic", lit(name)) for name, df in topics.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def folder_settings(topics: str, work_dir: Folder, **overrides: Any) -> Settings:
    """Build settings that read a directory of topics and write output and state under ``work_dir``."""
    inputs = {name: topic_path(topics, name) for name in TOPIC_SCHEMAS}
    return Settings(
        output=(work_dir / "output").path,
        state=(work_dir / "state").path,
        **(inputs | overrides),
    )
