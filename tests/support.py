"""Test helpers for building small topics and comparing results."""

import json
import shutil
from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from viewrank.schemas import TOPIC_SCHEMAS
from viewrank.settings import Settings

# 30 minutes before the spring-forward DST transition in the tests' time zone.
BASE_TIME = datetime(2025, 3, 30, 1, 30)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def view(userid, pageid, viewtime, seconds, **overrides) -> dict:
    """Build a page view whose arrival time equals its event time, unless changed by ``overrides``."""
    timestamps = {"ts": timestamp_at(seconds), "arrived_at": timestamp_at(seconds)}
    return {
        "userid": userid,
        "msg_key": userid,
        "pageid": pageid,
        "viewtime": viewtime,
        **timestamps,
        **overrides,
    }


def user(
    key,
    gender,
    seconds=-3_600,
    regionid="north",
    names=None,
    registertime=0,
    **overrides,
) -> dict:
    profile = {
        "userid": names or key,
        "gender": gender,
        "regionid": regionid,
        "registertime": registertime,
    }
    return {
        "msg_key": key,
        "profile": profile,
        "arrived_at": timestamp_at(seconds),
        **overrides,
    }


def make_tombstone(key, seconds=-3_600, **overrides) -> dict:
    return {
        "msg_key": key,
        "profile": None,
        "arrived_at": timestamp_at(seconds),
        **overrides,
    }


class Topics:
    """A directory of topics. Each call to :meth:`add` simulates one delivery by writing a new file to each given topic."""

    def __init__(self, root: Path) -> None:
        self.root = root
        self.path = str(root / "topics")
        self._numbers = count()
        for topic in TOPIC_SCHEMAS:
            self.folder(topic).mkdir(parents=True)
            self.add(**{topic: []})

    def folder(self, topic: str) -> Path:
        return Path(self.path) / f"{topic}.parquet"

    def add(self, **rows_by_topic: list[dict]) -> "Topics":
        """Write one file per topic. Records without a log position get the next offset in a dedicated partition."""
        for topic, rows in rows_by_topic.items():
            rows_with_offsets = [
                {"log_partition": 99, "log_offset": next(self._numbers), **row}
                for row in rows
            ]
            table = pa.Table.from_pylist(
                rows_with_offsets, to_arrow_schema(TOPIC_SCHEMAS[topic])
            )
            temp_file = self.folder(topic) / "_draft"
            pq.write_table(table, temp_file)
            temp_file.rename(self.folder(topic) / f"{next(self._numbers)}.parquet")
        return self

    def add_stored(self, source_dir: str) -> "Topics":
        for topic in TOPIC_SCHEMAS:
            shutil.copyfile(
                f"{source_dir}/{topic}.parquet",
                self.folder(topic) / f"{next(self._numbers)}.parquet",
            )
        return self

    def settings(self, **overrides) -> Settings:
        paths = {"output": str(self.root / "output"), "state": str(self.root / "state")}
        return Settings(
            **paths
            | {topic: str(self.folder(topic)) for topic in TOPIC_SCHEMAS}
            | overrides
        )


def list_parquet_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("*.parquet"))


def read_topic_rows(topics_dir: str, topic: str) -> list[dict]:
    return pq.read_table(f"{topics_dir}/{topic}.parquet").to_pylist()


def sql(topics_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query over a directory of topics and return the rows as dicts."""
    with duckdb.connect() as conn:
        for topic in TOPIC_SCHEMAS:
            conn.register(topic, pq.read_table(f"{topics_dir}/{topic}.parquet"))
        cursor = conn.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = [tuple(record[name] for name in columns or record) for record in records(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that rows are equal as multisets, including column order. Doubles are compared to ten significant digits."""

    def to_multiset(rows: list[dict]) -> Counter:
        return Counter(
            repr(
                {
                    name: f"{value:.9e}" if isinstance(value, float) else value
                    for name, value in row.items()
                }
            )
            for row in rows
        )

    actual_counts = to_multiset(records(df))
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def run_with_crashes(job):
    """Run the job to completion, failing each query once after all its writes for a batch but before the commit."""
    crashed_queries = set()
    original_each_batch = job.each_batch

    def crashing_each_batch(name, rows, handle):
        def handle_and_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            if name not in crashed_queries and batch_df.count():
                crashed_queries.add(name)
                raise RuntimeError("crash made up for the test")

        return original_each_batch(name, rows, handle_and_crash)

    job.each_batch = crashing_each_batch
    for _ in range(5):
        with suppress(StreamingQueryException):
            job.run_once()
            assert crashed_queries
            return
    pytest.fail("the job kept failing")


def assert_stable_under_shuffle_retry(df: DataFrame) -> None:
    """Assert that the result is unchanged when the first map task of every shuffle is recomputed."""
    spark_env = df.sparkSession.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_shuffle_ids = get_shuffle_ids()
    baseline_rows = records(df)
    assert (new_shuffle_ids := get_shuffle_ids() - existing_shuffle_ids)
    for shuffle_id in new_shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert_same_rows(df, baseline_rows)
    assert any(
        tracker.findMissingPartitions(shuffle_id).get().isEmpty()
        for shuffle_id in new_shuffle_ids
    )


def collect_stage_metrics(spark, action) -> list[tuple[int, int]]:
    """Run ``action`` and return the input and shuffle write record counts for each stage."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    stages = map(sc.statusStore().lastStageAttempt, stage_ids)
    return [(stage.inputRecords(), stage.shuffleWriteRecords()) for stage in stages]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def encode_varint(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def encode_frame(schema_id: int, *values: int | str | bytes) -> bytes:
    """Encode a frame in the schema registry wire format, independently of the library's codec."""
    payload = b"\x00" + schema_id.to_bytes(4, "big")
    for value in values:
        data = value.encode() if isinstance(value, str) else value
        payload += (
            encode_varint(value)
            if isinstance(value, int)
            else encode_varint(len(data)) + data
        )
    return payload


def decode_frame(
    payload: bytes | None, registry: list[dict], subject: str
) -> tuple[str, dict]:
    """Return a frame's status and fields, decoded byte by byte independently of the library's codec."""
    if payload is None:
        return "empty", {}
    if len(payload) < 5 or payload[0]:
        return "bad_header", {}
    schema_id = int.from_bytes(payload[1:5], "big")
    body = list(payload[5:])
    schema_texts = [
        row["schema_text"]
        for row in registry
        if (row["schema_id"], row["subject"]) == (schema_id, subject)
    ]
    if not schema_texts:
        return "unknown_schema", {}

    def read_long() -> int:
        size = [byte < 128 for byte in body[:10]].index(True) + 1
        zigzag = sum(body.pop(0) % 128 * 128**i for i in range(size))
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def read_string() -> str:
        if not 0 <= (size := read_long()) <= len(body):
            raise ValueError("bad length")
        return bytes(body.pop(0) for _ in range(size)).decode()

    readers = {"long": read_long, "string": read_string}
    try:
        fields = {
            field["name"]: readers[field["type"]]()
            for field in json.loads(schema_texts[0])["fields"]
        }
    except ValueError:
        return "bad_body", {}
    return "ok", fields | {"schema_id": schema_id}


def make_registry_row(schema_id: int, subject: str, **fields) -> dict:
    schema = {
        "type": "record",
        "fields": [
            {"name": name, "type": field_type} for name, field_type in fields.items()
        ],
    }
    return {
        "schema_id": schema_id,
        "subject": subject,
        "schema_version": 1,
        "schema_text": json.dumps(schema),
    }
