"""Tests for streaming jobs run as services: late data, user updates, state validation, startup and shutdown."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    timestamp_at,
    encode_frame,
    make_registry_row,
    collect_sorted_rows,
    user,
    view,
)
from viewrank.settings import KafkaSettings, SettingsError
from viewrank.streaming.leaderboards import LatestTopPages
from viewrank.streaming.rankings import TopPages, TopPagesAsOf
from viewrank.streaming.traffic import ViewerSessions
from viewrank.streaming.users import UserTable, ViewsAwaitingUsers
from viewrank.streaming.wire import LiveTopPages

MINUTE_WINDOW_SETTINGS = {"window_seconds": 60, "advance_seconds": 60}


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.5)


@pytest.mark.parametrize("hold_views", [False, True])
def test_late_view_counts_only_in_unpublished_windows(spark, topics, hold_views):
    job = TopPages(
        spark,
        topics.add(user_changes=[user("ann", "FEMALE")]).settings(
            hold_views=hold_views
        ),
    )
    for batch in (
        [("/", 140)],
        [("/late", 45), ("/lost", 0), ("/", 1_140)],
        [("/later", 1_045), ("/", 2_000)],
        [],
    ):
        topics.add(pageviews=[view("ann", page, 1, seconds) for page, seconds in batch])
        job.run_once()
    assert collect_sorted_rows(
        job.result().where("pageid != '/'"), "pageid", "window_start", "viewtime"
    ) == [
        ("/late", timestamp_at(30), 1),
        ("/late", timestamp_at(40), 1),
        ("/later", timestamp_at(1_030), 1),
        ("/later", timestamp_at(1_040), 1),
    ]


@pytest.mark.parametrize("hold_views", [False, True])
def test_job_started_on_empty_topics_loads_new_users_on_subsequent_runs(
    spark, topics, hold_views
):
    job = TopPages(
        spark, topics.settings(hold_views=hold_views, **MINUTE_WINDOW_SETTINGS)
    )
    job.run_once()
    topics.add(
        user_changes=[user("ann", "OTHER")],
        pageviews=[view("ann", "/", 1, 5), view("bob", "/", 10, 6)],
    )
    job.run_once()
    topics.add(
        user_changes=[user("bob", "OTHER")],
        pageviews=[view("bob", "/", 100, 30), view("ann", "/", 1, 120)],
    )
    job.run_once()
    assert collect_sorted_rows(job.result()) == [
        (timestamp_at(0), timestamp_at(60), "OTHER", "/", 2, 101, 1)
    ]


def test_views_from_unknown_users_do_not_close_windows(spark, topics):
    unmatched_views = [
        view("stranger", "/", 1, seconds) for seconds in (1_000, 90_000, 200_000)
    ]
    topics.add(
        user_changes=[user("a", "A")],
        pageviews=[view("a", "/", 1, 0), view("a", "/", 2, 120), *unmatched_views],
    )
    assert collect_sorted_rows(
        TopPages.replay(spark, topics.path, **MINUTE_WINDOW_SETTINGS),
        "window_start",
        "viewtime",
    ) == [(timestamp_at(0), 1)]


def test_leaderboard_replaces_entire_list_for_updated_gender_only(spark, topics):
    job = LatestTopPages(
        spark,
        topics.add(user_changes=[user("a", "A"), user("b", "B")]).settings(
            **MINUTE_WINDOW_SETTINGS
        ),
    )
    topics.add(
        pageviews=[
            view("a", "/1", 9, 0),
            view("a", "/2", 8, 0),
            view("b", "/3", 7, 0),
            view("a", "/4", 1, 120),
        ]
    )
    job.run_once()
    topics.add(pageviews=[view("a", "/5", 1, 240)])
    job.run_once()
    assert collect_sorted_rows(job.result(), "gender", "window_start", "pageid") == [
        ("A", timestamp_at(120), "/4"),
        ("B", timestamp_at(0), "/3"),
    ]


def test_open_session_extends_across_batches_and_published_session_is_unchanged(
    spark, topics
):
    job = ViewerSessions(
        spark, topics.add(user_changes=[user("ann", "FEMALE")]).settings()
    )
    for batch in (
        [("/a", 0), ("/a", 4_000)],
        [("/late", 10), ("/a", 5_800), ("/b", 5_800), ("/c", 7_660)],
    ):
        topics.add(pageviews=[view("ann", page, 1, seconds) for page, seconds in batch])
        job.run_once()
    assert collect_sorted_rows(
        job.result(), "first_ts", "last_ts", "views", "pages"
    ) == [
        (timestamp_at(0), timestamp_at(0), 1, 1),
        (timestamp_at(4_000), timestamp_at(5_800), 3, 2),
    ]


def test_early_arriving_view_is_matched_once_when_either_topic_lags(spark, topics):
    job = ViewsAwaitingUsers(spark, topics.settings())
    early_view = view("ann", "/early", 1, 0, log_offset=1_000)
    topics.add(
        pageviews=[
            early_view,
            view("ann", "/too-early", 1, -1),
            view("ghost", "/", 1, 0),
        ]
    )
    job.run_once()
    topics.add(user_changes=[user("ann", "FEMALE", 600), user("bob", "MALE", 700)])
    job.run_once()
    topics.add(
        pageviews=[
            early_view,
            view("ann", "/lagging", 1, 599),
            view("ann", "/in-time", 1, 600),
        ]
    )
    job.run_once()
    assert collect_sorted_rows(job.result(), "pageid", "gender") == [
        ("/early", "FEMALE"),
        ("/lagging", "FEMALE"),
    ]


def test_job_rejects_missing_inputs_and_incompatible_state(spark, topics, tmp_path):
    with pytest.raises(SettingsError, match="needs a location for user_changes"):
        TopPages(spark, topics.settings(user_changes=None))
    with pytest.raises(SettingsError, match="pageviews is not found"):
        TopPages(spark, topics.settings(pageviews=str(tmp_path / "nowhere")))
    TopPages(spark, topics.settings()).run_once()
    with pytest.raises(SettingsError, match="needs the settings"):
        TopPages(spark, topics.settings(window_seconds=120)).run_once()
    with pytest.raises(SettingsError, match="other state"):
        TopPages(spark, topics.settings(state=str(tmp_path / "fresh"))).run_once()


@pytest.mark.parametrize("kind", [TopPages, TopPagesAsOf])
def test_running_job_ingests_views_and_users_and_stops_on_request(spark, topics, kind):
    topics.add(
        user_changes=[user("ann", "FEMALE")],
        pageviews=[view("ann", "/", 1, 0), view("ann", "/", 2, 120)],
    )
    job = kind(spark, topics.settings(trigger_seconds=1, **MINUTE_WINDOW_SETTINGS))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.serve)
        try:
            wait_until(lambda: future.done() or job.ranking.batch_ids())
            topics.add(user_changes=[user("bob", "MALE")])
            topics.add(pageviews=[view("bob", "/", 3, 130), view("bob", "/", 4, 240)])
            wait_until(lambda: future.done() or len(job.ranking.batch_ids()) == 2)
        finally:
            job.request_stop()
        future.result(timeout=60)
    assert not spark.streams.active
    assert collect_sorted_rows(job.result(), "gender", "viewtime") == [
        ("FEMALE", 1),
        ("FEMALE", 2),
        ("MALE", 3),
    ]


def test_single_query_job_keeps_query_running(spark, topics):
    job = UserTable(
        spark,
        topics.add(user_changes=[user("ann", "FEMALE")]).settings(trigger_seconds=1),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.serve)
        try:
            wait_until(lambda: future.done() or job.users.changes.batch_ids())
            topics.add(user_changes=[user("ann", "OTHER")])
            wait_until(lambda: future.done() or len(job.users.changes.batch_ids()) == 2)
        finally:
            job.request_stop()
        future.result(timeout=60)
    assert collect_sorted_rows(job.result(), "gender") == [("OTHER",)]


@pytest.mark.parametrize("stop_seconds", [0, 3])
def test_batch_exceeding_stop_timeout_is_aborted_and_reprocessed(
    spark, topics, stop_seconds
):
    class StuckTopPages(TopPages):
        def publish(self, totals_df, batch_id):
            self.request_stop()
            super().publish(
                totals_df.where("reflect('java.lang.Thread', 'sleep', 60000L) = ''"),
                batch_id,
            )

    topics.add(
        user_changes=[user("ann", "FEMALE")],
        pageviews=[view("ann", "/", 1, 0), view("ann", "/", 2, 120)],
    )
    settings = topics.settings(stop_seconds=stop_seconds, **MINUTE_WINDOW_SETTINGS)
    StuckTopPages(spark, settings).serve()
    resumed_job = TopPages(spark, settings)
    assert not spark.streams.active and resumed_job.result().isEmpty()
    resumed_job.run_once()
    assert collect_sorted_rows(resumed_job.result(), "window_start", "viewtime") == [
        (timestamp_at(0), 1)
    ]


def test_live_service_consumes_and_produces_kafka_records(
    spark, topics, tmp_path, monkeypatch
):
    """Mock the broker with Parquet files that have the Kafka connector's columns."""

    def make_kafka_record(offset, key, value, seconds):
        timestamp = timestamp_at(seconds).replace(tzinfo=UTC)
        return {
            "key": key,
            "value": value,
            "partition": 0,
            "offset": offset,
            "timestamp": timestamp,
        }

    records_by_topic = {
        "users": [
            make_kafka_record(
                0, b"ann", encode_frame(2, 0, "ann", "north", "FEMALE"), 0
            )
        ],
        "pageviews": [
            make_kafka_record(n, None, encode_frame(1, 5, "ann", "/"), seconds)
            for n, seconds in enumerate((0, 1, 120))
        ],
    }
    records_by_topic["pageviews"].append(make_kafka_record(3, None, b"{}", 121))

    writes, original_load = [], DataStreamReader.load

    def capture_connector_options(builder_cls):
        """Capture the format and options without applying them, so the builder can still use files."""
        monkeypatch.setattr(
            builder_cls,
            "format",
            lambda self, name: vars(self).update(source=name) or self,
        )
        monkeypatch.setattr(
            builder_cls,
            "options",
            lambda self, **options: vars(self).update(given=options) or self,
        )

    def fake_kafka_load(reader):
        assert reader.source == "kafka"
        assert (
            reader.given.items()
            >= {"minPartitions": "6", "maxOffsetsPerTrigger": "9"}.items()
        )
        topic = reader.given["subscribe"]
        table = pa.Table.from_pylist(records_by_topic[topic])
        (tmp_path / topic).mkdir(exist_ok=True)
        pq.write_table(table, tmp_path / topic / "records.parquet")
        return original_load(
            reader.schema(from_arrow_schema(table.schema)), f"{tmp_path}/{topic}"
        )

    capture_connector_options(DataStreamReader)
    capture_connector_options(DataFrameWriter)
    monkeypatch.setattr(DataStreamReader, "load", fake_kafka_load)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: writes.append(
            (writer.source, writer.given["topic"], collect_sorted_rows(writer._df))
        ),
    )
    topics.add(
        registry_schemas=[
            make_registry_row(
                1, "pageviews-value", viewtime="long", userid="string", pageid="string"
            ),
            make_registry_row(
                2,
                "users-value",
                registertime="long",
                userid="string",
                regionid="string",
                gender="string",
            ),
            make_registry_row(
                3,
                "toppages-value",
                viewtime="long",
                gender="string",
                pageid="string",
                distinctusers="long",
            ),
            make_registry_row(4, "toppages-value", gender="string", pageid="string"),
        ]
    )
    kafka = KafkaSettings("broker.example.com:9092", min_partitions=6, batch_offsets=9)
    job = LiveTopPages(
        spark,
        topics.settings(kafka=kafka, pageview_frames=None, **MINUTE_WINDOW_SETTINGS),
    )
    job.run_once()
    job.run_once()
    assert (
        writes
        == [("kafka", "toppages", [("FEMALE", encode_frame(3, 10, "FEMALE", "/", 1))])]
        * 2
    )
    assert collect_sorted_rows(
        job.quarantine("pageview_frames").read(), "payload", "status"
    ) == [(b"{}", "bad_header")]


def test_live_service_fails_to_start_without_compatible_output_schema(spark, topics):
    topics.add(
        registry_schemas=[
            make_registry_row(4, "toppages-value", gender="string", pageid="string")
        ]
    )
    with pytest.raises(SettingsError, match="toppages-value has no schema"):
        LiveTopPages(spark, topics.settings()).run_once()
