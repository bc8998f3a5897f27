"""Test the wire format and raw-topic jobs against a byte-level reference codec."""

import random
from operator import itemgetter

import pytest

from tests.support import (
    Topics,
    assert_same_rows,
    timestamp_at,
    list_parquet_files,
    encode_frame,
    records,
    make_registry_row,
    run_with_crashes,
    sql,
    read_topic_rows,
    collect_sorted_rows,
    decode_frame,
    encode_varint,
)
from viewrank.functions.avro import write_frame
from viewrank.plans.inputs import read
from viewrank.plans.inputs_sql import (
    IS_CLOSED,
    ENRICHED_VIEWS_CTES,
    ENRICHED_VIEWS_AS_OF_CTES,
    windows,
)
from viewrank.plans.maintenance import user_frame_ingest
from viewrank.schemas import VIEW_RECORD
from viewrank.sources.frames import decode_frames
from viewrank.sources.registry import (
    TOP_PAGES,
    USERS,
    VIEWS,
    RegisteredSchema,
    RegistrySnapshot,
    RegistryClient,
    StoredRegistry,
)
from viewrank.streaming.ingest import PageviewIngest, pageview_frame_ingest
from viewrank.streaming.peaks_sql import PEAK_TOP_PAGES
from viewrank.streaming.rankings_sql import CLOSED_TOP_PAGES
from viewrank.streaming.recovery import RecoveringIngest
from viewrank.streaming.wire import (
    live_peak_pages_service,
    live_top_pages_service,
    top_pages_from_frames,
)

LARGE_SCHEMA_ID = 2**32 - 2
REGISTRY = [
    make_registry_row(1, VIEWS.name, viewtime="long", userid="string", pageid="string"),
    make_registry_row(
        LARGE_SCHEMA_ID,
        VIEWS.name,
        pageid="string",
        build="long",
        userid="string",
        viewtime="long",
        os="string",
    ),
    make_registry_row(
        2,
        USERS.name,
        registertime="long",
        userid="string",
        regionid="string",
        gender="string",
    ),
]
NUMBERS = [0, -1, 63, 64, -64, -65, 8_191, 8_192, 2**32, 2**62, 2**63 - 1, -(2**63)]
TEXTS = ["", "a", "\x00", "é", "\U0001f3ac", "x" * 63, "x" * 64, "ü" * 5_000]


def build_registry(rows):
    return RegistrySnapshot(
        RegisteredSchema(row["schema_id"], row["subject"], row["schema_text"])
        for row in rows
    )


def make_message(payload, **overrides):
    return {
        "payload": payload,
        "ts": timestamp_at(0),
        "arrived_at": timestamp_at(0),
        **overrides,
    }


def payload_hex(schema_id, row):
    return (
        encode_frame(schema_id, *(row[name] for name in TOP_PAGES.record.names))
        .hex()
        .upper()
    )


@pytest.fixture(scope="module")
def decoded_site(tmp_path_factory, small_site):
    """Decode the small site's raw topics so the reference ranking SQL can query them."""
    registry = read_topic_rows(small_site, "registry_schemas")
    views, user_changes = [], []
    for record in read_topic_rows(small_site, "pageview_frames"):
        views.append(
            record | decode_frame(record["payload"], registry, "pageviews-value")[1]
        )
    for record in read_topic_rows(small_site, "user_frames"):
        status, fields = decode_frame(record["payload"], registry, "users-value")
        if status in ("ok", "empty"):
            user_changes.append(record | {"profile": fields or None})
    return (
        Topics(tmp_path_factory.mktemp("decoded"))
        .add(pageviews=views, user_changes=user_changes)
        .path
    )


@pytest.fixture(scope="module")
def output_schema_id(small_site):
    return build_registry(read_topic_rows(small_site, "registry_schemas")).newest_id(
        TOP_PAGES
    )


def test_encoded_frames_match_reference_codec(spark, topics):
    topics.add(
        pageviews=[
            {"viewtime": number, "userid": text, "pageid": "/"}
            for number in NUMBERS
            for text in TEXTS
        ]
    )
    encoded_df = read(spark, topics.path, "pageviews").withColumn(
        "payload", write_frame(VIEW_RECORD, LARGE_SCHEMA_ID)
    )
    assert collect_sorted_rows(encoded_df, "payload") == sorted(
        (encode_frame(LARGE_SCHEMA_ID, n, text, "/"),)
        for n in NUMBERS
        for text in TEXTS
    )


def test_decoding_valid_and_malformed_frames_matches_reference_codec(spark, topics):
    valid = [encode_frame(1, number, text, "/") for number in NUMBERS for text in TEXTS]
    valid += [
        encode_frame(LARGE_SCHEMA_ID, text, number, "ann", 7, "tv") + b"\xff"
        for number in NUMBERS
        for text in TEXTS
    ]
    # Synthetic corruption: truncated frames, overlong varints, out-of-range lengths and invalid UTF-8.
    full_frame = encode_frame(LARGE_SCHEMA_ID, "/café", 2**40, "ann", -300, "tv")
    rng = random.Random(1)
    malformed = [
        None,
        b"{}",
        b"\x01" + full_frame[1:],
        encode_frame(2, 1, "a", "b", "c"),
        encode_frame(3),
    ]
    malformed += [encode_frame(1) + b"\x80" * size + bytes(3) for size in (9, 10)]
    malformed += [full_frame[:size] for size in range(len(full_frame))]
    malformed += [
        encode_frame(1, 5) + encode_varint(size) + b"ab\x00"
        for size in (-1, 4, 2**31, 2**63 - 1, -(2**63))
    ]
    malformed += [
        encode_frame(LARGE_SCHEMA_ID, "/", 1, "a", 1, text)
        for text in (b"\xff", b"\xc0\x80", b"\xed\xa0\x80", b"a\xc3")
    ]
    malformed += [
        encode_frame(1) + bytes(rng.choices([0, 2, 4, 65, 0x80, 0xC3, 0xA9], k=9))
        for _ in range(500)
    ]
    topics.add(pageview_frames=[make_message(payload) for payload in valid + malformed])

    decoded = records(
        decode_frames(
            read(spark, topics.path, "pageview_frames"), build_registry(REGISTRY), VIEWS
        )
    )
    assert len(decoded) == len(valid + malformed)
    assert {row["status"] for row in decoded} == {
        "ok",
        "empty",
        "bad_header",
        "unknown_schema",
        "bad_body",
    }
    for row in decoded:
        status, fields = decode_frame(row["payload"], REGISTRY, VIEWS.name)
        assert [row[name] for name in ("status", *VIEW_RECORD.names)] == [
            status,
            *map(fields.get, VIEW_RECORD.names),
        ]


def test_registry_accepts_only_flat_record_schemas_with_required_fields():
    required_fields = {"viewtime": "long", "userid": "string", "pageid": "string"}
    registry = build_registry(
        [
            make_registry_row(
                1, VIEWS.name, **required_fields | {"pageid": {"type": "string"}}
            ),
            make_registry_row(
                2, VIEWS.name, **required_fields | {"viewtime": "string"}
            ),
            make_registry_row(
                3, VIEWS.name, **required_fields, referrer=["null", "string"]
            ),
            make_registry_row(4, VIEWS.name, viewtime="long", userid="string"),
            make_registry_row(5, "users-value", **required_fields),
            *(
                {"schema_id": 6, "subject": VIEWS.name, "schema_text": text}
                for text in ("", '"long"', "[]", "null")
            ),
        ]
    )
    assert registry.layouts(VIEWS) == {1: required_fields}
    assert registry.newest_id(TOP_PAGES) is None


def test_registry_client_retries_failures_and_fetches_only_new_versions(monkeypatch):
    base_url = "https://registry.example.com"
    requested_paths = []
    responses = {
        "/subjects": ["pageviews-value", "unrelated-value"],
        "/subjects/pageviews-value/versions": [1],
        "/subjects/pageviews-value/versions/1": {
            "id": 1,
            "schema": REGISTRY[0]["schema_text"],
        },
        "/subjects/pageviews-value/versions/3": {
            "id": 9,
            "schema": REGISTRY[1]["schema_text"],
        },
    }

    def fake_fetch(url):
        requested_paths.append(url.removeprefix(base_url))
        if len(requested_paths) == 2:
            raise TimeoutError("failure made up for the test")
        return responses[requested_paths[-1]]

    monkeypatch.setattr("viewrank.sources.registry.RETRY_SECONDS", [0])
    client = RegistryClient(f"{base_url}/", fake_fetch)
    assert client.for_subject(VIEWS).layouts(VIEWS).keys() == {1}
    responses["/subjects/pageviews-value/versions"].append(3)
    assert client.for_subject(VIEWS).layouts(VIEWS).keys() == {1, 9}
    assert requested_paths.count("/subjects/pageviews-value/versions/1") == 1


def test_large_registry_loads_only_referenced_schemas(spark, topics):
    schemas = [REGISTRY[0] | {"schema_id": schema_id} for schema_id in range(12_000)]
    topics.add(
        registry_schemas=schemas,
        pageview_frames=[
            make_message(encode_frame(11_999)),
            make_message(encode_frame(12_000)),
        ],
    )
    registry = StoredRegistry(spark, str(topics.folder("registry_schemas")))
    assert registry.for_frames(read(spark, topics.path, "pageview_frames")).ids() == [
        11_999
    ]


def test_no_frames_are_lost_when_schema_is_registered_during_startup(spark, topics):
    class LateSchemaIngest(PageviewIngest):
        def stream(self, topic):
            topics.add(
                registry_schemas=REGISTRY,
                pageview_frames=[make_message(encode_frame(1, 5, "ann", "/"))],
            )
            return super().stream(topic)

    assert collect_sorted_rows(
        LateSchemaIngest.replay(spark, topics.path), "status"
    ) == [("ok",)]


def test_pending_frames_are_recovered_exactly_once_after_schema_registration(
    spark, topics
):
    early_message = make_message(
        encode_frame(LARGE_SCHEMA_ID, "/new", 1, "bob", 7, "tv"), log_offset=1_000
    )
    other_messages = [
        make_message(payload)
        for payload in (
            encode_frame(1, 5, "ann", "/"),
            encode_frame(LARGE_SCHEMA_ID),
            encode_frame(2),
            encode_frame(77),
            b"{}",
        )
    ]
    topics.add(
        registry_schemas=REGISTRY[:1], pageview_frames=[early_message, *other_messages]
    )
    job = RecoveringIngest(spark, topics.settings())
    job.run_once()
    for file in list_parquet_files(topics.folder("pageview_frames")):
        file.unlink()

    topics.add(registry_schemas=REGISTRY[1:], pageview_frames=[early_message])
    run_with_crashes(job)
    assert collect_sorted_rows(
        job.result(), "schema_id", "held_in", "released_in", "status", "pageid"
    ) == [
        (2, 1, 2, "rejected", None),
        (77, 1, None, "waiting", None),
        (LARGE_SCHEMA_ID, 1, 2, "recovered", "/new"),
        (LARGE_SCHEMA_ID, 1, 2, "rejected", None),
    ]
    assert collect_sorted_rows(job.views.read(), "pageid") == [("/",), ("/new",)]
    assert collect_sorted_rows(job.quarantine.read(), "status") == [
        ("bad_body",),
        ("bad_header",),
        ("unknown_schema",),
    ]


def test_every_raw_view_is_ingested_once_with_its_status(spark, small_site):
    registry = read_topic_rows(small_site, "registry_schemas")
    expected = {}
    for record in read_topic_rows(small_site, "pageview_frames"):
        status, fields = decode_frame(record["payload"], registry, VIEWS.name)
        if status == "ok" and record["ts"] is None:
            status, fields = "no_time", {}
        log_position = {name: record[name] for name in ("log_partition", "log_offset")}
        view_fields = {name: fields.get(name) for name in VIEW_RECORD.names}
        expected[*log_position.values()] = {
            **log_position,
            "status": status,
            "ts": record["ts"],
            **view_fields,
        }
    assert_same_rows(pageview_frame_ingest(spark, small_site), list(expected.values()))


def test_ingest_tolerates_empty_registry(spark, topics):
    topics.add(pageview_frames=[make_message(encode_frame(1, 5, "ann", "/"))])
    assert collect_sorted_rows(pageview_frame_ingest(spark, topics.path), "status") == [
        ("unknown_schema",)
    ]


def test_user_lookup_keeps_latest_decodable_record_per_key(spark, small_site):
    registry = read_topic_rows(small_site, "registry_schemas")
    latest_by_key = {}
    for record in sorted(
        read_topic_rows(small_site, "user_frames"),
        key=itemgetter("log_offset", "log_partition"),
    ):
        status, fields = decode_frame(record["payload"], registry, USERS.name)
        if status in ("ok", "empty") and record["msg_key"] is not None:
            latest_by_key[record["msg_key"]] = fields
    columns = ("userid", "gender", "regionid", "registertime", "schema_id")
    expected = [
        {"msg_key": key} | {name: profile[name] for name in columns}
        for key, profile in latest_by_key.items()
        if profile
    ]
    assert_same_rows(user_frame_ingest(spark, small_site), expected)


def test_user_ingest_overwrites_lookup_and_quarantines_invalid_frames(
    spark, topics, tmp_path
):
    def make_user_message(key, gender):
        return make_message(
            encode_frame(2, 7, "other id", "north", gender), msg_key=key
        )

    output_path = str(tmp_path / "tables")
    truncated = make_message(encode_frame(2, 7, "ann"), msg_key="ann")
    topics.add(
        registry_schemas=REGISTRY,
        user_frames=[
            make_user_message("ann", "A"),
            make_user_message("ann", "B"),
            truncated,
            make_user_message("bob", "A"),
            make_user_message(None, "A"),
        ],
    )
    assert collect_sorted_rows(
        user_frame_ingest(spark, topics.path, output_path), "msg_key", "gender"
    ) == [("ann", "B"), ("bob", "A")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_path}/unusable_user_frames"), "status"
    ) == [("bad_body",), ("no_key",)]

    topics.add(user_frames=[make_message(None, msg_key="bob")])
    assert collect_sorted_rows(user_frame_ingest(spark, topics.path, output_path)) == [
        ("ann", "other id", "B", "north", 7, 2)
    ]


def test_top_pages_from_frames_end_to_end(
    spark, small_site, decoded_site, output_schema_id
):
    expected = [
        {name: row[name] for name in ("window_start", "gender", "rank", "pageid")}
        | {"payload_hex": payload_hex(output_schema_id, row)}
        for row in sql(decoded_site, CLOSED_TOP_PAGES)
    ]
    assert_same_rows(top_pages_from_frames(spark, small_site), expected)


def test_live_service_publishes_latest_rankings_by_gender_as_of_arrival(
    spark, small_site, decoded_site, output_schema_id
):
    latest_rankings_sql = f"""{windows(views=ENRICHED_VIEWS_AS_OF_CTES)}
        SELECT window_start, gender, pageid, distinctusers, viewtime, rank FROM ranking WHERE {IS_CLOSED}
        QUALIFY window_start = max(window_start) OVER (PARTITION BY gender)"""
    expected = [
        row | {"payload_hex": payload_hex(output_schema_id, row)}
        for row in sql(decoded_site, latest_rankings_sql)
    ]
    assert_same_rows(live_top_pages_service(spark, small_site), expected)


def test_live_service_publishes_all_time_peaks(
    spark, small_site, decoded_site, output_schema_id
):
    peaks = sql(
        decoded_site,
        PEAK_TOP_PAGES.replace(ENRICHED_VIEWS_CTES, ENRICHED_VIEWS_AS_OF_CTES),
    )
    expected = [
        row | {"payload_hex": payload_hex(output_schema_id, row)} for row in peaks
    ]
    assert_same_rows(live_peak_pages_service(spark, small_site), expected)
