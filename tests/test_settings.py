"""Tests for settings, Kafka options and the CLI."""

from pathlib import Path

import pytest

from tests.support import timestamp_at, collect_sorted_rows, user, view
from viewrank import cli
from viewrank.settings import Settings, SettingsError
from viewrank.sources.kafka import sink_options, source_options

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "conf" / "example.toml"


def write_settings_file(directory, *lines):
    path = directory / "settings.toml"
    path.write_text(
        "\n".join(
            ["[defaults]", f'output = "{directory}/out"', "[environments.test]", *lines]
        )
    )
    return str(path)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda _name: spark)
    return lambda command: cli.main(command.split())


def test_environment_overrides_defaults_and_sets_kafka_options(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("VIEWRANK_JAAS_CONFIG", "invented login")
    local = Settings.load(EXAMPLE_CONFIG_PATH, "local")
    production = Settings.load(EXAMPLE_CONFIG_PATH, "production")
    assert (local.batch_files, local.kafka, production.batch_files) == (
        None,
        None,
        10_000,
    )
    assert "invented login" not in repr(production)

    connection_options = {
        "kafka.bootstrap.servers": "broker-1.example.com:9093,broker-2.example.com:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "invented login",
        "kafka.ssl.endpoint.identification.algorithm": "https",
    }
    consumer_options = {"subscribe": "users", "startingOffsets": "earliest"}
    producer_options = {
        "topic": "toppages",
        "kafka.acks": "all",
        "kafka.client.id": "viewrank",
    }
    batch_options = {"maxOffsetsPerTrigger": "500000000", "minPartitions": "2000"}
    assert (
        source_options(production.kafka, "users")
        == connection_options | consumer_options | batch_options
    )
    assert sink_options(production.kafka) == connection_options | producer_options


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("windw_seconds = 5", "unknown settings: windw_seconds"),
        ("advance_seconds = 0", "must be positive"),
        ("advance_seconds = 61", "exceeds window_seconds"),
        ("grace_seconds = -1", "must not be negative"),
        ('list_length = "ten"', "cannot be of type str"),
        ("list_length = true", "cannot be of type bool"),
        ('output = " "', "output is empty"),
        ('pageviews = "/data/"', "state lies inside pageviews"),
        ('kafka = { acks = "all" }', "incomplete settings"),
        (
            'kafka = { bootstrap_servers = "b", security_protocol = "SASL_SSL" }',
            "jaas_config_variable",
        ),
        ("= 1", "cannot read"),
    ],
)
def test_rejects_invalid_settings(tmp_path, line, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.load(
            write_settings_file(tmp_path, 'state = "/data/state"', line), "test"
        )


def test_cli_exits_on_unknown_environment(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "stream",
                "top_pages",
                "--settings",
                str(EXAMPLE_CONFIG_PATH),
                "--environment",
                "moon",
            ]
        )
    assert "no environment named moon" in capsys.readouterr().err


def test_cli_runs_each_job_type(spark, run, topics, tmp_path):
    topics.add(
        user_changes=[user("ann", "FEMALE")],
        pageviews=[view("ann", "/a", 1, 0), view("ann", "/b", 2, 0)],
    )
    path = write_settings_file(
        tmp_path,
        f'state = "{tmp_path}/state"',
        f'user_changes = "{topics.folder("user_changes")}"',
    )
    run(f"stream user_table --settings {path} --environment test --once")
    run(f"report users_latest --topics {topics.path} --output {tmp_path}/report")
    run(f"maintain view_validation --topics {topics.path} --output {tmp_path}/tables")
    run(
        f"rank --window 600 --advance 600 --length 1 --topics {topics.path} --output {tmp_path}/rank"
    )

    for table in ("out/user_table/users", "report", "tables/valid_views"):
        assert set(
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{table}"), "userid")
        ) == {("ann",)}
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/rank")) == [
        (timestamp_at(0), timestamp_at(600), "FEMALE", "/b", 1, 2, 1)
    ]
