"""Shared fixtures for the SparkSession and topic directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_users, generate_edge_case_views
from tests.support import Topics
from viewrank.operators import hot_keys, ordered


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a non-UTC time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        # Tune for many short jobs: use fast JIT compilation, skip checksum files and reuse generated code.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_site(test_data) -> str:
    return os.path.join(test_data, "sf0.001")


@pytest.fixture(scope="session")
def larger_site(test_data) -> str:
    return os.path.join(test_data, "sf0.01")


@pytest.fixture(scope="session")
def awkward_site(tmp_path_factory) -> str:
    """Create a dataset containing only the edge-case traffic, split across several files."""
    topics = Topics(tmp_path_factory.mktemp("awkward"))
    views = generate_edge_case_views()
    for part in range(4):
        topics.add(
            pageviews=views[part::4], user_changes=generate_edge_case_users()[part::4]
        )
    return topics.path


@pytest.fixture(scope="session")
def mixed_site(tmp_path_factory, small_site) -> str:
    """Combine the small dataset with the edge-case traffic."""
    topics = Topics(tmp_path_factory.mktemp("mixed")).add_stored(small_site)
    return topics.add(
        pageviews=generate_edge_case_views(), user_changes=generate_edge_case_users()
    ).path


@pytest.fixture
def topics(tmp_path) -> Topics:
    return Topics(tmp_path)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-input code paths on small data: disable auto-broadcast joins, and salt and split hot keys."""
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(hot_keys, "MIN_SAMPLED_ROWS", 2)
    monkeypatch.setattr(ordered, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(ordered, "STRETCH_ROWS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
