from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from roamlake.queries.catalog import QUERIES
from roamlake.queries.snapshot import RUN_DATE
from roamlake.session import SPARK_CONFIG
from tests import awkward_data
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.compare")

MAX_CONCURRENT_QUERIES = 6
SAMPLES = {"sample": "sf0.01", "large": "sf0.1"}


class DataDirs(dict):
    """Maps dataset names to directories. ``TEST_DATA_DIR`` is only required by tests that use one of the ``SAMPLES``."""

    def __missing__(self, name: str) -> str:
        return os.path.join(os.environ["TEST_DATA_DIR"], SAMPLES[name])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    settings = SPARK_CONFIG | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        # Fail any query that contains an implicit Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        # Most generated code processes only a few rows, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roamlake-tests")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, original_value in original_settings.items():
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins so tests use the same join strategies as large inputs."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return input directories keyed by dataset name. Tests select one with their ``data`` parameter."""
    events = awkward_data.events()
    past_events = [event for event in events if event["date"] <= RUN_DATE]
    generated_dirs = {
        "awkward": awkward_data.write(tmp_path_factory.mktemp("awkward")),
        "awkward_past": write_tables(
            tmp_path_factory.mktemp("past"), past_events, awkward_data.CITIES
        ),
        "no_cities": write_tables(
            tmp_path_factory.mktemp("no_cities"), events, geo_cities=()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), geo_cities=()),
    }
    return DataDirs(generated_dirs)


@pytest.fixture
def data_dir(folders, data) -> str:
    return folders[data]


@pytest.fixture(scope="module")
def started_queries(request, spark, folders):
    """Run the queries for a module's selected tests concurrently, since one small query leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        case: pool.submit(
            lambda name, data: QUERIES[name](spark, folders[data]).toArrow(), *case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, name, data):
    """Return the result of query ``name`` on dataset ``data`` as an Arrow table."""
    return started_queries[name, data].result()
