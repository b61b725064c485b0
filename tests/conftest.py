from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from storelens.session import build_session
from storelens.sources.schemas import SOURCE_SCHEMAS
from storelens.sources.workspace import Workspace
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def static(spark) -> SparkSession:
    """Return a session with adaptive query execution disabled, so plans stay fixed and their metrics can be read."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SOURCE_SCHEMAS}
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def any_source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace.scratch(spark)


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that small tables use the same join strategies as large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
