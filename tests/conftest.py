import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakewright.operators.joins import BROADCAST_BYTES_SETTING
from lakewright.runtime.session import build_session
from lakewright.storage.lake import Lake

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """Share one session across all tests, using a non-UTC time zone to expose any reliance on UTC settings."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to simulate dimensions that are too large to broadcast on a cluster."""
    settings = (BROADCAST_BYTES_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def no_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable AQE shuffle partition coalescing to simulate a large dataset."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
