import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyvigil.session import SINGLE_MACHINE_SETTINGS, get_session
from skyvigil.settings import BROADCAST_ROWS, FINAL_STEP_LINKS
from tests.awkward import generate_edge_case_tables
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        "skyvigil-tests",
        {
            **SINGLE_MACHINE_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            # Use UTC+05:45 to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcasts and small-graph optimizations disabled, so it plans as it would at scale."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 0)
    session.conf.set(FINAL_STEP_LINKS.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def sieving_spark(spark: SparkSession) -> SparkSession:
    """Return a session that broadcasts based on row count (up to 1,000 rows) but never on file size."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def wide_spark(spark: SparkSession) -> SparkSession:
    """Return a session fixed at 16 shuffle partitions to expose data skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
