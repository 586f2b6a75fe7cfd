import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slotwise.session import start_session
from slotwise.storage.lake import Lake
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs; these three settings reduce Spark's per-job overhead.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.ui.explainMode": "simple",
        # Results must not depend on the time zone, so use one behind UTC with a DST change in the test period.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = start_session("slotwise-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), "prd")
