from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyward.session import CHECKPOINT_DIR_KEY, build_session
from tests.rough_tables import write_empty_tables, write_dirty_tables
from tests.support import data_dir, watching_stored_steps


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # The recovery tests lose far more executors than the default stage retry limit allows.
        "spark.stage.maxConsecutiveAttempts": "100",
        # Prevent Python workers from importing the package, as on a cluster without it installed.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use an unusual time zone to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tallyward-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the query plans of the steps materialized so far in this test."""
    plans: list[str] = []
    with watching_stored_steps(spark, plans.append):
        yield plans


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of sample tables with nulls, duplicates and edge-case rows added."""
    return write_dirty_tables(data_dir("sf0.01"), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(data_dir("sf0.001"), tmp_path_factory.mktemp("empty"))
