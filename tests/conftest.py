import os
from pathlib import Path

import pytest

from daytally.operators.reconcile import reconcile_source
from daytally.session import build_session
from daytally.sources.folder import Folder
from daytally.sources.store import Store
from daytally.sources.tables import DAILY_ACTUALS, DAILY_FLASH, LOCATIONS
from tests.awkward import generate_edge_case_tables
from tests.building import write_input_tables

# Hand-computed data for three clubs over three days. Two clubs share a name, and the last day has unmatched rows.
GOLDEN_TABLES = {
    LOCATIONS: [
        (1, "North Club", "Port"),
        (2, "Harbor Club", "Port"),
        (3, "North Club", "Hill"),
    ],
    DAILY_FLASH: [
        (1, "2026-07-20", 1, "1000.00", 100),
        (2, "2026-07-20", 2, "1000.00", 100),
        (3, "2026-07-20", 3, "2000.00", 3),
        (4, "2026-07-21", 1, "1000.00", 100),
        (5, "2026-07-21", 2, "0.00", 0),
        (6, "2026-07-21", 3, "1000.00", 100),
        (7, "2026-07-22", 1, "1000.00", 100),
        (8, "2026-07-22", 2, "1000.00", 100),
    ],
    DAILY_ACTUALS: [
        (1, "2026-07-20", 1, "1150.00", 110),
        (2, "2026-07-20", 2, "800.00", 90),
        (3, "2026-07-20", 3, "2190.00", 4),
        (4, "2026-07-21", 1, "1149.95", 100),
        (5, "2026-07-21", 2, "50.00", 5),
        (6, "2026-07-21", 3, "-10.00", 0),
        (7, "2026-07-22", 1, "1149.94", 50),
        (8, "2026-07-22", 3, "900.00", 95),
    ],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "daytally-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            # With tiny tables, runtime is dominated by code compilation and the subprocess Hadoop spawns per file.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return an input directory with one location and all other tables empty."""
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), {LOCATIONS: [(1, "Only Club", "Port")]}
    )


@pytest.fixture(scope="session")
def golden(spark, tmp_path_factory):
    return Folder(
        spark, write_input_tables(tmp_path_factory.mktemp("golden"), GOLDEN_TABLES)
    )


@pytest.fixture
def golden_pairs(golden):
    return reconcile_source(golden)


@pytest.fixture
def store(spark, golden, tmp_path):
    """Return a store with the golden tables as its initial state."""
    return Store(spark, str(tmp_path / "store"), base=golden)


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a factory that writes tables to a new directory and opens it as a Folder."""
    return lambda rows_by_table: Folder(
        spark, write_input_tables(tmp_path_factory.mktemp("input"), rows_by_table)
    )
