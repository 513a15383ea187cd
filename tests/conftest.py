from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from gaitway.plans.catalog import all_queries
from gaitway.session import STARTUP_SETTINGS
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with a half-hour offset and DST exposes any result that depends on the session time zone.
    # The JIT and codegen settings only speed up the many small test jobs.
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return odd_tables.write_folder(
        tmp_path_factory.mktemp("odd"), odd_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return odd_tables.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a catalog query on a data directory containing only the given rows."""

    def run_query(query: str, **tables: list[dict]):
        return all_queries()[query](
            spark, odd_tables.write_folder(tmp_path_factory.mktemp(query), tables)
        )

    return run_query
