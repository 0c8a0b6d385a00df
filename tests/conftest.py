import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricewright import schemas
from pricewright.session import build_session
from tests import shop
from tests.compare import run_job_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tables are tiny, so the JVM's optimising JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Some tests parse the event log for read and write metrics and scanned paths.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.explainMode": "simple",
        # Use a zone far from UTC and with daylight saving to expose implicit timestamp conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    return shop.write_tables(tmp_path_factory.mktemp("shop"), **shop.edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {name: [] for name in schemas.INPUT_TABLES}
    return shop.write_tables(
        tmp_path_factory.mktemp("empty"), demand_trees=shop.demand_trees(), **tables
    )


@pytest.fixture(scope="session")
def shop_panel(shop_dir):
    """Return the shop's panel from the reference SQL as a pandas DataFrame with ``is_holdout``, sorted by key."""
    return (
        run_job_sql(shop_dir, "split_panel")
        .to_pandas()
        .sort_values(schemas.SERIES_DAY_KEYS, ignore_index=True)
    )


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing so that queries are planned as for large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
