"""Shared fixtures for the local Spark session and generated test data."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from fundloom.session import build_session

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The suite runs hundreds of tiny queries, so planning and compilation dominate runtime.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            # Use the same execution path for small inputs as large ones: codegen and multiple tasks.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.optimizer.excludedRules": (
                "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"
            ),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the folder containing the generated tables for each scale factor."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return folder


@pytest.fixture(scope="session")
def tables(data_dir: str) -> str:
    """Return the folder containing all input tables at scale factor 0.01."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
