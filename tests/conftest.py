from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rainledger.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # The tests plan thousands of tiny queries, so compilation costs more than execution.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("rainledger tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_world(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory of Parquet tables containing edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd_world"), **made_up.odd_world()
    )


@pytest.fixture(scope="session")
def empty_world(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory in which every table is empty."""
    tables = dict.fromkeys(made_up.TABLE_SCHEMAS, [])
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def raw_folder(tmp_path: Path) -> Path:
    """Create an input directory with a few hand-written raw text files."""
    return made_up.write_raw_files(tmp_path / "input")
