from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from rainledger.llm.frames import BROADCAST_ROWS_CONFIG_KEY


@pytest.fixture
def without_broadcasts(spark: SparkSession, configure: Callable) -> Iterator[None]:
    """Disable broadcast joins so every join uses the same strategy as on large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(BROADCAST_ROWS_CONFIG_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_CONFIG_KEY)


@pytest.fixture
def operators_in(monkeypatch: pytest.MonkeyPatch) -> Callable[[DataFrame], str]:
    """Return a function listing the physical operators of a result and its intermediate tables."""
    written_dfs: list[DataFrame] = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args)

    def get_operators(result: DataFrame) -> str:
        plans = (
            df._jdf.queryExecution().executedPlan() for df in [*written_dfs, result]
        )
        return " ".join(
            re.findall(r"[+:]- (\w+)", "".join(plan.toString() for plan in plans))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return get_operators
