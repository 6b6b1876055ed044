"""Spark session utilities and default configuration tuned for these jobs.

Results do not depend on these settings, so every job can also run in a caller-provided session.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Observations compress to 1-2 bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep one writer open per year partition so that tasks avoid sorting before the write.
    OPEN_FILES_SETTING: "16",
    # Sketches are small, so keep one per group in memory and avoid sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

CLUSTER_DEFAULTS = {
    # Late data is accepted indefinitely, so streaming state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "rainledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Cluster configuration and ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in (
        DEFAULTS if is_local(spark) else DEFAULTS | CLUSTER_DEFAULTS
    ).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in a session with ``settings`` applied, leaving the original session as is."""
    spark = df.sparkSession
    current_settings = spark.conf.getAll
    if settings.items() <= current_settings.items():
        return df
    isolated_session = spark.newSession()
    for key, value in {
        **current_settings,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small writes do not block a large scan.

    Returns the results in input order. If a step fails, its exception is raised after all steps
    have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all cores, for compute-heavy work on small inputs.

    Spark sizes tasks by input bytes and would otherwise run this work in too few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks for the session."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return default_parallelism
    # On a cluster, some executors may not have registered yet.
    return max(default_parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
