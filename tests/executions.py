"""Helpers for capturing Spark execution metrics for a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class ExchangeRowCounts:
    """The number of rows in each broadcast and in each shuffle."""

    broadcasts: list[int] = field(default_factory=list)
    shuffles: list[int] = field(default_factory=list)


@contextmanager
def traffic(spark: SparkSession) -> Iterator[ExchangeRowCounts]:
    """Yield broadcast and shuffle row counts for the block's queries, populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    counts = ExchangeRowCounts()
    start_id = run_marker_query()
    yield counts
    exchange_metrics = {
        "BroadcastExchange": ("number of output rows", counts.broadcasts),
        "Exchange": ("shuffle records written", counts.shuffles),
    }
    for execution_id in range(start_id + 1, run_marker_query()):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name() in exchange_metrics:
                metric_name, row_counts = exchange_metrics[node.name()]
                metric_ids = (
                    metric.accumulatorId()
                    for metric in as_java(node.metrics())
                    if metric.name() == metric_name
                )
                row_counts += (
                    int("".join(filter(str.isdigit, metric_values.get(metric_id, "0"))))
                    for metric_id in metric_ids
                )
