"""Definitions and readers for the tables shared between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.sources import schemas
from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.schemas import OBSERVATION_KEY

# Incrementally updated tables: folder name -> (schema, key columns, bucket column).
KEYED_TABLES = {
    "archive": (schemas.LATEST_CHANGES_SCHEMA, OBSERVATION_KEY, "station"),
    "state": (schemas.LATEST_CHANGES_SCHEMA, OBSERVATION_KEY, "station"),
    "amendments": (schemas.LATEST_CHANGES_SCHEMA, OBSERVATION_KEY, "station"),
    "streak_reports": (schemas.LATEST_CHANGES_SCHEMA, OBSERVATION_KEY, "station"),
    "positions": (schemas.POSITIONS_SCHEMA, ["station"], "station"),
    "day_sums": (schemas.DAY_SUMS_SCHEMA, ["station", "yy", "base"], "station"),
    "yearly_means": (
        f"{schemas.MEANS_SCHEMA}, refreshed boolean",
        ["station", "yy"],
        "station",
    ),
    "history_means": (schemas.MEANS_SCHEMA, ["station", "yy"], None),
    "history": (schemas.HISTORY_SCHEMA, ["country", "yy"], None),
    "lateness": (schemas.LATENESS_SCHEMA, ["issue_day", "code"], None),
    "records": (schemas.RECORD_HIGHS_SCHEMA, ["station"], "station"),
    "alerts": (schemas.ALERTS_SCHEMA, ["update_id"], "update_id"),
    "streaks": (schemas.STREAKS_SCHEMA, ["station"], "station"),
}
PARTITIONED_BY_YEAR = {"archive", "state", "history_means"}


def keyed_table(spark: SparkSession, output_dir: str, name: str) -> KeyedTable:
    """Return the named table from ``KEYED_TABLES``, located in a job's output folder."""
    layout = {
        "by_year": name in PARTITIONED_BY_YEAR,
        "holds_reports": name == "archive",
    }
    return KeyedTable(spark, f"{output_dir}/{name}", *KEYED_TABLES[name], **layout)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported station table."""
    return spark.read.schema(schemas.STATIONS_SCHEMA).parquet(path)


def read_training(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored training table."""
    return spark.read.schema(schemas.TRAINING_SCHEMA).parquet(path)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored version history of the reports."""
    return spark.read.schema(schemas.VERSIONS_SCHEMA).parquet(path)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read saved linear models, one per row, each with its scaling bounds."""
    return spark.read.schema(schemas.MODELS_SCHEMA).parquet(path)
