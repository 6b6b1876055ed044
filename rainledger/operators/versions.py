"""Observation version history with validity intervals (SCD Type 2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.operators import changes, packing, sieve
from rainledger.session import get_parallelism
from rainledger.sources.schemas import (
    OBSERVATION_FIELDS,
    OBSERVATION_KEY,
    OBSERVATION_VALUE_COLUMNS,
)
from rainledger.sources.storage import materialise

VALIDITY_COLUMNS = ["version", "update_id", "valid_from", "valid_to", "deleted"]
MONTH_KEY = ["station", "element", "base"]
# Spark sizes tasks by compressed bytes, which gives each more changes than it can sort in memory.
CHANGES_PER_TASK = 400_000


def build_version_history(archive: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Combine archive rows (version 0) with each key's changes, numbered from 1 by issue time.

    A version is valid over ``[valid_from, valid_to)``; a null bound is open-ended. Only archive
    months affected by the change feed are shuffled, and they are packed into bundles first.
    """
    change_versions = materialise(_build_change_versions(change_feed))
    first_changes = change_versions.filter(F.col("version") == 1)
    candidates, unaffected = sieve.split(archive, first_changes, *packing.month_key())
    initial_versions = _with_valid_to(candidates, first_changes).unionByName(
        unaffected, allowMissingColumns=True
    )
    initial_versions = initial_versions.withColumns(
        {"version": F.lit(0), "deleted": F.lit(False)}
    )
    history = change_versions.unionByName(initial_versions, allowMissingColumns=True)
    return history.select(
        *OBSERVATION_KEY, *VALIDITY_COLUMNS, *OBSERVATION_VALUE_COLUMNS
    )


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot, including changes issued exactly at ``timestamp``."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return versions.filter(has_started & not_expired & ~F.col("deleted")).select(
        *OBSERVATION_FIELDS
    )


def _build_change_versions(change_feed: DataFrame) -> DataFrame:
    """Deduplicate changes and assign versions and validity intervals in one shuffle and sort.

    Sorting makes duplicates adjacent. The last is kept because its ``lead`` is the next version.
    Each month's changes share a partition, so they can be packed before the next shuffle.
    """
    change_columns = ["valid_from", "update_id", "deleted", *OBSERVATION_VALUE_COLUMNS]
    version_window = Window.partitionBy(*packing.month_key(), "date").orderBy(
        *change_columns
    )
    change = F.struct(*change_columns)
    version_columns = {
        "version": F.dense_rank().over(version_window),
        "valid_to": F.lead("valid_from").over(version_window),
        "is_copy": change.eqNullSafe(F.lead(change).over(version_window)),
    }
    known_changes = changes.known_changes(change_feed).withColumnRenamed(
        "issued_at", "valid_from"
    )
    num_partitions = max(
        get_parallelism(change_feed.sparkSession),
        1 + change_feed.count() // CHANGES_PER_TASK,
    )
    versioned = known_changes.repartition(
        num_partitions, *packing.month_key()
    ).withColumns(version_columns)
    return versioned.filter(~F.col("is_copy")).drop("is_copy")


def _with_valid_to(observations: DataFrame, first_changes: DataFrame) -> DataFrame:
    """Add ``valid_to``, the timestamp of each key's first change, by joining packed months."""
    end_times = packing.group_by_month(first_changes, "station", "element").agg(
        packing.aggregate_per_day("min(valid_from)").alias("ends")
    )
    bundles = packing.bundle(
        packing.split_dates(observations).select(*OBSERVATION_FIELDS, "base")
    )
    # Force a sort-merge join: Spark would broadcast based on file size, but packed months are
    # many times larger in memory.
    joined = packing.unbundle(bundles.join(end_times.hint("merge"), MONTH_KEY, "left"))
    day_index = (F.col("date") - F.col("base") - 1).cast("int")
    return joined.select(
        *OBSERVATION_FIELDS, F.get("ends", day_index).alias("valid_to")
    )
