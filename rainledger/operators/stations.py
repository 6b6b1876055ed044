"""Transformations on station catalogue entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COORDINATES = ("latitude", "longitude")
KEY_HASH_RANGE = 2**40


def attach_coordinates(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Join coordinates on station id, giving one row per matching entry and dropping unknown ids."""
    return df.join(entries.select("station", *COORDINATES), "station")


def positions(entries: DataFrame) -> DataFrame:
    """Return the coordinates from each station's last catalogue entry."""
    latest_coordinates = (F.max_by(name, "line_id").alias(name) for name in COORDINATES)
    return entries.groupBy("station").agg(*latest_coordinates)


def priority_sort_key() -> Column:
    """Return a sort key that orders by ``n_days`` descending, then station id ascending."""
    return F.struct((-F.col("n_days")).alias("shortness"), "station")


def compare_positions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``old_`` coordinates and change status of every station in either input.

    ``status`` is ``new``, ``kept`` (absent from the new input), ``confirmed`` or ``moved``.
    """
    old_positions = old.select(
        "station", *(F.col(name).alias(f"old_{name}") for name in COORDINATES)
    )
    same_latitude, same_longitude = (
        F.col(name) == F.col(f"old_{name}") for name in COORDINATES
    )
    status = (
        F.when(F.col("old_latitude").isNull(), "new")
        .when(F.col("latitude").isNull(), "kept")
        .when(same_latitude & same_longitude, "confirmed")
        .otherwise("moved")
    )
    joined = old_positions.join(new, "station", "full")
    return joined.select(
        "station", "old_latitude", "old_longitude", status.alias("status")
    )


def add_surrogate_keys(stations: DataFrame) -> DataFrame:
    """Add a unique ``station_key`` that is exactly representable as a double.

    Expects one row per station. The low 40 bits are a hash of the id, and the higher bits rank the
    few ids that share a hash. This prevents collisions without a global sort and keeps nearly all
    keys stable when stations are added.
    """
    hash_window = Window.partitionBy("hash").orderBy("station")
    collision_rank = F.row_number().over(hash_window).cast("bigint") - 1
    hashed = stations.withColumn(
        "hash", F.pmod(F.xxhash64("station"), F.lit(KEY_HASH_RANGE))
    )
    key = collision_rank * KEY_HASH_RANGE + F.col("hash")
    return hashed.select("station", key.alias("station_key"), *COORDINATES)


def resolve_station_keys(scores: DataFrame, keyed_stations: DataFrame) -> DataFrame:
    """Look up the station id and coordinates by ``station_key``, which may be a double."""
    typed_scores = scores.withColumn("station_key", F.col("station_key").cast("bigint"))
    return typed_scores.join(keyed_stations, "station_key")
