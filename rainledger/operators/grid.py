"""Yearly means on a grid of 2.5-degree cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.operators.yearly import known_means


def assign_grid_cells(df: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add each station's ``grid_row`` and ``grid_col``, dropping stations without coordinates."""
    station_cells = coordinates.withColumns(
        geo.grid_cell(F.col("latitude"), F.col("longitude"))
    )
    return df.join(station_cells.select("station", "grid_row", "grid_col"), "station")


def compute_cell_history(yearly_means: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Compute the count, unweighted mean, minimum and maximum of station means per cell and year."""
    return (
        assign_grid_cells(known_means(yearly_means), coordinates)
        .groupBy("grid_row", "grid_col", "yy")
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("avg_prcp").alias("avg_prcp"),
            F.min("avg_prcp").alias("min_prcp"),
            F.max("avg_prcp").alias("max_prcp"),
        )
    )


def compute_area_weighted_mean(cell_history: DataFrame) -> DataFrame:
    """Compute the unweighted station mean and the area-weighted cell mean per year."""
    mean = F.col("avg_prcp")
    n_stations = F.col("n_stations")
    area_weight = F.cos(F.radians(geo.row_latitude(F.col("grid_row"))))
    return cell_history.groupBy("yy").agg(
        F.sum(n_stations).alias("n_stations"),
        F.count("*").alias("n_cells"),
        (F.sum(mean * n_stations) / F.sum(n_stations)).alias("station_mean"),
        (F.sum(mean * area_weight) / F.sum(area_weight)).alias("area_mean"),
    )
