"""Jobs for spatial analysis and interpolation of precipitation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.models import kriging
from rainledger.operators import grid, nearest, neighbourhood
from rainledger.plans import common
from rainledger.sources.inputs import Inputs


def grid_cell_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate observed yearly means into 2.5-degree grid cells, for maps below country level.

    Returns one row per non-empty cell and year. Grid rows are indexed from the South Pole and grid
    columns from the date line.
    """
    means = common.load_yearly_means(spark, input_dir)
    return grid.compute_cell_history(means, common.positions(spark, input_dir))


def global_area_weighted_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute area-weighted global yearly precipitation, so dense station networks do not dominate.

    Returns one row per year with the unweighted mean over stations and the area-weighted mean over
    non-empty grid cells.
    """
    return grid.compute_area_weighted_mean(grid_cell_history(spark, input_dir))


def nearest_stations(
    spark: SparkSession, input_dir: str, *, k: int = 5, radius_km: float = 100.0
) -> DataFrame:
    """Find each catalogued station's nearest neighbours, for cross-checks and duplicate detection.

    Returns one row per station and each of its ``k`` nearest neighbours within ``radius_km``, by
    great-circle distance.
    """
    return nearest.neighbours(common.positions(spark, input_dir), k, radius_km)


def site_rain_interpolation(
    spark: SparkSession, input_dir: str, *, k: int = 5, radius_km: float = 200.0
) -> DataFrame:
    """Interpolate observed yearly precipitation at the requested locations from nearby stations.

    Returns one row per valid request. ``estimate`` weights the nearest stations with data for the
    requested year by inverse squared distance, and is null if none is within ``radius_km``.
    """
    requests = Inputs(spark, input_dir).table("forecast_requests")
    means = common.load_yearly_means(spark, input_dir)
    positions = common.positions(spark, input_dir)
    return neighbourhood.interpolate(requests, means, positions, k, radius_km)


def neighbour_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation of monthly precipitation between each station and its neighbours.

    Returns one row per station-neighbour pair with at least twelve overlapping months. A
    correlation near 1 suggests a redundant gauge, while low correlations with all neighbours
    suggest an outlier.
    """
    station_months = common.load_station_months(spark, input_dir)
    positions = common.positions(spark, input_dir)
    return neighbourhood.compute_correlations(station_months, positions)


def kriged_rain_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interpolate complete-year means onto a gap-free grid by kriging, with per-cell uncertainty.

    Returns one row per year and 2.5-degree cell worldwide, with the estimate in ``avg_prcp``.
    ``sd`` is the predictive standard deviation for a gauge in that cell. The spatial correlation
    range, ``range_km``, is fitted to the station data and is null if there are too few stations.
    """
    return kriging.krige(common.load_full_years_with_positions(spark, input_dir))
