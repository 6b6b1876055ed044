"""Geospatial and grid expressions for a spherical Earth. Latitude and longitude are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

CELL_DEGREES = 2.5
GRID_ROWS = 72
GRID_COLUMNS = 144
GRID_CELLS = GRID_ROWS * GRID_COLUMNS


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are in range. Null and NaN are invalid."""
    return F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return geocentric ``x``, ``y`` and ``z`` in km, continuous across the date line and poles."""
    normalised_lon = F.when(
        (F.abs(latitude) == 90) | (longitude == -180), 180.0
    ).otherwise(longitude)
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(normalised_lon)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in km."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * F.asin(F.least(chord_km / diameter, F.lit(1.0)))


def grid_cell(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return ``grid_row`` (from the south) and ``grid_col`` (from the date line, wrapping)."""
    row = F.least(F.floor((latitude + 90) / CELL_DEGREES), F.lit(GRID_ROWS - 1))
    column = F.floor((longitude + 180) / CELL_DEGREES) % GRID_COLUMNS
    return {"grid_row": row.cast("int"), "grid_col": column.cast("int")}


def grid_cell_id(grid_row: Column, grid_col: Column) -> Column:
    """Return the row-major cell id, starting from the south-west corner."""
    return grid_row * GRID_COLUMNS + grid_col


def row_latitude(grid_row: Column) -> Column:
    """Return the latitude of a grid row's centre."""
    return (grid_row + 0.5) * CELL_DEGREES - 90


def column_longitude(grid_col: Column) -> Column:
    """Return the longitude of a grid column's centre."""
    return (grid_col + 0.5) * CELL_DEGREES - 180


def inverse_distance_mean(value: Column, distance_km: Column) -> Column:
    """Aggregate non-null values into a mean weighted by 1 / max(distance, 1 km) squared."""
    weight = F.when(value.isNotNull(), F.pow(F.greatest(distance_km, F.lit(1.0)), -2))
    return F.sum(weight * value) / F.sum(weight)
