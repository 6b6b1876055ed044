"""Interpolate yearly precipitation onto a full grid, with uncertainty, by lognormal simple kriging.

Stations are first averaged into one observation per grid cell, whose noise decreases with the
station count. Every station therefore contributes, while the cost of kriging depends only on the
grid. Each year is one linear system over its occupied cells, and years are solved in parallel. A
system takes 100 MB if every land cell has a gauge, and 860 MB if every cell does. Far from any
station, the estimate reverts to the yearly mean, with the field's full variance as its uncertainty.

The solved systems are stored as row blocks. Each block is joined to every grid tile of its year,
and any task can process any pair. A cell's estimate is the sum of the blocks' partial predictions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.models.variogram import Variogram, fit_variogram
from rainledger.session import repartition_across_cores
from rainledger.sources.storage import materialise

CELL_COLUMNS = ["yy", "grid_row", "grid_col", "latitude", "longitude"]
BLOCKS_SCHEMA = (
    "yy int, block int, year_mean double, places array<double>, counts array<bigint>, "
    "coefficients array<double>, precision array<double>"
)
PARTIAL_PREDICTIONS_SCHEMA = (
    "yy int, cell int, mean double, explained double, n_stations bigint"
)
CELL_BATCH_SIZE = 512
GRID_ROWS_PER_TILE = 9


def krige(located_means: DataFrame, variogram: Variogram | None = None) -> DataFrame:
    """Estimate ``avg_prcp`` and its uncertainty at every cell centre, for each year with data.

    ``located_means`` has ``yy``, ``latitude``, ``longitude`` and a non-negative ``avg_prcp``.
    ``sd`` is the standard error for a single gauge, and ``field_sd`` for the mean of many gauges.
    ``n_stations`` counts the stations within the variogram's ``reach_km``. The variogram is fitted
    from the data if not provided.
    """
    log_prcp = F.log1p("avg_prcp").alias("value")
    log_values = materialise(
        located_means.select("yy", "latitude", "longitude", log_prcp)
    )
    variogram = variogram or fit_variogram(log_values)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _solve_year(pa.Table.from_batches(batches), variogram)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _predict_tile(pair, variogram) for pair in batch.to_struct_array()
            )

    observations_by_year = repartition_across_cores(
        _cell_observations(log_values), "yy"
    ).groupBy("yy")
    blocks = materialise(observations_by_year.applyInArrow(solve, BLOCKS_SCHEMA))
    cells = materialise(_build_yearly_grid(log_values.select("yy").distinct()))
    tiles = cells.groupBy("yy", "tile").agg(
        F.collect_list(F.struct("cell", *geo.AXES)).alias("at")
    )
    tile_ids = F.sequence(F.lit(0), F.lit((geo.GRID_ROWS - 1) // GRID_ROWS_PER_TILE))
    replicated_blocks = repartition_across_cores(
        blocks.withColumn("tile", F.explode(tile_ids)), "yy", "tile"
    )
    partials = replicated_blocks.join(
        repartition_across_cores(tiles, "yy", "tile"), ["yy", "tile"]
    ).mapInArrow(predict, PARTIAL_PREDICTIONS_SCHEMA)
    cell_estimates = partials.groupBy("yy", "cell").agg(
        F.sum("mean").alias("mean"),
        F.greatest(variogram.sill - F.sum("explained"), F.lit(0.0)).alias("variance"),
        F.sum("n_stations").alias("n_stations"),
    )
    gauge_variance = F.col("variance") + variogram.nugget
    lognormal_mean = F.exp(F.col("mean") + gauge_variance / 2)
    grid = cells.join(cell_estimates, ["yy", "cell"])
    return grid.select(
        *CELL_COLUMNS,
        F.greatest(lognormal_mean - 1, F.lit(0.0)).alias("avg_prcp"),
        (lognormal_mean * F.sqrt(F.expm1(gauge_variance))).alias("sd"),
        (lognormal_mean * F.sqrt(F.expm1("variance"))).alias("field_sd"),
        "n_stations",
        F.when(F.lit(variogram.is_learned), variogram.range_km).alias("range_km"),
    )


def _cell_observations(log_values: DataFrame) -> DataFrame:
    """Average station values and Cartesian coordinates per year and grid cell."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    cell_id = geo.grid_cell_id(**geo.grid_cell(latitude, longitude))
    return log_values.groupBy("yy", cell_id.alias("cell")).agg(
        *(
            F.avg(axis).alias(name)
            for name, axis in geo.to_cartesian(latitude, longitude).items()
        ),
        F.avg("value").alias("value"),
        F.count("*").alias("n_stations"),
    )


def _build_yearly_grid(years: DataFrame) -> DataFrame:
    def explode_range(end: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(end - 1)))

    return (
        years.withColumn("grid_row", explode_range(geo.GRID_ROWS))
        .withColumn("grid_col", explode_range(geo.GRID_COLUMNS))
        .withColumn("cell", F.col("grid_row") * geo.GRID_COLUMNS + F.col("grid_col"))
        .withColumn("tile", F.floor(F.col("grid_row") / GRID_ROWS_PER_TILE).cast("int"))
        .withColumn("latitude", geo.row_latitude(F.col("grid_row")))
        .withColumn("longitude", geo.column_longitude(F.col("grid_col")))
        .withColumns(geo.to_cartesian(F.col("latitude"), F.col("longitude")))
    )


def _solve_year(
    observations: pa.Table, variogram: Variogram
) -> Iterator[pa.RecordBatch]:
    """Yield one year's inverse covariance matrix and kriging coefficients in row blocks."""
    obs_coords = np.column_stack([observations[axis].to_numpy() for axis in geo.AXES])
    counts = observations["n_stations"].to_numpy()
    values = observations["value"].to_numpy()
    covariance = np.vstack(
        [
            variogram.covariance(distances)
            for distances in _iter_distance_batches(obs_coords, obs_coords)
        ]
    )
    covariance[np.diag_indices_from(covariance)] += variogram.nugget / counts
    precision = np.linalg.inv(covariance)
    year_mean = values.mean()

    for block_id, start in enumerate(range(0, len(obs_coords), CELL_BATCH_SIZE)):
        block_slice = slice(start, start + CELL_BATCH_SIZE)
        yield pa.record_batch(
            {
                "yy": pa.repeat(observations["yy"][0], 1),
                "block": pa.array([block_id], pa.int32()),
                "year_mean": [year_mean],
                "places": [obs_coords.ravel()],
                "counts": [counts[block_slice]],
                "coefficients": [precision[block_slice] @ (values - year_mean)],
                "precision": [precision[block_slice].ravel()],
            }
        )


def _predict_tile(pair: pa.StructScalar, variogram: Variogram) -> pa.RecordBatch:
    """Compute one block's partial mean, explained variance and station count for each tile cell."""
    obs_coords, counts, coefficients, precision = (
        pair[name].values.to_numpy()
        for name in ("places", "counts", "coefficients", "precision")
    )
    obs_coords = obs_coords.reshape(-1, len(geo.AXES))
    precision = precision.reshape(len(counts), -1)
    cell_ids, *axes = pair["at"].values.flatten()
    start = pair["block"].as_py() * CELL_BATCH_SIZE
    block_slice = slice(start, start + len(counts))
    mean_offset = 0.0 if start else pair["year_mean"].as_py()

    partials = []
    for distances in _iter_distance_batches(
        np.column_stack([axis.to_numpy() for axis in axes]), obs_coords
    ):
        cross_covariance = variogram.covariance(distances)
        explained_variance = (
            (cross_covariance @ precision.T) * cross_covariance[:, block_slice]
        ).sum(axis=1)
        n_stations = (distances[:, block_slice] <= variogram.reach_km) @ counts
        partials.append(
            (
                mean_offset + cross_covariance[:, block_slice] @ coefficients,
                explained_variance,
                n_stations,
            )
        )
    columns = [
        pa.repeat(pair["yy"], len(cell_ids)),
        cell_ids,
        *map(np.concatenate, zip(*partials)),
    ]
    return pa.record_batch(columns, ["yy", "cell", "mean", "explained", "n_stations"])


def _iter_distance_batches(
    query_coords: np.ndarray, obs_coords: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the chord distances from each batch of query points to all observations."""
    for start in range(0, len(query_coords), CELL_BATCH_SIZE):
        yield np.linalg.norm(
            query_coords[start : start + CELL_BATCH_SIZE, np.newaxis] - obs_coords,
            axis=2,
        )
