"""Variogram estimation: the semivariance of station values as a function of distance.

Nested analysis of variance (Miesch 1975) covers all station pairs without a self-join. Within a
cube, the pairwise squared differences sum to ``n * n`` times the variance, for both positions and
values. Subtracting the totals for the next smaller cube size leaves the pairs that first share a
cube at the current size, which form one distance bin.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.functions.stats import sum_columns

log = logging.getLogger(__name__)

# Edge lengths double from 25 km until a single cube encloses the Earth.
CUBE_SIZES_KM = [25.0 * 2**level for level in range(10)]
CANDIDATE_RANGES_KM = np.geomspace(25, 6400, 49)
FALLBACK_RANGE_KM = 1000.0
MIN_VARIANCE = 1e-9


@dataclass(frozen=True)
class Variogram:
    """An exponential variogram with a partial ``sill`` and a per-station ``nugget`` variance."""

    nugget: float
    sill: float
    range_km: float
    is_learned: bool = True

    def covariance(self, chord_km: np.ndarray) -> np.ndarray:
        """Return the covariance of the underlying field at the given chord distances."""
        return self.sill * np.exp(-chord_km / self.range_km)

    @property
    def reach_km(self) -> float:
        """The effective range, beyond which the correlation is below 5%."""
        return 3 * self.range_km


def compute_empirical_variogram(df: DataFrame) -> np.ndarray:
    """Return (pair count, RMS chord distance in km, semivariance) for each distance bin.

    ``df`` must have ``yy``, ``latitude``, ``longitude`` and ``value`` columns. Only rows from the
    same year are paired.
    """
    size, n = F.col("size"), F.col("n")
    cube_key = (
        F.floor((F.col(axis) + geo.EARTH_RADIUS_KM) / size) for axis in geo.AXES
    )
    totals = (
        df.withColumns(geo.to_cartesian(F.col("latitude"), F.col("longitude")))
        .withColumn("size", F.explode(F.lit(CUBE_SIZES_KM)))
        .groupBy("yy", "size", *cube_key)
        .agg(
            F.count("*").cast("double").alias("n"),
            sum_columns(F.var_pop(axis) for axis in geo.AXES).alias("scatter"),
            F.var_pop("value").alias("variance"),
        )
        .groupBy("size")
        .agg(
            F.sum(n * (n - 1) / 2),
            *(F.sum(n * n * F.col(x)) for x in ("scatter", "variance")),
        )
    )
    cumulative_totals = np.array(sorted(totals.collect())).reshape(-1, 4)[:, 1:]
    bins = np.diff(cumulative_totals, axis=0, prepend=0).clip(min=0)
    n_pairs, squared_km, squared_diffs = bins[bins[:, 0] > 0].T
    return np.column_stack(
        [n_pairs, np.sqrt(squared_km / n_pairs), squared_diffs / n_pairs / 2]
    )


def fit_variogram(df: DataFrame) -> Variogram:
    """Fit an exponential model to the empirical variogram, minimising relative error.

    If there are too few distance bins to fit, log a warning and fall back to the overall variance
    as the sill and ``FALLBACK_RANGE_KM`` as the range, with ``is_learned=False``.
    """
    n_pairs, distance, semivariance = compute_empirical_variogram(df).T
    if len(n_pairs) < 3 or semivariance.max() < MIN_VARIANCE:
        variance = df.agg(F.var_pop("value")).first()[0] or 0.0
        log.warning(
            "Too few stations to learn a range from; assuming %g km", FALLBACK_RANGE_KM
        )
        sill = max(variance, MIN_VARIANCE)
        return Variogram(MIN_VARIANCE, sill, FALLBACK_RANGE_KM, is_learned=False)

    # Pairs share stations, so a bin's effective sample size is far below its pair count.
    weight = np.log1p(n_pairs) / (semivariance + 0.1 * semivariance.mean())

    def fit_for_range(range_km: float) -> tuple[float, Variogram]:
        design = np.column_stack([weight, -weight * np.expm1(-distance / range_km)])
        coeffs = np.linalg.lstsq(design, weight * semivariance)[0].clip(
            min=MIN_VARIANCE
        )
        residual_norm = np.linalg.norm(design @ coeffs - weight * semivariance)
        return residual_norm, Variogram(*coeffs.tolist(), float(range_km))

    return min(map(fit_for_range, CANDIDATE_RANGES_KM), key=lambda result: result[0])[1]
