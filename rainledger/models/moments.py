"""Sufficient statistics for linear regression, computed in one distributed aggregation.

Scaling is linear and the loss is quadratic, so the count, means, covariances, minima and maxima of
the four variables determine the scaling bounds, the optimal weights and the loss for any weights.
The data is scanned once for any number of fits, and only these statistics are collected to the
driver. Covariances are used instead of sums of products because they remain numerically stable for
closely spaced stations.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.models.features import VARIABLES, TrainingPreset, MinMaxScaling

NUM_VARIABLES = len(VARIABLES)


def summary() -> list[Column]:
    """Build aggregates for ``n`` and the ``means``, ``lows``, ``highs``, ``covariances`` arrays."""
    columns = list(VARIABLES.values())
    pairs = [", ".join(sorted((row, column))) for row in columns for column in columns]

    def build_agg_array(function: str, arguments: list[str]) -> Column:
        return F.array(
            *(F.expr(f"double({function}({argument}))") for argument in arguments)
        )

    return [
        F.count("*").alias("n"),
        build_agg_array("avg", columns).alias("means"),
        build_agg_array("min", columns).alias("lows"),
        build_agg_array("max", columns).alias("highs"),
        build_agg_array("covar_pop", pairs).alias("covariances"),
    ]


def compute_moments_by_key(
    examples: DataFrame, key: Column | str
) -> dict[Any, Moments]:
    """Collect the moments for each value of a low-cardinality key, such as a train/test flag."""
    summaries = examples.groupBy(key).agg(*summary())
    return {row[0]: Moments.from_row(row) for row in summaries.collect()}


def compute_moments(examples: DataFrame) -> Moments | None:
    """Return the moments of all examples, or None if the input is empty."""
    row = examples.agg(*summary()).first()
    return Moments.from_row(row) if row.n else None


def merge_moments(partial_moments: Iterable[Moments]) -> Moments:
    """Merge the moments of disjoint sets of examples."""
    return reduce(operator.add, partial_moments)


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a non-empty dataset. Arrays follow the order of ``VARIABLES``."""

    n: int
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_row(cls, row: Any) -> Moments:
        """Build moments from a row with the columns of :func:`summary`."""
        covariances = np.reshape(row.covariances, (NUM_VARIABLES, NUM_VARIABLES))
        arrays = (np.array(values) for values in (row.means, row.lows, row.highs))
        return cls(row.n, *arrays, covariances)._exact_where_constant()

    def __add__(self, other: Moments) -> Moments:
        weight = other.n / (self.n + other.n)
        mean_delta = other.means - self.means
        within_covariance = (1 - weight) * self.covariances + weight * other.covariances
        return Moments(
            self.n + other.n,
            self.means + weight * mean_delta,
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
            within_covariance
            + weight * (1 - weight) * np.outer(mean_delta, mean_delta),
        )

    def scaling(self, preset: TrainingPreset) -> MinMaxScaling:
        """Build a scaling with the preset's span and year range and the data's other bounds."""
        fields = {f"min_{name}": low for name, low in zip(VARIABLES, self.lows)}
        fields |= {f"max_{name}": high for name, high in zip(VARIABLES, self.highs)}
        fields |= {
            "span": preset.span,
            "min_year": preset.min_year,
            "max_year": preset.max_year,
        }
        return MinMaxScaling(**{name: float(value) for name, value in fields.items()})

    def scaled(self, scaling: MinMaxScaling) -> Moments:
        """Return the moments of the same examples after min-max scaling."""
        origin = np.array([scaling.low(name) for name in VARIABLES])
        widths = np.array([scaling.width(name) for name in VARIABLES], dtype=float)
        factors = np.divide(
            scaling.span, widths, out=np.zeros(NUM_VARIABLES), where=widths != 0
        )
        rescaled = (
            (values - origin) * factors
            for values in (self.means, self.lows, self.highs)
        )
        return Moments(self.n, *rescaled, self.covariances * np.outer(factors, factors))

    def normal_equations(self, intercept: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the means of ``x x'`` and ``x * label``. An intercept appends a 1 to ``x``."""
        products = self.covariances + np.outer(self.means, self.means)
        gram = products[:-1, :-1]
        target = products[:-1, -1]
        if not intercept:
            return gram, target
        x_means = self.means[np.newaxis, :-1]
        return np.block([[gram, x_means.T], [x_means, 1.0]]), np.append(
            target, self.means[-1]
        )

    def squared_error(self, weights: Iterable[float], intercept: float) -> float:
        """Compute the mean squared error of a linear model with the given coefficients."""
        coeffs = np.array([*weights, -1.0])
        variance = max(coeffs @ self.covariances @ coeffs, 0.0)
        return float(variance + (coeffs @ self.means + intercept) ** 2)

    def _exact_where_constant(self) -> Moments:
        """Remove floating-point error that would give a constant variable nonzero variance."""
        is_varying = self.lows < self.highs
        means = np.where(is_varying, self.means, self.lows)
        covariances = self.covariances * np.outer(is_varying, is_varying)
        return Moments(self.n, means, self.lows, self.highs, covariances)
