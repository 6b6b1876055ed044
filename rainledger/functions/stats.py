"""Statistical column expressions.

Spark SQL has no distribution functions, but it ships with Apache Commons Math, whose static
methods can be called through ``reflect`` without leaving the JVM.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty. Elements must be non-null."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.try_divide(total, F.array_size(values))


def sorted_array_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values for even lengths."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def gamma_cdf(value: Column, shape: Column, scale: Column) -> Column:
    """Evaluate the gamma cumulative distribution function (CDF) at ``value``."""
    return _call_special_function("Gamma", "regularizedGammaP", shape, value / scale)


def logistic_cdf(
    value: Column, mean: Column, l_scale: Column, l_skew: Column
) -> Column:
    """Evaluate the CDF of the generalised logistic distribution with the given L-moments."""
    standardised = (value - mean) / l_scale
    angle = math.pi * l_skew
    log_arg = (1 + l_skew * standardised) * angle / F.sin(angle)
    # With non-zero skew the support is bounded on one side; outside it, odds are zero or infinite.
    log_odds = (
        F.when(F.abs(l_skew) < 1e-9, standardised)
        .when(log_arg > 0, F.log(log_arg) / l_skew)
        .otherwise(-l_skew * math.inf)
    )
    return 1 / (1 + F.exp(-log_odds))


def normal_quantile(probability: Column) -> Column:
    """Evaluate the inverse standard normal CDF. The result is infinite at 0 and 1."""
    return math.sqrt(2) * _call_special_function(
        "Erf", "erfInv", 2 * clamp(probability, 0.0, 1.0) - 1
    )


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    qualified_name = F.lit(f"{SPECIAL_FUNCTIONS_PACKAGE}.{class_name}")
    return F.reflect(qualified_name, F.lit(method), *args).cast("double")
