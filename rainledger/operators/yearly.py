"""Yearly means of raw observations.

No quality filtering is applied: duplicate, flagged and negative values are all included, and dates
are not validated. The history and the forecast are defined on these means. For one quality-filtered
value per day, see :mod:`rainledger.operators.daily`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions import dates

PRECIPITATION = "PRCP"


def with_year(observations: DataFrame) -> DataFrame:
    """Add the year column ``yy``, derived from ``date``."""
    return observations.withColumn("yy", dates.year_of(F.col("date")))


def select_element(observations: DataFrame, element: str = PRECIPITATION) -> DataFrame:
    """Filter to rows that match ``element`` exactly."""
    return observations.filter(F.col("element") == element)


def select_years(observations: DataFrame, years: Iterable[int]) -> DataFrame:
    """Filter to the given years. The enclosing date range is pushed down to the file scan."""
    years = sorted(set(years))
    if not years:
        return observations.filter(F.lit(False))
    date = F.col("date")
    in_range = date.between(years[0] * 10_000, years[-1] * 10_000 + 9_999)
    return observations.filter(in_range & dates.year_of(date).isin(years))


def select_precipitation(observations: DataFrame) -> DataFrame:
    """Return precipitation rows as ``station``, ``date``, ``yy`` and ``prcp`` (0.1 mm)."""
    precipitation = with_year(select_element(observations))
    return precipitation.select("station", "date", "yy", F.col("value").alias("prcp"))


def compute_yearly_means(
    observations: DataFrame, digits: int | None = None
) -> DataFrame:
    """Compute mean precipitation and the non-null count ``n_values`` per ``station`` and ``yy``.

    ``avg_prcp`` is null if all of a year's values are null. If ``digits`` is set, the mean is
    rounded to that many decimal places, with ties away from zero.
    """
    mean = F.avg("prcp") if digits is None else F.round(F.avg("prcp"), digits)
    return (
        select_precipitation(observations)
        .groupBy("station", "yy")
        .agg(F.count("prcp").alias("n_values"), mean.alias("avg_prcp"))
    )


def known_means(means: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``avg_prcp``."""
    return means.filter(F.col("avg_prcp").isNotNull())
