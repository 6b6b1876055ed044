"""Monthly means, climate normals and anomalies.

A station's *normal* for a calendar month is the mean of its totals for that month, given at least
five years. A month with a total and a normal is *rated*, and *dry* if it is below 75% of normal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rainledger.functions import dates

NORMAL_MIN_YEARS = 5
DRY_PERCENT = 75
CLIMATE_ELEMENTS = ["TMIN", "TMAX", "PRCP"]


def compute_climate_means(observations: DataFrame) -> DataFrame:
    """Compute the unscreened mean and count of each of ``CLIMATE_ELEMENTS`` per station-month."""
    element, date = F.col("element"), F.col("date")
    values = {
        name.lower(): F.when(element == name, F.col("value"))
        for name in CLIMATE_ELEMENTS
    }
    agg_exprs = {f"avg_{name}": F.avg(value) for name, value in values.items()}
    agg_exprs |= {f"n_{name}": F.count(value) for name, value in values.items()}
    return (
        observations.filter(element.isin(CLIMATE_ELEMENTS) & dates.is_valid_date(date))
        .groupBy("station", dates.to_month_index(date).alias("month"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select("station", *dates.year_month_columns(F.col("month")), *agg_exprs)
    )


def compute_normals(totals: DataFrame, min_years: int = NORMAL_MIN_YEARS) -> DataFrame:
    """Compute the normal, standard deviation and median per station and calendar month.

    ``share_of_year`` is the normal over the sum of all twelve; null if one is missing or all are 0.
    """
    station_window = Window.partitionBy("station")
    year_total = F.when(
        F.count("*").over(station_window) == 12, F.sum("normal").over(station_window)
    )
    return (
        totals.repartition("station")
        .groupBy("station", dates.calendar_month(F.col("month")).alias("mm"))
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.avg("total").alias("normal"),
            F.stddev_samp("total").alias("sd"),
            F.median("total").alias("median"),
        )
        .filter(F.col("n_years") >= min_years)
        .withColumn("share_of_year", F.try_divide("normal", year_total))
    )


def compare_to_normals(
    totals: DataFrame, baseline: Column | None = None, min_years: int = NORMAL_MIN_YEARS
) -> DataFrame:
    """Return totals that have a normal, adding ``mm``, ``normal``, ``n_years`` and ``is_dry``.

    Normals are computed from the months matching the ``baseline`` predicate (all by default).
    """
    total = F.col("total")
    baseline_total = total if baseline is None else F.when(baseline, total)
    n_years = F.col("n_years")
    baseline_sum = F.col("all_years")
    return (
        totals.withColumn("mm", dates.calendar_month(F.col("month")))
        .select(
            "*",
            F.count(baseline_total)
            .over(calendar_month_window())
            .cast("int")
            .alias("n_years"),
            F.sum(baseline_total).over(calendar_month_window()).alias("all_years"),
        )
        .filter(n_years >= min_years)
        .withColumn("normal", F.try_divide(baseline_sum, n_years))
        # Use integer arithmetic so rounding cannot mark a month exactly at the threshold as dry.
        .withColumn("is_dry", total * n_years * 100 < baseline_sum * DRY_PERCENT)
        .drop("all_years")
    )


def compute_anomalies(totals: DataFrame) -> DataFrame:
    """Compute each rated month's percent of normal and rank by station and calendar month."""
    return compare_to_normals(totals).select(
        "station",
        dates.calendar_year(F.col("month")).alias("yy"),
        "mm",
        "total",
        "normal",
        F.try_divide(100 * F.col("total"), "normal").alias("percent_of_normal"),
        "n_years",
        F.rank().over(calendar_month_window().orderBy("total")).alias("dry_rank"),
    )


def calendar_month_window() -> WindowSpec:
    """Return a window partitioned by station and calendar month ``mm``, spanning all years."""
    return Window.partitionBy("station", "mm")
