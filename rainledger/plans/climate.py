"""Jobs that compute per-station climate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import climate, daily, monthly, seasons
from rainledger.plans import common
from rainledger.sources.inputs import Inputs


def monthly_climate_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average each station's minimum and maximum temperature and precipitation per month.

    Returns one row per station, year and month. As with the yearly means, no quality filtering is
    applied.
    """
    return monthly.compute_climate_means(Inputs(spark, input_dir).observations())


def monthly_normals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's monthly rainfall normals, used as the drought baseline.

    Returns one row per station and calendar month with at least five totals, giving their mean,
    spread and median, and the month's share of annual rainfall.
    """
    return monthly.compute_normals(common.month_totals(spark, input_dir))


def annual_rain_indices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute standard annual rainfall indices per station, including totals and extremes.

    Returns one row per station and year. The thresholds are 1 mm for a wet day and 10 mm for a
    heavy rain day; ``intensity`` is the mean wet-day rainfall.
    """
    return climate.compute_annual_indices(common.load_station_months(spark, input_dir))


def wet_day_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's exact wet-day percentiles and share of rain on very wet days.

    Returns one row per station, over its full record. A very wet day exceeds the 95th percentile.
    """
    station_months = common.load_station_months(
        spark, input_dir, at_least=daily.WET_DAY_AMOUNT
    )
    return climate.compute_wet_day_percentiles(station_months)


def rain_return_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each station's 10-, 50- and 100-year return levels for daily rainfall.

    Returns one row per station with at least eight full years, based on its annual maxima.
    """
    return climate.estimate_return_levels(common.full_years(spark, input_dir))


def rainy_season_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each station's rainy season start and end dates, to identify late or short seasons.

    Returns one row per station and complete water year, which starts in the station's driest
    calendar month. The season starts when cumulative rainfall reaches 15% of that year's total and
    ends at 85%.
    """
    return seasons.compute_rainy_seasons(common.load_station_months(spark, input_dir))


def rain_persistence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the probability of rain after dry and wet days, per station and calendar month.

    Stations with the same total rainfall can have very different dry spells. Each transition
    probability is reported with its sample size in days.
    """
    return seasons.compute_transition_probabilities(
        common.load_station_months(spark, input_dir)
    )


def station_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's rainfall trend, including estimates that are robust to outliers.

    Returns one row per station with at least five full years. Slopes are in 0.1 mm/day per year;
    ``s_stat`` is the Mann-Kendall S statistic (increasing minus decreasing pairs of years).
    """
    return climate.compute_trends(common.full_years(spark, input_dir))


def driest_wettest_stations(
    spark: SparkSession, input_dir: str, *, places: int = 3
) -> DataFrame:
    """Rank the driest and wettest stations per country code and year.

    Only full years are ranked. Returns one row per code, year, ``side`` and ``place``.
    """
    return climate.rank_driest_and_wettest(common.full_years(spark, input_dir), places)


def aridity_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a yearly aridity index from rainfall and temperature, and count hot, dry days.

    Returns one row per station and year with at least 330 days of rainfall and minimum and maximum
    temperature data. Lower values are more arid. A hot day reaches at least 30 degrees Celsius.
    """
    return climate.compute_aridity_index(
        daily.explode_weather_days(common.load_weather_months(spark, input_dir))
    )
