"""Data quality jobs that detect and correct gauge faults and bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators import daily, homogenisation, neighbourhood, quality
from rainledger.plans import common
from rainledger.sources.inputs import Inputs


def quality_screened_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how flagged values, sentinels, duplicates and incomplete years bias the history.

    Returns one row per country code and year, comparing the mean of all yearly means,
    ``raw_prcp``, with the mean of the screened complete years.
    """
    return quality.compute_screening_effect(Inputs(spark, input_dir).observations())


def stuck_gauge_runs(
    spark: SparkSession, input_dir: str, *, min_days: int = 5
) -> DataFrame:
    """Find gauges that report the same positive amount on consecutive days.

    These runs inflate a station's means. Returns one row per run with its dates, length and amount.
    """
    return quality.find_constant_value_runs(
        common.load_station_months(spark, input_dir, at_least=1), min_days
    )


def copied_station_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find months whose daily values are duplicated across station ids, double-counting a gauge.

    Returns one row per station and month in each duplicate group, identified by ``first_station``.
    To avoid false matches, only complete months with at least three wet days are compared.
    """
    return quality.find_duplicate_months(common.load_station_months(spark, input_dir))


def wet_only_station_years(
    spark: SparkSession, input_dir: str, *, min_days: int = 20
) -> DataFrame:
    """Find years in which a station reported only wet days, which inflates its mean.

    Returns one row per affected station-year with ``reported_prcp`` and ``filled_prcp``, the mean
    after zero-filling the days between observations.
    """
    return quality.find_wet_only_years(
        common.load_station_months(spark, input_dir), min_days
    )


def element_consistency_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find days whose unflagged weather elements are mutually inconsistent.

    Returns one row per station, day and ``fault``: minimum temperature above the maximum, snow
    without precipitation, or snow on a day that stayed well above freezing.
    """
    daily_weather = daily.explode_weather_days(
        common.load_weather_months(spark, input_dir)
    )
    return quality.find_inconsistent_days(
        daily.convert_to_standard_units(daily_weather)
    )


def neighbour_rain_check(
    spark: SparkSession, input_dir: str, *, min_amount: int = 500
) -> DataFrame:
    """Validate extreme daily precipitation against nearby stations to catch data entry errors.

    Returns one row per station-day with at least ``min_amount``. A value is ``suspect`` if it
    exceeds five times that day's maximum among the five nearest stations within 100 km.
    """
    station_months = common.load_station_months(spark, input_dir)
    positions = common.positions(spark, input_dir)
    return neighbourhood.check_heavy_rain(station_months, positions, min_amount)


def monthly_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing monthly totals within each station's record from its neighbours.

    Returns one row per missing month, so drought indices can use continuous series. Closer
    neighbours have higher weights, and ``estimate`` is null if no neighbour has data for the month.
    """
    station_months = common.load_station_months(spark, input_dir)
    positions = common.positions(spark, input_dir)
    return neighbourhood.fill_gaps(station_months, positions)


def station_break_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the most likely change point in each station's yearly series, e.g. a gauge relocation.

    Returns one row per station with at least eight complete years: the first year at the new level,
    the means before and after, and the ``p_value`` under the null hypothesis of no change.
    """
    return quality.detect_change_points(common.full_years(spark, input_dir))


def station_homogenisation(
    spark: SparkSession, input_dir: str, *, k: int = 8, radius_km: float = 1000.0
) -> DataFrame:
    """Correct artificial shifts in each station's monthly series, using neighbours as a reference.

    A relocated or replaced gauge could otherwise be mistaken for a trend. Returns one row per
    complete month with the measured ``total``, the ``factor`` that adjusts it to the current level
    and the ``adjusted_total``. ``is_break`` marks the first month after a shift. Neighbours are
    weighted by how closely they correlate with the station.
    """
    station_months = common.load_station_months(spark, input_dir)
    positions = common.positions(spark, input_dir)
    return homogenisation.homogenise(station_months, positions, k, radius_km)
