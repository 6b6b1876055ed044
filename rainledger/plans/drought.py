"""Jobs that detect and measure droughts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.models import patterns
from rainledger.operators import drought, evaporation, monthly, water_balance
from rainledger.plans import common
from rainledger.sources.inputs import Inputs
from rainledger.sources.outputs import Outputs


def monthly_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute and rank each station-month's rainfall as a percentage of normal.

    Returns one row per complete month that has a normal. ``dry_rank`` is 1 for the driest
    occurrence of that calendar month on record.
    """
    return monthly.compute_anomalies(common.month_totals(spark, input_dir))


def dry_spells(spark: SparkSession, input_dir: str, *, min_days: int = 15) -> DataFrame:
    """Find long runs of consecutive dry days at each station.

    Returns one row per run of at least ``min_days`` days below 1 mm. If ``ended_by_rain`` is false,
    the spell was truncated by missing data and may have been longer.
    """
    return drought.find_dry_spells(
        common.load_station_months(spark, input_dir), min_days
    )


def driest_90_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the driest rolling 90-day window per station and year.

    Returns one row per station and year in which a complete 90-day window ends, with the total and
    end date of the driest window and the mean total across all windows.
    """
    return drought.find_driest_periods(
        common.load_station_months(spark, input_dir), length=90
    )


def standardized_precipitation_index(
    spark: SparkSession, input_dir: str, *, months: int = 3
) -> DataFrame:
    """Compute the Standardized Precipitation Index (SPI), which is comparable across climates.

    Returns one row per station and month, comparing rainfall over the trailing ``months`` months
    with other years. ``spi`` is in standard deviations: below -1 indicates drought, and below -2
    extreme drought.
    """
    return drought.compute_spi(common.month_totals(spark, input_dir), months)


def precipitation_evaporation_index(
    spark: SparkSession, input_dir: str, *, months: int = 3, min_years: int = 5
) -> DataFrame:
    """Compute the precipitation-evapotranspiration index (SPEI), which accounts for warming.

    Covers stations with coordinates and at least ``min_years`` years of rainfall and temperature
    data for every calendar month. Each month is compared with at least that many others.
    ``balance_mm`` is rainfall minus potential evapotranspiration over the trailing ``months``
    months, and ``spei`` uses the same scale as ``spi``.
    """
    rain_and_pet = _load_rain_and_pet(spark, input_dir, min_years)
    return drought.compute_spei(rain_and_pet, months, min_years + 1)


def drought_events(
    spark: SparkSession, input_dir: str, *, min_months: int = 3
) -> DataFrame:
    """List each station's drought events with their start, end, duration and rainfall deficit.

    Returns one row per run of at least ``min_months`` months below 75% of normal. Months are
    formatted as ``yyyyMM``.
    """
    return drought.find_drought_events(
        common.month_totals(spark, input_dir), min_months
    )


def drought_recovery_odds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the rainfall needed to end each drought within three months, and its probability.

    Returns one row per station and three-month window below 75% of normal. ``needed`` is the
    window's ``deficit`` plus the normal for the next three months, and ``odds`` is the fraction of
    years in which those months reached that amount. Both are null with fewer than five such years
    of data to compare.
    """
    return drought.compute_recovery_probability(common.month_totals(spark, input_dir))


def drought_pattern_modes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    modes: int = 3,
    overwrite: bool = False,
) -> DataFrame:
    """Find the leading global modes of rainfall anomalies, showing where droughts are correlated.

    Returns one row per ``mode`` and 2.5-degree cell, with the cell's ``loading`` and the mode's
    ``explained`` variance ratio. Monthly mode amplitudes are written to ``strengths``.
    """
    outputs = Outputs(spark, output_dir, overwrite, ["strengths"])
    totals = common.month_totals(spark, input_dir)
    positions = common.positions(spark, input_dir)
    loadings, strengths = patterns.compute_leading_patterns(totals, positions, modes)
    outputs.table("strengths", strengths)
    return loadings


def country_drought_extent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the monthly share of each country's stations that are in drought.

    Returns one row per country and month. A station is included if the month is complete and has a
    normal, and counts as dry if its rainfall is below 75% of that normal.
    """
    countries = Inputs(spark, input_dir).countries()
    return drought.compute_country_extent(
        common.month_totals(spark, input_dir), countries
    )


def drought_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find drought regions connected in space and time, with their duration and extent.

    Returns one row per connected component of dry 2.5-degree cells adjacent in space or time,
    regardless of borders. Each region is identified by its first month and first cell.
    """
    totals = common.month_totals(spark, input_dir)
    return drought.find_drought_regions(totals, common.positions(spark, input_dir))


def soil_moisture_drought_index(
    spark: SparkSession,
    input_dir: str,
    *,
    capacity_mm: float = 150.0,
    min_years: int = 5,
) -> DataFrame:
    """Compute a self-calibrating Palmer drought index from the monthly soil water balance.

    Covers stations with coordinates and at least ``min_years`` years of rainfall and temperature
    data for every calendar month. Lower values include more stations but weaken the calibration.
    Returns one row per station and month with rainfall, potential evapotranspiration, soil
    moisture, the monthly anomaly ``z_index`` and the cumulative ``drought_index``, where -4
    indicates extreme drought in any climate.
    """
    return water_balance.drought_index(
        _load_rain_and_pet(spark, input_dir, min_years), capacity_mm
    )


def _load_rain_and_pet(
    spark: SparkSession, input_dir: str, min_years: int
) -> DataFrame:
    weather = common.load_weather_months(spark, input_dir)
    positions = common.positions(spark, input_dir)
    return evaporation.compute_rain_and_pet(weather, positions, min_years)
