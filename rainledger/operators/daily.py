"""Quality-filtered daily values used by all climate and drought metrics.

A station's *amount* for a valid date is its maximum non-negative, unflagged precipitation value, in
0.1 mm. A day with no such value is treated as missing, not zero.

Observations are aggregated directly to one row per station and month (see
:mod:`rainledger.operators.packing`). This leaves at most one value per station and calendar day,
which bounds the size of every window partitioned by station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions import dates, day_sets
from rainledger.operators import packing
from rainledger.operators.yearly import PRECIPITATION

WET_DAY_AMOUNT = 10
FULL_YEAR_DAYS = 330
MISSING_VALUE = -9999
DEPTH_ELEMENTS = [PRECIPITATION, "SNOW"]
TEMPERATURE_ELEMENTS = ["TMAX", "TMIN"]
WEATHER_ELEMENTS = DEPTH_ELEMENTS + TEMPERATURE_ELEMENTS


def is_usable_rain() -> Column:
    """Return whether an observation is unflagged, non-negative precipitation on a valid date."""
    is_valid_value = F.col("qflag").isNull() & (F.col("value") >= 0)
    return (
        (F.col("element") == PRECIPITATION)
        & is_valid_value
        & dates.is_valid_date(F.col("date"))
    )


def is_wet(amount: Column) -> Column:
    """Return whether a daily amount is at least 1 mm."""
    return amount >= WET_DAY_AMOUNT


def build_station_months(observations: DataFrame, min_amount: int = 0) -> DataFrame:
    """Aggregate usable precipitation to one row per ``station`` and ``month`` index.

    ``amounts`` has one element per day of the month, null for missing days, and is summarised by
    ``n_days``, ``total`` and ``largest``. ``known_days`` and ``wet_days`` are day bitmasks. Spark
    prunes unused columns. Set ``min_amount`` to filter out smaller amounts during the scan when a
    metric does not need them.
    """
    day, value = F.col("day"), F.col("value")
    return (
        packing.group_by_month(
            observations.filter(is_usable_rain() & (value >= min_amount)), "station"
        )
        .agg(
            _month_index().alias("month"),
            _max_per_day().alias("amounts"),
            F.bit_count(day_sets.collect_days(day)).alias("n_days"),
            packing.sum_over_days("max(value)").alias("total"),
            F.max(value).alias("largest"),
            day_sets.collect_days(day).alias("known_days"),
            day_sets.collect_days(F.when(is_wet(value), day)).alias("wet_days"),
        )
        .drop("base")
    )


def explode_daily_amounts(station_months: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode to ``station``, ``day``, ``prcp`` and ``extra_columns``, dropping missing days."""
    return (
        station_months.withColumn("first_day", dates.month_start(F.col("month")))
        .select(
            "station",
            "first_day",
            *extra_columns,
            F.posexplode("amounts").alias("offset", "prcp"),
        )
        .filter(F.col("prcp").isNotNull())
        .select(
            "station",
            F.date_add("first_day", "offset").alias("day"),
            "prcp",
            *extra_columns,
        )
    )


def explode_daily_amounts_by_station(
    station_months: DataFrame, *extra_columns: str
) -> DataFrame:
    """Repartition by station before :func:`explode_daily_amounts` to avoid shuffling daily rows."""
    partitioned = station_months.select(
        "station", "month", "amounts", *extra_columns
    ).repartition("station")
    return explode_daily_amounts(
        partitioned.sortWithinPartitions("station", "month"), *extra_columns
    )


def count_days_per_station(station_months: DataFrame) -> DataFrame:
    """Count the non-missing days per ``station`` as ``n_days``."""
    return station_months.groupBy("station").agg(
        F.sum("n_days").cast("int").alias("n_days")
    )


def filter_complete_months(station_months: DataFrame) -> DataFrame:
    """Keep only station-months with no missing days."""
    return station_months.filter(F.col("n_days") == dates.days_in_month(F.col("month")))


def month_totals(station_months: DataFrame) -> DataFrame:
    """Return ``station``, ``month`` and ``total`` for months with no missing days."""
    return filter_complete_months(station_months).select("station", "month", "total")


def full_years(station_months: DataFrame, min_days: int = FULL_YEAR_DAYS) -> DataFrame:
    """Compute ``avg_prcp`` and ``max_prcp`` for station-years with at least ``min_days`` of data."""
    return (
        station_months.groupBy(
            "station", dates.calendar_year(F.col("month")).alias("yy")
        )
        .agg(
            F.sum("n_days").alias("n_days"),
            (F.sum("total") / F.sum("n_days")).alias("avg_prcp"),
            F.max("largest").alias("max_prcp"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def build_element_months(observations: DataFrame) -> DataFrame:
    """Build a ``days`` array per ``station``, ``month`` and element in ``WEATHER_ELEMENTS``.

    Each day is deduplicated to its maximum usable value, or its minimum for ``TMIN``.
    """
    element, value = F.col("element"), F.col("value")
    is_valid_value = (element.isin(DEPTH_ELEMENTS) & (value >= 0)) | (
        element.isin(TEMPERATURE_ELEMENTS) & (value != MISSING_VALUE)
    )
    is_usable = (
        is_valid_value & F.col("qflag").isNull() & dates.is_valid_date(F.col("date"))
    )
    # Inverting the bits reverses the order without overflow, so max() also finds the minimum TMIN.
    xor_mask = "if(element = 'TMIN', -1, 0)"
    encoded = observations.filter(is_usable).withColumn(
        "value", F.expr(f"{xor_mask} ^ value")
    )
    return (
        packing.group_by_month(encoded, "station", "element")
        .agg(
            _month_index().alias("month"),
            _max_per_day(f"{xor_mask} ^ max(value)").alias("days"),
        )
        .drop("base")
    )


def pivot_weather_months(element_months: DataFrame) -> DataFrame:
    """Pivot per-element rows into the array columns ``prcp``, ``snow``, ``tmax`` and ``tmin``."""
    group_keys = [
        name for name in element_months.columns if name not in ("element", "days")
    ]
    pivot_columns = (
        F.first(F.when(F.col("element") == name, F.col("days")), True).alias(
            name.lower()
        )
        for name in WEATHER_ELEMENTS
    )
    return element_months.groupBy(*group_keys).agg(*pivot_columns)


def explode_weather_days(weather_months: DataFrame) -> DataFrame:
    """Explode monthly arrays to one row per ``station`` and ``day``, dropping all-null days."""
    daily_values = {
        name: F.get(name, "offset") for name in map(str.lower, WEATHER_ELEMENTS)
    }
    return (
        weather_months.withColumn("first_day", dates.month_start(F.col("month")))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(packing.DAY_SLOTS - 1)))
        )
        .withColumns(daily_values | {"day": F.date_add("first_day", "offset")})
        .filter(F.coalesce(*daily_values).isNotNull())
        .drop("month", "first_day", "offset")
    )


def convert_to_standard_units(weather_days: DataFrame) -> DataFrame:
    """Convert tenths to millimetres and degrees Celsius, and rename ``day`` to ``obs_date``."""
    converted = {
        "obs_date": F.col("day"),
        "prcp_mm": F.col("prcp") / 10,
        "snow_mm": F.col("snow"),
        "tmax_c": F.col("tmax") / 10,
        "tmin_c": F.col("tmin") / 10,
    }
    return weather_days.withColumns(converted).drop(
        "day", *map(str.lower, WEATHER_ELEMENTS)
    )


def _month_index() -> Column:
    return dates.to_month_index(F.col("base"))


def _max_per_day(agg_expr: str = "max(value)") -> Column:
    return F.slice(
        packing.aggregate_per_day(agg_expr), 1, dates.days_in_month(_month_index())
    )
