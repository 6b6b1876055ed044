"""Monthly precipitation and potential evapotranspiration (PET). Depths are in millimetres."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates
from rainledger.functions.stats import sum_columns, clamp, array_mean
from rainledger.operators import monthly
from rainledger.operators.stations import attach_coordinates

MAX_MISSING_RAIN_DAYS = 3
MIN_TEMPERATURE_DAYS = 20

# Polynomial coefficients, lowest power first: the Thornthwaite (1948) exponent as a function of the
# heat index, and PET as a function of temperature at or above 26.5 °C (Willmott et al. 1985).
EXPONENT_POLYNOMIAL = (0.49239, 1.792e-2, -7.71e-5, 6.75e-7)
HOT_POLYNOMIAL = (-415.85, 32.24, -0.43)
HOT_THRESHOLD_C = 26.5


def compute_rain_and_pet(
    weather_months: DataFrame,
    coordinates: DataFrame,
    min_years: int = monthly.NORMAL_MIN_YEARS,
) -> DataFrame:
    """Compute ``rain_mm`` and ``pet_mm`` per ``station``, ``month`` and ``mm``.

    A month may have up to three missing precipitation days, which are imputed with its daily mean,
    and needs at least twenty days with both ``tmax`` and ``tmin``. A station needs ``min_years``
    years of qualifying data for every calendar month.
    """
    observed_prcp = F.array_compact("prcp")
    daily_mean_temps = F.zip_with(
        "tmax", "tmin", lambda tmax, tmin: tmax / 20 + tmin / 20
    )
    has_enough_days = (
        F.array_size("prcp") - F.array_size(observed_prcp) <= MAX_MISSING_RAIN_DAYS
    ) & (F.array_size("midpoints") >= MIN_TEMPERATURE_DAYS)
    valid_months = (
        weather_months.withColumn("midpoints", F.array_compact(daily_mean_temps))
        .filter(has_enough_days)
        .select(
            "station",
            "month",
            dates.calendar_month(F.col("month")).alias("mm"),
            (array_mean(observed_prcp) * F.array_size("prcp") / 10).alias("rain_mm"),
            array_mean(F.col("midpoints")).alias("temp_c"),
        )
    )

    station_window = Window.partitionBy("station")
    month_window = monthly.calendar_month_window()
    monthly_heat_index = F.pow(
        F.greatest(F.avg("temp_c").over(month_window), F.lit(0.0)) / 5, 1.514
    )
    has_all_months = F.size(F.collect_set("mm").over(station_window)) == 12
    pet = thornthwaite_pet(
        F.col("temp_c"), F.col("heat_index"), F.col("latitude"), F.col("month")
    )
    return (
        attach_coordinates(valid_months, coordinates)
        .repartition("station")
        .withColumns(
            {
                "n_years": F.count("*").over(month_window),
                "month_heat": monthly_heat_index,
            }
        )
        .filter(F.col("n_years") >= min_years)
        .withColumn(
            "heat_index",
            F.sum(F.col("month_heat") / F.col("n_years")).over(station_window),
        )
        .withColumn("has_all_seasons", has_all_months)
        .filter("has_all_seasons")
        .withColumn("pet_mm", pet)
        .select("station", "month", "mm", "rain_mm", "pet_mm")
    )


def thornthwaite_pet(
    temp_c: Column, heat_index: Column, latitude: Column, month: Column
) -> Column:
    """Estimate monthly potential evapotranspiration from mean temperature and day length."""
    # Very cold stations have a heat index near 0, where the formula diverges, so floor it at 1.
    clamped_heat_index = F.greatest(heat_index, F.lit(1.0))
    unadjusted_pet = (
        F.when(temp_c <= 0, 0.0)
        .when(
            temp_c < HOT_THRESHOLD_C,
            16
            * F.pow(
                10 * temp_c / clamped_heat_index,
                _evaluate_polynomial(EXPONENT_POLYNOMIAL, clamped_heat_index),
            ),
        )
        .otherwise(F.greatest(_evaluate_polynomial(HOT_POLYNOMIAL, temp_c), F.lit(0.0)))
    )
    return (
        unadjusted_pet
        * daylight_hours(latitude, month)
        / 12
        * dates.days_in_month(month)
        / 30
    )


def daylight_hours(latitude: Column, month: Column) -> Column:
    """Return the mid-month day length in hours, which is 0 in polar night and 24 in polar day."""
    day_of_year = F.dayofyear(dates.month_start(month)) + 14
    declination = 0.409 * F.sin(2 * math.pi * day_of_year / 365 - 1.39)
    return (
        24
        / math.pi
        * F.acos(clamp(-F.tan(F.radians(latitude)) * F.tan(declination), -1.0, 1.0))
    )


def _evaluate_polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
    return sum_columns(
        coefficient * x**power for power, coefficient in enumerate(coefficients)
    )
