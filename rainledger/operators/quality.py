"""Detect unflagged errors: stuck gauges, duplicates, wet-only years, inconsistencies and shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates, day_sets
from rainledger.operators import daily, packing, yearly
from rainledger.operators.countries import with_country_code
from rainledger.operators.runs import find_day_runs
from rainledger.sources.storage import materialise

MEASURABLE_SNOW_MM = 10
MAX_SNOW_TEMPERATURE_C = 7


def compute_screening_effect(observations: DataFrame) -> DataFrame:
    """Compare the average unscreened and screened full-year means per country code and year.

    Both use a single scan, which sums all reports and derives daily amounts from the usable ones.
    """
    reports = yearly.with_year(yearly.select_element(observations)).withColumn(
        "amount", F.when(daily.is_usable_rain(), F.col("value"))
    )
    known_days = day_sets.collect_days(
        F.when(F.col("amount").isNotNull(), F.col("day"))
    )
    months = packing.group_by_month(
        reports.dropna(subset="value"), "station", "yy"
    ).agg(
        F.count("*").alias("n_values"),
        F.sum("value").alias("value_sum"),
        F.bit_count(known_days).alias("n_days"),
        packing.sum_over_days("max(amount)").alias("total"),
    )
    n_days = F.sum("n_days")
    years = months.groupBy("station", "yy").agg(
        (F.sum("value_sum") / F.sum("n_values")).alias("raw"),
        F.when(n_days >= daily.FULL_YEAR_DAYS, F.sum("total") / n_days).alias(
            "screened"
        ),
    )
    return (
        with_country_code(years)
        .groupBy("code", "yy")
        .agg(
            F.count("raw").alias("n_raw"),
            F.avg("raw").alias("raw_prcp"),
            F.count("screened").alias("n_screened"),
            F.avg("screened").alias("screened_prcp"),
        )
    )


def find_constant_value_runs(months: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of consecutive days on which a station reports the same positive amount.

    A day can only be part of a run if it matches an adjacent day or falls on a month boundary.
    All other days are filtered out before the shuffle and sort.
    """
    if min_days < 2:
        raise ValueError("A stuck gauge takes at least two days to show")
    offset, prcp = F.col("offset"), F.col("prcp")
    is_repeated = prcp.isin(F.get("amounts", offset - 1), F.get("amounts", offset + 1))
    candidates = (
        months.select("*", F.posexplode("amounts").alias("offset", "prcp"))
        .filter((prcp > 0) & (is_repeated | offset.isin(0, F.size("amounts") - 1)))
        .withColumn("day", dates.date_from_month_index(F.col("month"), offset + 1))
    )
    runs = find_day_runs(candidates, "station", "prcp").filter(
        F.col("n_days") >= min_days
    )
    return runs.select("station", "first_day", "last_day", "n_days", "prcp")


def find_duplicate_months(months: DataFrame, min_rainy_days: int = 3) -> DataFrame:
    """Find complete station-months whose daily amounts are identical to another station's.

    Each duplicate group is identified by its smallest station ID. Grouping directly on the amounts
    avoids both pairwise comparisons and hash collisions.
    """
    rainy_days = F.size(F.array_remove("amounts", 0))
    rainy_months = daily.filter_complete_months(months).filter(
        rainy_days >= min_rainy_days
    )
    candidates = materialise(
        rainy_months.select("station", "month", "total", "amounts")
    )
    duplicate_groups = materialise(
        candidates.groupBy("month", "total", "amounts")
        .agg(F.min("station").alias("first_station"), F.count("*").alias("n_stations"))
        .filter(F.col("n_stations") > 1)
    )
    return candidates.join(duplicate_groups, ["month", "total", "amounts"]).select(
        "station",
        *dates.year_month_columns(F.col("month")),
        "first_station",
        "n_stations",
        "total",
    )


def find_wet_only_years(
    months: DataFrame, min_days: int = 20, max_coverage: float = 0.8
) -> DataFrame:
    """Find station-years that omit days without rain, with their reported and zero-filled means.

    Such a year has no zero amounts and covers at most ``max_coverage`` of the ``span_days`` from
    its first observation to its last. ``filled_prcp`` is its mean with missing days set to zero.
    """
    month = F.col("month")
    known_days = F.col("known_days")
    first_day = F.min(dates.date_from_month_index(month, day_sets.first(known_days)))
    last_day = F.max(dates.date_from_month_index(month, day_sets.last(known_days)))
    n_days = F.sum("n_days")
    span_days = F.datediff(last_day, first_day) + 1
    is_sparse = n_days.between(min_days, max_coverage * span_days)
    return (
        months.groupBy("station", dates.calendar_year(month).alias("yy"))
        .agg(
            n_days.cast("int").alias("n_days"),
            span_days.alias("span_days"),
            (F.sum("total") / n_days).alias("reported_prcp"),
            (F.sum("total") / span_days).alias("filled_prcp"),
            (is_sparse & (F.min(F.array_min("amounts")) > 0)).alias("is_wet_only"),
        )
        .filter("is_wet_only")
        .drop("is_wet_only")
    )


def find_inconsistent_days(days: DataFrame) -> DataFrame:
    """Check daily weather (mm, Celsius) for conflicting elements, returning a row per ``fault``."""
    snow, tmin = F.col("snow_mm"), F.col("tmin_c")
    fault_conditions = {
        "low_above_high": tmin > F.col("tmax_c"),
        "snow_without_precipitation": (snow >= MEASURABLE_SNOW_MM)
        & (F.col("prcp_mm") == 0),
        "snow_on_a_warm_day": (snow > 0) & (tmin >= MAX_SNOW_TEMPERATURE_C),
    }
    fault_names = F.array(
        *(F.when(condition, name) for name, condition in fault_conditions.items())
    )
    inconsistent_days = days.filter(F.greatest(*fault_conditions.values()))
    return inconsistent_days.withColumn("fault", F.explode(fault_names)).dropna(
        subset="fault"
    )


def detect_change_points(full_years: DataFrame, min_years: int = 8) -> DataFrame:
    """Find each station's most likely change point in annual rainfall using Pettitt's test (1979).

    A split's statistic is the count of increasing minus decreasing pairs of years across it. Moving
    a year across changes it by the count of wetter minus drier years, so a cumulative sum over
    ranks avoids pairwise comparisons. Ties are broken by the earliest split.
    """
    station_window = Window.partitionBy("station")
    rank_window = station_window.orderBy("avg_prcp")
    time_window = station_window.orderBy("yy")
    following_window = time_window.rowsBetween(1, Window.unboundedFollowing)
    n, k = F.col("n_years"), F.col("k_stat")
    n_above = n - F.count("*").over(rank_window)
    n_below = F.rank().over(rank_window) - 1
    splits = (
        full_years.withColumn("n_years", F.count("*").over(station_window))
        .filter(n >= min_years)
        .withColumn("balance", n_above - n_below)
        .select(
            "station",
            n.cast("int").alias("n_years"),
            F.lead("yy").over(time_window).alias("break_year"),
            F.abs(F.sum("balance").over(time_window)).alias("k_stat"),
            F.avg("avg_prcp").over(time_window).alias("mean_before"),
            F.avg("avg_prcp").over(following_window).alias("mean_after"),
        )
        .dropna(subset="break_year")
    )
    split_rank = F.row_number().over(station_window.orderBy(k.desc(), "break_year"))
    return (
        splits.withColumn("place", split_rank)
        .filter(F.col("place") == 1)
        .withColumn(
            "p_value", F.least(2 * F.exp(-6 * k**2 / (n**3 + n**2)), F.lit(1.0))
        )
        .drop("place")
    )
