"""Station climate metrics: precipitation indices, extremes, trends and aridity. Amounts are in 0.1 mm."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates
from rainledger.functions.stats import sum_columns, sorted_array_median
from rainledger.operators import daily
from rainledger.operators.countries import with_country_code

HEAVY_DAY_AMOUNT = 100
HOT_DAY_TMAX = 300
EULER_GAMMA = 0.5772156649


def compute_annual_indices(station_months: DataFrame) -> DataFrame:
    """Compute total, wet and heavy day counts, intensity and 1- and 5-day maxima per station-year.

    A 5-day window must be consecutive, complete and within one year. Each month's array is extended
    with the first four days of the next month, so only monthly rows need to be sorted.
    """
    month, prcp = F.col("month"), F.col("prcp")
    year_window = Window.partitionBy("station", "yy").orderBy(month)
    next_amounts = F.when(
        F.lead(month).over(year_window) == month + 1,
        F.lead("amounts").over(year_window),
    )
    extended_amounts = F.concat(
        "amounts", F.coalesce(F.slice(next_amounts, 1, 4), F.array())
    )
    five_day_total = sum_columns(
        F.get("stretch", F.col("offset") + i) for i in range(5)
    )
    return (
        station_months.withColumn("yy", dates.calendar_year(month))
        .withColumn("stretch", extended_amounts.cast("array<bigint>"))
        .select(
            "station", "yy", "stretch", F.posexplode("amounts").alias("offset", "prcp")
        )
        .groupBy("station", "yy")
        .agg(
            F.count(prcp).cast("int").alias("n_days"),
            F.sum(prcp).alias("total"),
            F.count_if(daily.is_wet(prcp)).cast("int").alias("wet_days"),
            F.count_if(prcp >= HEAVY_DAY_AMOUNT).cast("int").alias("heavy_days"),
            F.avg(F.when(daily.is_wet(prcp), prcp)).alias("intensity"),
            F.max(prcp).alias("max_1day"),
            F.max(five_day_total).alias("max_5day"),
        )
    )


def compute_wet_day_percentiles(station_months: DataFrame) -> DataFrame:
    """Compute each station's exact wet-day percentiles and its share of rainfall above the 95th.

    Percentiles use the nearest-rank method. They are derived from a cumulative histogram of the
    amounts to avoid sorting each station's daily rows.
    """
    station_window = Window.partitionBy("station")
    prcp, n_days = F.col("prcp"), F.col("count")
    cumulative_days = F.col("days_so_far")
    n_wet = F.col("n_wet")
    histogram = (
        daily.explode_daily_amounts_by_station(station_months)
        .filter(daily.is_wet(prcp))
        .groupBy("station", "prcp")
        .count()
        .withColumn("days_so_far", F.sum(n_days).over(station_window.orderBy("prcp")))
        .withColumn("n_wet", F.sum(n_days).over(station_window))
    )
    is_very_wet = (cumulative_days - n_days) * 100 >= n_wet * 95
    bin_total = prcp * n_days
    return histogram.groupBy("station", "n_wet").agg(
        *(
            F.min(F.when(cumulative_days * 100 >= n_wet * p, prcp)).alias(f"p{p}")
            for p in (50, 95, 99)
        ),
        (F.sum(F.when(is_very_wet, bin_total).otherwise(0)) / F.sum(bin_total)).alias(
            "very_wet_share"
        ),
    )


def find_record_highs(station_months: DataFrame, min_days: int = 365) -> DataFrame:
    """Find the daily maximum and its earliest date for stations with at least ``min_days`` of data."""
    month = F.col("month")
    monthly_max = F.col("largest")
    peak_date = dates.date_from_month_index(
        month, F.array_position("amounts", monthly_max).cast("int")
    )
    return (
        station_months.groupBy("station")
        .agg(
            F.sum("n_days").alias("n_days"),
            F.max(monthly_max).alias("record_prcp"),
            F.max_by(peak_date, F.struct(monthly_max, -month)).alias("record_day"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("n_days")
    )


def estimate_return_levels(
    full_years: DataFrame,
    return_periods: Sequence[int] = (10, 50, 100),
    min_years: int = 8,
) -> DataFrame:
    """Estimate daily precipitation return levels from a Gumbel fit to the annual maxima."""

    def return_level(years: int) -> Column:
        frequency_factor = (
            -math.sqrt(6) / math.pi * (EULER_GAMMA + math.log(-math.log1p(-1 / years)))
        )
        return F.col("mean_max") + frequency_factor * F.col("sd_max")

    return (
        full_years.groupBy("station")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.avg("max_prcp").alias("mean_max"),
            F.stddev_samp("max_prcp").alias("sd_max"),
        )
        .filter(F.col("n_years") >= min_years)
        .withColumns(
            {f"level_{years}": return_level(years) for years in return_periods}
        )
    )


def compute_trends(full_years: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute each station's least-squares slope, Theil-Sen slope and Mann-Kendall statistic.

    The last two use all pairs of a station's years. The number of years is bounded, so the pairs
    are built in an array within one row per station instead of as separate rows.
    """
    series = F.col("series")

    def pairwise_slopes(later: Column, n_earlier: Column) -> Column:
        return F.transform(
            F.slice(series, 1, n_earlier),
            lambda earlier: (later.avg_prcp - earlier.avg_prcp)
            / (later.yy - earlier.yy),
        )

    return (
        full_years.groupBy("station")
        .agg(
            F.sort_array(F.collect_list(F.struct("yy", "avg_prcp"))).alias("series"),
            F.regr_slope("avg_prcp", "yy").alias("slope"),
        )
        .filter(F.size(series) >= min_years)
        .withColumn(
            "slopes", F.sort_array(F.flatten(F.transform(series, pairwise_slopes)))
        )
        .select(
            "station",
            F.size(series).alias("n_years"),
            "slope",
            sorted_array_median(F.col("slopes")).alias("median_slope"),
            F.aggregate("slopes", F.lit(0.0), lambda acc, slope: acc + F.signum(slope))
            .cast("bigint")
            .alias("s_stat"),
        )
    )


def rank_driest_and_wettest(full_years: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the driest and wettest stations per country code and year, breaking ties by lowest ID.

    Spark applies the rank limit within each task before the shuffle, so even a large country
    shuffles only a few rows per task.
    """
    side, mean = F.col("side"), F.col("avg_prcp")
    rank_window = Window.partitionBy("code", "yy", "side").orderBy(
        F.when(side == "driest", mean).otherwise(-mean), "station"
    )
    return (
        with_country_code(full_years)
        .withColumn("side", F.explode(F.lit(["driest", "wettest"])))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("code", "yy", "side", "place", "station", "avg_prcp")
    )


def compute_aridity_index(
    weather_days: DataFrame, min_days: int = daily.FULL_YEAR_DAYS
) -> DataFrame:
    """Compute the De Martonne aridity index, ``rain_mm / (temp_c + 10)``, per station and year.

    Only days with non-null ``prcp``, ``tmax`` and ``tmin`` are included. The index is null when the
    mean temperature is -10 degrees Celsius or lower.
    """
    prcp = F.col("prcp")
    tmax = F.col("tmax")
    tmin = F.col("tmin")
    rain_mm = F.sum(prcp) / 10
    temp_c = F.sum(tmax.cast("bigint") + tmin) / (20 * F.count("*"))
    is_hot_and_dry = (tmax >= HOT_DAY_TMAX) & ~daily.is_wet(prcp)
    return (
        weather_days.dropna(subset=["prcp", "tmax", "tmin"])
        .groupBy("station", F.year("day").alias("yy"))
        .agg(
            F.count("*").cast("int").alias("n_days"),
            rain_mm.alias("rain_mm"),
            temp_c.alias("temp_c"),
            F.when(temp_c > -10, F.try_divide(rain_mm, temp_c + 10)).alias("aridity"),
            F.count_if(is_hot_and_dry).cast("int").alias("hot_dry_days"),
        )
        .filter(F.col("n_days") >= min_days)
    )
