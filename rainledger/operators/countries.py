"""Country-level aggregations of station values.

A station matches every country entry whose code equals the first two characters of its ID.
Duplicate entries each add weight, and unmatched stations are dropped. Values are always aggregated
by code before joining the country table, so a country with many stations does not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.keys import country_code
from rainledger.operators.yearly import known_means
from rainledger.sources.storage import materialise

NAME_COLUMNS = {"full": "country", "first_token": "first_token"}
ROLLUP_LABEL = "all"


def with_country_code(df: DataFrame) -> DataFrame:
    """Add a country ``code`` column derived from ``station``."""
    return df.withColumn("code", country_code(F.col("station")))


def attach_country(
    per_code: DataFrame, countries: DataFrame, names: str = "full"
) -> DataFrame:
    """Join on ``code`` to add each distinct ``country`` name and its entry count, ``n_entries``.

    ``names="first_token"`` uses only the first word of each name, which may merge countries.
    """
    if names not in NAME_COLUMNS:
        raise ValueError(f"names must be one of {sorted(NAME_COLUMNS)}, not {names!r}")
    grouped_countries = countries.groupBy(
        "code", F.col(NAME_COLUMNS[names]).alias("country")
    )
    return per_code.join(grouped_countries.agg(F.count("*").alias("n_entries")), "code")


def compute_country_means(
    station_values: DataFrame,
    countries: DataFrame,
    value_column: str = "avg_prcp",
    by: Sequence[str] = (),
    names: str = "full",
) -> DataFrame:
    """Compute the unweighted mean ``avg_prcp`` of non-null station values per country and ``by``.

    ``n_stations`` counts each value once, while ``n_joined`` counts it once per country entry.
    ``lowest_prcp`` and ``highest_prcp`` are the minimum and maximum values.
    """
    per_code = (
        with_country_code(station_values)
        .groupBy("code", *by)
        .agg(
            F.count(value_column).alias("n"),
            F.sum(value_column).alias("total"),
            F.min(value_column).alias("lowest"),
            F.max(value_column).alias("highest"),
        )
    )
    n_joined = F.sum(F.col("n") * F.col("n_entries"))
    return (
        attach_country(per_code, countries, names)
        .groupBy("country", *by)
        .agg(
            F.sum("n").alias("n_stations"),
            n_joined.alias("n_joined"),
            F.try_divide(F.sum(F.col("total") * F.col("n_entries")), n_joined).alias(
                "avg_prcp"
            ),
            F.min("lowest").alias("lowest_prcp"),
            F.max("highest").alias("highest_prcp"),
        )
    )


def history(
    yearly_means: DataFrame, countries: DataFrame, names: str = "full"
) -> DataFrame:
    """Average the yearly station means per country and year.

    This is intentionally a mean of means: a station with one observation has the same weight as a
    station with 365.
    """
    country_means = compute_country_means(
        yearly_means, countries, by=["yy"], names=names
    )
    return country_means.select("country", "yy", "n_stations", "avg_prcp")


def compute_anomaly_history(
    full_years: DataFrame, countries: DataFrame, min_years: int = 5
) -> DataFrame:
    """Average precipitation as a percentage of each station's long-term mean, per country and year.

    Unlike :func:`history`, the result does not jump when a wet or dry station joins or leaves the
    network. A station needs at least ``min_years`` full years to have a baseline.
    """
    station_window = Window.partitionBy("station")
    baseline = F.when(
        F.count("*").over(station_window) >= min_years,
        F.avg("avg_prcp").over(station_window),
    )
    anomalies = full_years.withColumn(
        "percent", F.try_divide(100 * F.col("avg_prcp"), baseline)
    )
    country_means = compute_country_means(
        anomalies.dropna(subset="percent"), countries, "percent", by=["yy"]
    )
    return country_means.select(
        "country", "yy", "n_stations", F.col("avg_prcp").alias("percent_of_usual")
    )


def count_years(country_years: DataFrame) -> DataFrame:
    """Return a single row with the exact count of distinct years, ``n_years``."""
    return country_years.agg(F.count_distinct("yy").alias("n_years"))


def compute_year_coverage(country_years: DataFrame) -> DataFrame:
    """Compute each country's year range, year count and null count, plus the overall year count."""
    country_years = materialise(country_years.select("country", "yy", "avg_prcp"))
    per_country = country_years.groupBy("country").agg(
        F.count("*").alias("n_years"),
        F.min("yy").alias("first_year"),
        F.max("yy").alias("last_year"),
        F.count_if(F.col("avg_prcp").isNull()).alias("n_empty_years"),
    )
    return per_country.withColumn(
        "n_years_overall", count_years(country_years).scalar()
    )


def compute_yearly_change(country_years: DataFrame) -> DataFrame:
    """Compute the year-over-year ratio, 5-year rolling mean and dryness rank for non-null years.

    ``dry_rank`` is 1 for the driest year. Means that are equal to six decimals share a rank.
    """
    country_window = Window.partitionBy("country")
    ordered_window = country_window.orderBy("yy")
    previous_mean = F.first("avg_prcp").over(ordered_window.rangeBetween(-1, -1))
    return known_means(country_years).select(
        "country",
        "yy",
        "avg_prcp",
        F.try_divide("avg_prcp", previous_mean).alias("ratio_to_previous"),
        F.avg("avg_prcp").over(ordered_window.rangeBetween(-4, 0)).alias("mean_5y"),
        F.rank().over(country_window.orderBy(F.round("avg_prcp", 6))).alias("dry_rank"),
    )


def roll_up_means(yearly_means: DataFrame) -> DataFrame:
    """Average the yearly means by code and year, by code, by year and overall."""
    return (
        with_country_code(known_means(yearly_means))
        .cube("code", "yy")
        .agg(
            F.count_distinct("station").alias("n_stations"),
            F.count("*").alias("n_station_years"),
            F.avg("avg_prcp").alias("avg_prcp"),
        )
        .select(
            label_rollup_totals("code").alias("code"),
            label_rollup_totals("yy").alias("period"),
            "n_stations",
            "n_station_years",
            "avg_prcp",
        )
    )


def label_rollup_totals(grouping_column: str) -> Column:
    """Cast a grouping column to string, labelling total rows ``all``. Assumes no null source keys."""
    return F.coalesce(F.col(grouping_column).cast("string"), F.lit(ROLLUP_LABEL))
