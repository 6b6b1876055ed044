"""Spatial quality checks and estimates based on neighbouring stations.

A station's *neighbours* are the five nearest other stations within 100 km that have rainfall data.
Stations without coordinates are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates, geo
from rainledger.operators import daily
from rainledger.operators.nearest import nearest, neighbours
from rainledger.operators.stations import COORDINATES, attach_coordinates
from rainledger.operators.yearly import known_means
from rainledger.sources.storage import materialise

NEIGHBOUR_TOTAL_COLUMNS = ("neighbour", "month", "neighbour_total")


def check_heavy_rain(
    months: DataFrame, positions: DataFrame, min_amount: int = 500, ratio: int = 5
) -> DataFrame:
    """Return heavy rain days, flagged ``suspect`` if above ``ratio`` times the neighbours' maximum.

    The flag is null if no neighbour reported on that day.
    """
    day = F.col("day")
    located_months, links = _build_network(
        months.select("station", "month", "amounts", "largest"), positions
    )
    candidate_months = located_months.filter(F.col("largest") >= min_amount)
    heavy_days = daily.explode_daily_amounts(candidate_months).filter(
        F.col("prcp") >= min_amount
    )
    neighbour_months = located_months.select(
        F.col("station").alias("neighbour"), "month", "amounts"
    )
    neighbour_amount = F.get("amounts", F.dayofmonth(day) - 1)
    neighbour_stats = (
        heavy_days.withColumn("month", dates.month_index_from_date(day))
        .join(links, "station")
        .join(neighbour_months, ["neighbour", "month"])
        .groupBy("station", "day")
        .agg(
            F.count(neighbour_amount).alias("n"),
            F.max(neighbour_amount).alias("neighbour_max"),
        )
    )
    return heavy_days.join(neighbour_stats, ["station", "day"], "left").select(
        "station",
        day.alias("obs_date"),
        "prcp",
        F.coalesce("n", F.lit(0)).cast("int").alias("n_neighbours"),
        "neighbour_max",
        (F.col("prcp") > F.col("neighbour_max").cast("bigint") * ratio).alias(
            "suspect"
        ),
    )


def fill_gaps(months: DataFrame, positions: DataFrame) -> DataFrame:
    """Impute missing months within a station's record from its neighbours' observed totals."""
    month = F.col("month")
    next_month = F.col("following")
    time_window = Window.partitionBy("station").orderBy(month)
    totals, links = _build_totals_network(months, positions)
    gaps = (
        totals.withColumn("following", F.lead(month).over(time_window))
        .filter(next_month > month + 1)
        .select(
            "station", F.explode(F.sequence(month + 1, next_month - 1)).alias("month")
        )
    )
    estimate = geo.inverse_distance_mean(F.col("neighbour_total"), F.col("distance_km"))
    estimates = (
        gaps.join(links, "station")
        .join(totals.toDF(*NEIGHBOUR_TOTAL_COLUMNS), ["neighbour", "month"])
        .groupBy("station", "month")
        .agg(F.count("*").alias("n"), estimate.alias("estimate"))
    )
    return gaps.join(estimates, ["station", "month"], "left").select(
        "station",
        *dates.year_month_columns(month),
        F.coalesce("n", F.lit(0)).cast("int").alias("n_neighbours"),
        "estimate",
    )


def compute_correlations(
    months: DataFrame, positions: DataFrame, min_months: int = 12
) -> DataFrame:
    """Compute the Pearson correlation of monthly totals per link; null if a series is constant."""
    station_col = "total"
    neighbour_col = "neighbour_total"
    both_vary = (F.min(station_col) < F.max(station_col)) & (
        F.min(neighbour_col) < F.max(neighbour_col)
    )
    pearson = F.try_divide(
        F.covar_pop(station_col, neighbour_col),
        F.sqrt(F.var_pop(station_col) * F.var_pop(neighbour_col)),
    )
    totals, links = _build_totals_network(months, positions)
    return (
        links.join(totals, "station")
        .join(totals.toDF(*NEIGHBOUR_TOTAL_COLUMNS), ["neighbour", "month"])
        .groupBy("station", "neighbour", "distance_km")
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .filter(F.col("n_months") >= min_months)
    )


def interpolate(
    requests: DataFrame,
    means: DataFrame,
    positions: DataFrame,
    k: int = 5,
    radius_km: float = 200.0,
) -> DataFrame:
    """Estimate each valid request by inverse distance weighting of its year's nearest stations."""
    is_valid = F.col("yy").isNotNull() & geo.is_valid_position(
        F.col("latitude"), F.col("longitude")
    )
    sites = (
        requests.filter(is_valid)
        .select(F.col("request_id").alias("site"), "yy", "latitude", "longitude")
        .distinct()
    )
    station_means = attach_coordinates(
        known_means(means).select("station", "yy", "avg_prcp"), positions
    )
    estimates = (
        nearest(sites, station_means, k, radius_km, by=["yy"])
        .groupBy("site")
        .agg(
            F.count("*").alias("n"),
            F.min_by("station", "place").alias("nearest_station"),
            geo.inverse_distance_mean(F.col("avg_prcp"), F.col("distance_km")).alias(
                "estimate"
            ),
        )
    )
    return sites.join(estimates, "site", "left").select(
        F.col("site").alias("request_id"),
        F.coalesce("n", F.lit(0)).cast("int").alias("n_stations"),
        "nearest_station",
        "estimate",
    )


def _build_network(
    months: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the months and neighbour links of stations with coordinates, using a single scan."""
    located_months = materialise(attach_coordinates(months, positions))
    stations = located_months.select("station", *COORDINATES).distinct()
    return located_months.drop(*COORDINATES), materialise(neighbours(stations))


def _build_totals_network(
    months: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    located_months, links = _build_network(
        months.select("station", "month", "n_days", "total"), positions
    )
    return daily.month_totals(located_months), links
