"""Year-ahead precipitation forecasts per station and month, with prediction intervals.

A calendar month's mean is noisy because it is based on only a few years. The forecast therefore
blends it with the neighbouring months and the annual mean, and adds decaying persistence terms for
recent anomalies. Blend weights are fitted across all stations using leave-one-year-out predictions,
whose errors determine the prediction intervals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates
from rainledger.functions.stats import sum_columns
from rainledger.sources.storage import materialise

MIN_MONTHS = 24
# Fraction of an anomaly that persists after one month; the fit combines a fast and a slow decay.
DECAY_FACTORS = (0.5, 0.8)
TERMS = ["same_month", "next_months", "second_months", "short_memory", "long_memory"]
# A 1 mm offset that keeps ratios finite at very dry stations.
TRACE = 10.0
MIN_CLASS_MONTHS = 100


def forecast_year(totals: DataFrame, year: int, coverage: float = 0.8) -> DataFrame:
    """Return ``observed``, ``forecast``, ``low`` and ``high`` totals per ``station`` and ``mm``.

    A station needs at least 24 prior monthly totals. No data from the target year or later leaks
    into the forecast.
    """
    terms = materialise(_add_regression_terms(_build_month_calendar(totals, year)))
    blend = sum_columns(
        F.col(name) * weight for name, weight in zip(TERMS, _fit_blend_weights(terms))
    )
    scale = F.col("forecast") + TRACE
    forecasts = terms.withColumn(
        "forecast", F.greatest(F.col("level") + blend, F.lit(0.0))
    )
    forecasts = forecasts.withColumn("size_class", F.floor(F.log2(scale)))

    # Round the ratios to reduce cardinality, which keeps exact percentiles cheap.
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    ratios = F.percentile(F.round(F.col("past") / scale, 2), quantiles)
    has_min_samples = F.count("past") >= MIN_CLASS_MONTHS
    classes = forecasts.groupBy("size_class").agg(
        F.when(has_min_samples, ratios).alias("ratios")
    )
    ratio_bounds = F.coalesce("ratios", forecasts.agg(ratios).scalar())
    low = (ratio_bounds[0] * scale).alias("low")
    high = (ratio_bounds[1] * scale).alias("high")
    target_forecasts = forecasts.filter(F.col("yy") == year).join(classes, "size_class")
    return target_forecasts.select("station", "mm", "observed", "forecast", low, high)


def _build_month_calendar(totals: DataFrame, year: int) -> DataFrame:
    """Expand each station's prior years and the target year to 12 months, with nulls for gaps."""
    month, total = F.col("month"), F.col("total")
    histories = (
        totals.filter(month < (year + 1) * 12)
        .groupBy("station")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, total))).alias("totals"),
            F.array_union(
                F.collect_set(dates.calendar_year(month)), F.lit([year])
            ).alias("years"),
            F.count_if(month < year * 12).alias("n_past"),
        )
        .filter(F.col("n_past") >= MIN_MONTHS)
    )
    observed = F.try_element_at("totals", F.col("yy") * 12 + F.col("mm") - 1)
    past = F.when(F.col("yy") < year, observed)
    return (
        histories.withColumn("yy", F.explode("years"))
        .withColumn("mm", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select("station", "yy", "mm", observed.alias("observed"), past.alias("past"))
    )


def _add_regression_terms(calendar: DataFrame) -> DataFrame:
    """Add ``level`` and ``TERMS`` from the station's history, leaving out each row's own year."""
    past = F.col("past")
    level = F.col("level")
    mm = F.col("mm")
    month_window = Window.partitionBy("station", "mm")
    year_window = Window.partitionBy("station", "yy")
    full_year_window = year_window.orderBy(mm).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_year_window = Window.partitionBy("station").orderBy("yy").rangeBetween(-1, -1)
    leave_one_out_stats = {
        "rain": F.coalesce(F.sum(past).over(month_window), F.lit(0))
        - F.coalesce(past, F.lit(0)),
        "n": F.count(past).over(month_window) - past.isNotNull().cast("int"),
    }

    def sum_neighbours(distance: int) -> Column:
        return sum_columns(
            F.get("departures", (mm + 11 + offset) % 12)
            for offset in (distance, -distance)
        )

    baseline = level + F.col("same_month")
    recency_weight = F.pow(0.5, 12 - mm)
    anomaly = F.sum(recency_weight * (past - baseline)).over(prev_year_window)
    relative_anomaly = anomaly / (
        F.sum(recency_weight * baseline).over(prev_year_window) + level + TRACE
    )
    persistence_terms = (
        baseline * F.coalesce("wetness", F.lit(0.0)) * F.pow(decay, mm)
        for decay in DECAY_FACTORS
    )
    return (
        calendar.withColumns(leave_one_out_stats)
        .withColumn(
            "level", F.sum("rain").over(year_window) / F.sum("n").over(year_window)
        )
        .withColumn(
            "same_month", (F.col("rain") - F.col("n") * level) / (F.col("n") + 1)
        )
        .withColumn("departures", F.collect_list("same_month").over(full_year_window))
        .withColumn("wetness", relative_anomaly)
        .withColumns(
            dict(
                zip(
                    TERMS[1:],
                    [sum_neighbours(1), sum_neighbours(2), *persistence_terms],
                )
            )
        )
        .select(*calendar.columns, "level", *TERMS)
    )


def _fit_blend_weights(terms: DataFrame) -> list[float]:
    """Fit weighted least squares on all past months, assuming variance grows with ``level``."""
    columns = [*map(F.col, TERMS), F.col("past") - F.col("level")]
    products = [
        F.sum(a * b / (F.col("level") + TRACE)) for a in columns[:-1] for b in columns
    ]
    sums = terms.filter(F.col("past").isNotNull()).agg(*products).first()
    system = np.nan_to_num(np.array(sums, float)).reshape(len(TERMS), -1)
    return np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-9)[0].tolist()
