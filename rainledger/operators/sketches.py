"""Approximate archive profiling in a single scan, shuffling only fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators import yearly
from rainledger.operators.countries import label_rollup_totals, with_country_code

PERCENTILES = (50, 90, 99)


def estimate_rain_quantiles(observations: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate percentiles of positive, unflagged precipitation per country code and year.

    Each estimate is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    rain = yearly.select_element(observations).filter(
        F.col("qflag").isNull() & (F.col("value") > 0)
    )
    quantiles = F.percentile_approx("value", [p / 100 for p in PERCENTILES], accuracy)
    return (
        with_country_code(yearly.with_year(rain))
        .groupBy("code", "yy")
        .agg(
            F.count("*").alias("n_values"),
            F.max("value").alias("max_value"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(PERCENTILES)),
        )
    )


def estimate_reporting_counts(
    observations: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate distinct stations and station-days with non-null values, per element and period.

    Yearly HyperLogLog sketches are merged to produce the ``all`` period. The standard error is
    0.8% at the default sketch size.
    """
    distinct_keys = {"n_stations": ["station"], "n_station_days": ["station", "date"]}
    yearly_sketches = (
        yearly.with_year(observations.filter(F.col("value").isNotNull()))
        .groupBy("element", "yy")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(*columns), lg_config_k).alias(name)
                for name, columns in distinct_keys.items()
            ),
        )
    )
    return (
        yearly_sketches.groupingSets([["element", "yy"], ["element"]], "element", "yy")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
        .select(
            "element",
            label_rollup_totals("yy").alias("period"),
            "n_rows",
            *distinct_keys,
        )
    )
