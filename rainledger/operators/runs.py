"""Find maximal runs of consecutive days or months (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rainledger.functions import dates, day_sets


def group_runs(df: DataFrame, sequence_col: Column, *keys: str) -> GroupedData:
    """Group each key's rows into runs of consecutive integer ``sequence_col`` values.

    The sequence value minus the row number is constant within a run, so it serves as the run ID.
    Sequence values must be unique per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(sequence_col))
    return df.withColumn("run", sequence_col - row_number).groupBy(*keys, "run")


def find_day_runs(days: DataFrame, *keys: str) -> DataFrame:
    """Return ``first_day``, ``last_day`` and ``n_days`` per key and run of consecutive ``day``."""
    return (
        group_runs(days, F.unix_date("day"), *keys)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
        )
        .drop("run")
    )


def find_spells(months: DataFrame, day_set: Column, min_days: int) -> DataFrame:
    """Find runs of at least ``min_days`` in a monthly ``day_set``, like :func:`find_day_runs`.

    ``is_closed`` indicates whether the day after a run is in ``known_days``. Runs are first found
    within each station-month. Only those that are long enough or touch a month boundary are sorted
    and merged, about one row for every twenty days.
    """
    month = F.col("month")
    day = F.col("day")
    n_days = F.col("n_days")
    spell_days = F.col("chosen")
    known_days = F.col("known_days")
    station_window = Window.partitionBy("station")
    time_window = station_window.orderBy(month)
    has_next_month = F.lead(month).over(time_window).eqNullSafe(month + 1)
    is_month_end = day == F.col("length")
    partial_runs = (
        months.withColumns({"chosen": day_set, "length": dates.days_in_month(month)})
        .withColumn(
            "goes_on",
            has_next_month
            & day_sets.contains_day(F.lead(known_days).over(time_window), 1),
        )
        .withColumn("day", F.explode(F.sequence(F.lit(1), "length")))
        .filter(
            day_sets.contains_day(spell_days, day)
            & ~day_sets.contains_day(spell_days, day + 1)
        )
        .withColumn("n_days", day_sets.run_length(spell_days, day))
        .filter(is_month_end | (n_days >= F.least(day, F.lit(min_days))))
        .select(
            "station",
            dates.date_from_month_index(month, day).alias("last_day"),
            n_days,
            (
                day_sets.contains_day(known_days, day + 1)
                | (is_month_end & F.col("goes_on"))
            ).alias("is_closed"),
        )
    )
    cumulative_days = F.sum(n_days).over(station_window.orderBy("last_day"))
    return (
        partial_runs.withColumn("run", F.unix_date("last_day") - cumulative_days)
        .groupBy("station", "run")
        .agg(
            F.min(F.date_sub("last_day", n_days - 1)).alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum(n_days).cast("int").alias("n_days"),
            F.max_by("is_closed", "last_day").alias("is_closed"),
        )
        .filter(n_days >= min_days)
        .drop("run")
    )
