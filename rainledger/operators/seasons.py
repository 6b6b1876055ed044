"""Rainy season timing and wet/dry day transition probabilities per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates
from rainledger.operators import daily, monthly

SEASON_PERCENTS = (15, 85)


def compute_rainy_seasons(
    months: DataFrame, percents: tuple[int, int] = SEASON_PERCENTS
) -> DataFrame:
    """Find the dates when cumulative rainfall reaches 15% and 85%, per station and water year.

    This follows the definition of Smith et al. (2008). A station's water year starts in the
    calendar month with its lowest mean total, to avoid splitting a season. It is identified by its
    ``first_month``, and is included only if it has rain and no missing days.
    """
    month, total = F.col("month"), F.col("total")
    station_window = Window.partitionBy("station")
    year_window = Window.partitionBy("station", "first_month")
    driest_month = F.first("mm").over(station_window.orderBy("usual", "mm"))

    def find_threshold_date(percent: int) -> Column:
        remaining = F.col("year_total") * percent - F.col("before") * 100
        day = dates.date_from_month_index(
            month, _days_to_reach(F.col("amounts"), remaining / 100)
        )
        return F.min(F.when((remaining > 0) & (remaining <= total * 100), day))

    onset, end = map(find_threshold_date, percents)
    return (
        daily.filter_complete_months(months)
        .select(
            "station",
            "month",
            "total",
            "amounts",
            dates.calendar_month(month).alias("mm"),
        )
        .repartition("station")
        .withColumn("usual", F.avg(total).over(monthly.calendar_month_window()))
        .withColumn("first_month", month - F.pmod(F.col("mm") - driest_month, 12))
        .withColumn("before", F.sum(total).over(year_window.orderBy(month)) - total)
        .withColumn(
            "year_total",
            F.when(
                F.count("*").over(year_window) == 12, F.sum(total).over(year_window)
            ),
        )
        .filter(F.col("year_total") > 0)
        .groupBy("station", dates.to_yyyymm(F.col("first_month")).alias("first_month"))
        .agg(
            F.sum(total).alias("total"), onset.alias("first_day"), end.alias("last_day")
        )
        .withColumn("n_days", F.datediff("last_day", "first_day") + 1)
    )


def compute_transition_probabilities(months: DataFrame) -> DataFrame:
    """Compute dry-to-wet and wet-to-wet transition probabilities per station and calendar month.

    These parameterise a two-state Markov chain of rain occurrence; the mean dry spell length is the
    reciprocal of the first. A day is counted only if the previous day also has data.
    """
    month = F.col("month")
    time_window = Window.partitionBy("station").orderBy(month)

    def shift_to_next_day(day_set: Column) -> Column:
        prev_month_end_bit = F.bit_get(
            F.lag(day_set).over(time_window), dates.days_in_month(month - 1)
        )
        carry_bit = F.when(
            F.lag(month).over(time_window) == month - 1, prev_month_end_bit
        ).otherwise(0)
        return F.shiftleft(day_set + carry_bit, 1)

    def count_overlap(days_col: str, mask_col: str) -> Column:
        return F.sum(F.bit_count(F.col(days_col).bitwiseAND(F.col(mask_col))))

    wet_days = F.col("wet_days")
    masks = {
        "after_dry": shift_to_next_day(F.col("known_days") - wet_days),
        "after_wet": shift_to_next_day(wet_days),
    }
    return (
        months.withColumns(masks)
        .groupBy("station", dates.calendar_month(month).alias("mm"))
        .agg(
            *(count_overlap("known_days", name).alias(f"n_{name}") for name in masks),
            *(
                F.try_divide(
                    count_overlap("wet_days", name), count_overlap("known_days", name)
                ).alias(f"p_{name}")
                for name in masks
            ),
        )
    )


def _days_to_reach(amounts: Column, target: Column) -> Column:
    """Return the number of days until a month's cumulative amount reaches ``target``."""

    def add_day(acc: Column, amount: Column) -> Column:
        days = acc.days + (acc.total < target).cast("int")
        return F.struct((acc.total + amount).alias("total"), days.alias("days"))

    initial_value = F.struct(
        F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("days")
    )
    return F.aggregate(amounts, initial_value, add_day).days
