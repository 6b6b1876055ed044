"""Daily, monthly and regional drought metrics. Amounts are in 0.1 mm."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates, day_sets, geo, stats
from rainledger.operators import daily, monthly, packing
from rainledger.operators.countries import attach_country, with_country_code
from rainledger.operators.grid import assign_grid_cells
from rainledger.operators.regions import label_regions
from rainledger.operators.runs import find_day_runs, group_runs, find_spells

INDEX_LIMIT = 3.09
MIN_SPREAD_MM = 1e-6
MAX_SKEW = 1 - 1e-6
MIN_DAYS_IN_MONTH = 28


def find_dry_spells(station_months: DataFrame, min_days: int = 15) -> DataFrame:
    """Find runs of consecutive days below 1 mm and flag whether rain or a missing day ended them."""
    dry_days = F.col("known_days") - F.col("wet_days")
    return find_spells(station_months, dry_days, min_days).withColumnRenamed(
        "is_closed", "ended_by_rain"
    )


def compute_dry_streaks(daily_amounts: DataFrame) -> DataFrame:
    """Compute each station's ``last_day``, the dry streak ending on it and its longest dry streak."""
    runs = find_day_runs(
        daily_amounts.withColumn("is_wet", daily.is_wet(F.col("prcp"))),
        "station",
        "is_wet",
    )
    dry_days = F.when(F.col("is_wet"), 0).otherwise(F.col("n_days"))
    return runs.groupBy("station").agg(
        F.max("last_day").alias("last_day"),
        F.max_by(dry_days, "last_day").alias("streak_days"),
        F.max(dry_days).alias("longest_streak"),
    )


def find_driest_periods(station_months: DataFrame, length: int = 90) -> DataFrame:
    """Find each station's driest gap-free period of ``length`` days ending in each year.

    Period totals are differences of prefix sums. These are computed on monthly rows, so tasks sort
    only months and stream the daily rows without buffering them.
    """
    lookback_columns = ["known_days", "eve", "earlier_gap", "rain_before", "n_earlier"]
    day_of_month = F.datediff("day", "eve")
    last_gap = F.coalesce(_last_missing_day_in_month(day_of_month), "earlier_gap")
    position = F.col("n_earlier") + day_of_month
    total = (
        F.get("rain_before", position - 1)
        + F.col("prcp")
        - F.get("rain_before", position - length)
    )
    # Pack the total and day of year into one sort key so that min() breaks ties by earliest day.
    sort_key = F.col("total") * 1000 + F.dayofyear("day")
    day_of_year = (F.col("driest") % 1000).cast("int")
    return (
        daily.explode_daily_amounts_by_station(
            _with_lookback(station_months, length - 1), *lookback_columns
        )
        .filter(F.datediff("day", last_gap) >= length)
        .withColumn("total", total)
        .groupBy("station", F.year("day").alias("yy"))
        .agg(
            F.count("*").cast("int").alias("n_windows"),
            F.avg("total").alias("mean_total"),
            F.min("total").alias("min_total"),
            F.min(sort_key).alias("driest"),
        )
        .withColumn(
            "last_day", dates.date_from_month_index(F.col("yy") * 12, day_of_year)
        )
        .drop("driest")
    )


def compute_spi(
    monthly_totals: DataFrame, window_months: int = 3, min_positive: int = 6
) -> DataFrame:
    """Compute the standardized precipitation index (McKee et al. 1993) from rolling monthly sums.

    A gamma distribution is fitted to the positive sums per station and calendar month using Thom's
    approximation, with a separate probability mass for zeros. The index is the normal quantile of
    each sum's cumulative probability. Groups with too few or identical positive sums are dropped.
    """
    total_column = f"total_{window_months}m"
    total = F.col(total_column)
    shape = F.col("shape")
    scale = F.col("scale")
    month_window = monthly.calendar_month_window()
    positive_total = F.when(total > 0, total)
    has_variance = F.min(positive_total).over(month_window) < F.max(
        positive_total
    ).over(month_window)
    fittable = (
        _compute_rolling_sums(
            monthly_totals, F.col("total"), window_months, total_column
        )
        .select(
            "*",
            F.avg(positive_total).over(month_window).alias("mean"),
            F.avg((total == 0).cast("double")).over(month_window).alias("zero_share"),
            (
                has_variance
                & (F.count(positive_total).over(month_window) >= min_positive)
            ).alias("is_fittable"),
        )
        .filter("is_fittable")
    )

    # Equivalent to ln(mean) - mean(ln), but numerically stable when the sums are nearly equal.
    relative_deviation = (positive_total - F.col("mean")) / F.col("mean")
    thom_statistic = F.avg(relative_deviation - F.log1p(relative_deviation)).over(
        month_window
    )
    zero_share = F.col("zero_share")
    probability = zero_share + (1 - zero_share) * stats.gamma_cdf(total, shape, scale)
    return (
        fittable.withColumn(
            "shape", (1 + F.sqrt(1 + 4 * thom_statistic / 3)) / (4 * thom_statistic)
        )
        .withColumn("scale", F.col("mean") / shape)
        .select(
            "station",
            "yy",
            "mm",
            total_column,
            "shape",
            "scale",
            _to_standardised_index(probability).alias("spi"),
        )
    )


def compute_spei(
    rain_and_pet: DataFrame, window_months: int = 3, min_years: int = 6
) -> DataFrame:
    """Compute the standardized precipitation-evapotranspiration index (Vicente-Serrano et al. 2010).

    The index uses rolling sums of ``rain_mm`` minus ``pet_mm``, so it accounts for temperature. A
    generalised logistic distribution is fitted per station and calendar month using L-moments
    (Hosking and Wallis 1997). Groups with too few sums or too little variation are dropped.
    """
    balance = F.col("balance_mm")
    n = F.col("n_years")
    rank = F.col("rank")
    month_window = monthly.calendar_month_window()
    ranked = (
        _compute_rolling_sums(
            rain_and_pet,
            F.col("rain_mm") - F.col("pet_mm"),
            window_months,
            "balance_mm",
        )
        .withColumn("n_years", F.count("*").over(month_window))
        .withColumn("rank", F.row_number().over(month_window.orderBy(balance)) - 1)
        .filter(n >= max(min_years, 3))
    )
    b1_weight = rank / (n - 1)
    b2_weight = rank * (rank - 1) / ((n - 1) * (n - 2))
    l_moment_1, l_moment_2, l_moment_3 = (
        F.avg(weight * balance).over(month_window)
        for weight in (1, 2 * b1_weight - 1, 6 * b2_weight - 6 * b1_weight + 1)
    )
    l_skewness = F.when(l_moment_2 > MIN_SPREAD_MM, l_moment_3 / l_moment_2)
    probability = stats.logistic_cdf(
        balance, F.col("mean"), F.col("spread"), F.col("skew")
    )
    return (
        ranked.withColumns(
            {"mean": l_moment_1, "spread": l_moment_2, "skew": l_skewness}
        )
        .filter(F.abs("skew") < MAX_SKEW)
        .select(
            "station",
            "yy",
            "mm",
            "balance_mm",
            _to_standardised_index(probability).alias("spei"),
        )
    )


def find_drought_events(monthly_totals: DataFrame, min_months: int = 3) -> DataFrame:
    """Find each station's runs of consecutive dry months and their deficit relative to normal."""
    month = F.col("month")
    dry_months = monthly.compare_to_normals(
        monthly_totals.repartition("station")
    ).filter("is_dry")
    return (
        group_runs(dry_months, month, "station")
        .agg(
            dates.to_yyyymm(F.min(month)).alias("first_month"),
            dates.to_yyyymm(F.max(month)).alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            F.sum(F.col("normal") - F.col("total")).alias("deficit"),
        )
        .filter(F.col("n_months") >= min_months)
        .drop("run")
    )


def compute_recovery_probability(monthly_totals: DataFrame) -> DataFrame:
    """Estimate the probability that each dry three-month period is offset by the next three months.

    ``needed`` is the precipitation required, and ``odds`` is how often it was reached historically.
    A *season* groups a station's sums that end in the same calendar month. Both threshold
    comparisons use integer arithmetic to avoid rounding errors at the boundary.
    """
    total = F.col("total_3m")
    mm = F.col("mm")
    n = F.col("n")
    n_next = F.col("n_years")
    season_total = F.col("rain")
    next_season_total = F.col("next_rain")
    rolling_sums = _compute_rolling_sums(monthly_totals, F.col("total"), 3, "total_3m")
    # Emit each sum twice: for its own season, and as a next sum for the season three months earlier.
    season_assignments = F.array(
        F.struct(mm.alias("season"), F.lit(False).alias("is_next")),
        F.struct(((mm + 8) % 12 + 1).alias("season"), F.lit(True).alias("is_next")),
    )
    current_total = F.when(~F.col("is_next"), total)
    next_total = F.when(F.col("is_next"), total)
    season_window = Window.partitionBy("station", "season")
    aggregates = {
        "n": F.count(current_total),
        "rain": F.sum(current_total),
        "n_years": F.count(next_total),
        "next_rain": F.sum(next_total),
        "next_sums": F.collect_list(next_total),
    }
    scaled_threshold = season_total * n_next + next_season_total * n
    recovery_sums = F.filter(
        "next_sums",
        lambda next_sum: (total + next_sum) * n * n_next >= scaled_threshold,
    )
    has_enough_years = n_next >= monthly.NORMAL_MIN_YEARS
    return (
        rolling_sums.select("*", F.inline(season_assignments))
        .withColumns(
            {
                name: aggregate.over(season_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(
            (n >= monthly.NORMAL_MIN_YEARS)
            & (current_total * n * 100 < season_total * monthly.DRY_PERCENT)
        )
        .select(
            *rolling_sums.columns,
            (season_total / n - total).alias("deficit"),
            n_next.cast("int"),
            F.when(
                has_enough_years, season_total / n - total + next_season_total / n_next
            ).alias("needed"),
            F.when(has_enough_years, F.size(recovery_sums) / n_next).alias("odds"),
        )
    )


def compute_country_extent(
    monthly_totals: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the share of dry stations per country and month, among those with a monthly normal."""
    per_code = (
        with_country_code(monthly.compare_to_normals(monthly_totals))
        .groupBy("code", "month")
        .agg(F.count("*").alias("n_rated"), F.count_if("is_dry").alias("n_dry"))
    )
    return (
        attach_country(per_code, countries)
        .groupBy("country", *dates.year_month_columns(F.col("month")))
        .agg(F.sum("n_rated").alias("n_rated"), F.sum("n_dry").alias("n_dry"))
        .withColumn("dry_share", F.col("n_dry") / F.col("n_rated"))
    )


def find_drought_regions(
    monthly_totals: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Find connected components of cell-months where over half the stations with normals are dry."""
    cell_id = geo.grid_cell_id(F.col("grid_row"), F.col("grid_col"))
    dry_cells = (
        assign_grid_cells(monthly.compare_to_normals(monthly_totals), coordinates)
        .groupBy("month", cell_id.alias("cell"))
        .agg((2 * F.count_if("is_dry") > F.count("*")).alias("is_dry"))
        .filter("is_dry")
    )
    return (
        label_regions(dry_cells.select("month", "cell"))
        .groupBy("region")
        .agg(
            dates.to_yyyymm(F.min("month")).alias("first_month"),
            (F.col("region") % geo.GRID_CELLS).cast("int").alias("first_cell"),
            dates.to_yyyymm(F.max("month")).alias("last_month"),
            F.count_distinct("cell").alias("n_cells"),
            F.count("*").alias("n_cell_months"),
        )
        .drop("region")
    )


def _with_lookback(station_months: DataFrame, lookback_days: int) -> DataFrame:
    """Add the lookback columns needed to compute rolling daily totals from each station-month.

    ``eve`` is the day before the month starts, and ``earlier_gap`` is the last missing day up to
    then. ``rain_before`` holds the station's exclusive prefix sums for ``n_earlier`` days of
    preceding months, followed by the current month. The preceding months cover at least
    ``lookback_days`` days if none is missing.
    """
    ordered_window = Window.partitionBy("station").orderBy("month")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    lookback_window = ordered_window.rowsBetween(
        -math.ceil(lookback_days / MIN_DAYS_IN_MONTH), 0
    )
    month = F.col("month")
    month_length = F.size("amounts")
    # Recompute the monthly total and known days from the amounts to avoid shuffling those columns.
    amounts = [F.get("amounts", i) for i in range(packing.DAY_SLOTS)]
    total = sum(F.coalesce(amount, F.lit(0)).cast("bigint") for amount in amounts)

    def append_prefix_sum(acc: Column, amount: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + F.coalesce(amount, F.lit(0)))

    prefix_sums = F.slice(
        F.aggregate("amounts", F.array("earlier_rain"), append_prefix_sum),
        1,
        month_length,
    )
    missing_month_end = F.when(~F.col("previous").eqNullSafe(month - 1), F.col("eve"))
    last_gap = F.coalesce(_last_missing_day_in_month(month_length), missing_month_end)
    return (
        station_months.repartition("station")
        .select(
            "*",
            F.lag("month").over(ordered_window).alias("previous"),
            F.coalesce(F.sum(total).over(preceding_window), F.lit(0)).alias(
                "earlier_rain"
            ),
        )
        .withColumn("known_days", day_sets.non_null_days(amounts))
        .withColumn("eve", F.date_sub(dates.month_start(month), 1))
        .select(
            "*",
            F.coalesce(missing_month_end, F.max(last_gap).over(preceding_window)).alias(
                "earlier_gap"
            ),
            F.flatten(F.collect_list(prefix_sums).over(lookback_window)).alias(
                "rain_before"
            ),
        )
        .withColumn("n_earlier", F.size("rain_before") - month_length)
    )


def _last_missing_day_in_month(end_day: Column) -> Column:
    """Return the month's last missing date up to day ``end_day``, or null if there is none."""
    return F.date_add("eve", day_sets.last_missing_day(F.col("known_days"), end_day))


def _compute_rolling_sums(
    df: DataFrame, amount: Column, window_months: int, output_column: str
) -> DataFrame:
    """Compute rolling sums per ``station``, ``yy`` and ``mm``, dropping incomplete windows."""
    rolling_window = (
        Window.partitionBy("station")
        .orderBy("month")
        .rangeBetween(1 - window_months, 0)
    )
    total = F.when(
        F.count("*").over(rolling_window) == window_months,
        F.sum(amount).over(rolling_window),
    )
    rolling_sums = df.select(
        "station", *dates.year_month_columns(F.col("month")), total.alias(output_column)
    )
    return rolling_sums.filter(F.col(output_column).isNotNull())


def _to_standardised_index(probability: Column) -> Column:
    return stats.clamp(stats.normal_quantile(probability), -INDEX_LIMIT, INDEX_LIMIT)
