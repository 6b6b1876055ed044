"""A self-calibrating Palmer drought index (Palmer 1965; Wells, Goddard and Hayes 2004).

A two-layer soil model tracks moisture from month to month. The climatically appropriate (CAFEC)
precipitation, given soil moisture and temperature, is calibrated per station and calendar month.
Departures from it accumulate into the index, using duration factors fitted to each station's
extreme spells. The index is scaled so that 2% of months fall below -4 and 2% above 4.

Unlike Palmer's original, this index does not backtrack when a spell ends. Both monthly recurrences
are folds over a per-station array, whose size is bounded by the number of months on record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates
from rainledger.functions.stats import sum_columns
from rainledger.operators import monthly
from rainledger.sources.storage import materialise

MM_PER_INCH = 25.4
TOP_LAYER_MM = 25.4
SPELL_MONTHS = (3, 6, 9, 12, 18, 24, 30, 36, 42, 48)
MIN_REPEATS = 5
EXTREME_INDEX = 4.0
EXTREME_SHARE = 0.02

# Palmer's original factors, used when a station's record is too incomplete to fit its own.
DEFAULT_DURATION_FACTORS = {
    "dry_memory": 0.897,
    "dry_gain": 1 / 3,
    "wet_memory": 0.897,
    "wet_gain": 1 / 3,
}


def drought_index(monthly_df: DataFrame, capacity_mm: float = 150.0) -> DataFrame:
    """Add end-of-month ``soil_mm``, the moisture anomaly ``z_index`` and ``drought_index``.

    ``monthly_df`` must have ``station``, ``month``, ``mm``, ``rain_mm`` and ``pet_mm``. The soil
    starts at capacity. Across missing months, soil moisture is carried forward while the index
    decays as it would in normal weather.
    """
    if capacity_mm <= TOP_LAYER_MM:
        raise ValueError(
            f"The soil must hold more than its top layer's {TOP_LAYER_MM} mm"
        )
    anomalies = materialise(
        _with_z_index(_with_soil_moisture(monthly_df, capacity_mm), capacity_mm)
    )
    station_series = _collect_station_series(anomalies).join(
        _fit_duration_factors(anomalies), "station", "left"
    )
    initial_state = _build_state_struct(
        raw_index=F.lit(0.0), last_month=F.lit(None).cast("int")
    )
    accumulated = _scan_with_state(
        station_series.fillna(DEFAULT_DURATION_FACTORS), initial_state, _next_index
    )

    raw_index = F.col("raw_index")
    quantile_levels = [EXTREME_SHARE, 1 - EXTREME_SHARE]
    tail_quantiles = F.percentile(raw_index, quantile_levels).over(
        Window.partitionBy("station")
    )
    scale = F.when(raw_index < 0, -F.col("tails")[0]).otherwise(F.col("tails")[1])
    scaled_index = F.when(scale > 0, EXTREME_INDEX * raw_index / scale).otherwise(
        raw_index
    )
    return accumulated.withColumn("tails", tail_quantiles).select(
        "station",
        *dates.year_month_columns(F.col("month")),
        "rain_mm",
        "pet_mm",
        "soil_mm",
        "z_index",
        scaled_index.alias("drought_index"),
    )


def _collect_station_series(monthly_df: DataFrame) -> DataFrame:
    """Collect each station's rows into a chronologically sorted ``months`` array."""
    value_columns = [
        name for name in monthly_df.columns if name not in ("station", "month")
    ]
    sorted_months = F.sort_array(F.collect_list(F.struct("month", *value_columns)))
    return (
        monthly_df.repartition("station")
        .groupBy("station")
        .agg(sorted_months.alias("months"))
    )


def _scan_with_state(
    records: DataFrame, start: Column, update_state: Callable[..., Column]
) -> DataFrame:
    """Scan each station's series, returning one row per month with the state after that month."""

    def append_state(acc: Column, month: Column) -> Column:
        return F.array_append(acc, update_state(F.element_at(acc, -1), month))

    states = F.slice(
        F.aggregate("months", F.array(start), append_state), 2, F.size("months")
    )
    month_states = F.inline(F.arrays_zip("months", states)).alias("given", "state")
    return records.select("station", month_states).select(
        "station", "given.*", "state.*"
    )


def _build_state_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _with_soil_moisture(monthly_df: DataFrame, capacity_mm: float) -> DataFrame:
    """Add each month's initial (``before``) and final soil moisture, and its potential loss."""

    def update_soil(soil: Column, month: Column) -> Column:
        def compute_losses(demand: Column) -> tuple[Column, Column]:
            """Deplete the top layer first, then the deep layer in proportion to its moisture."""
            top_loss = F.least(demand, soil.top)
            return top_loss, F.least(
                soil.deep, (demand - top_loss) * soil.deep / capacity_mm
            )

        initial_moisture = soil.top + soil.deep
        surplus = month.rain_mm - month.pet_mm
        recharged_top = F.least(F.lit(TOP_LAYER_MM), soil.top + surplus)
        recharged_deep = (
            F.least(F.lit(float(capacity_mm)), initial_moisture + surplus)
            - recharged_top
        )
        top_loss, deep_loss = compute_losses(-surplus)
        return _build_state_struct(
            top=F.when(surplus >= 0, recharged_top).otherwise(soil.top - top_loss),
            deep=F.when(surplus >= 0, recharged_deep).otherwise(soil.deep - deep_loss),
            before=initial_moisture,
            potential_loss=sum_columns(compute_losses(month.pet_mm)),
        )

    top = F.lit(TOP_LAYER_MM)
    deep = F.lit(capacity_mm - TOP_LAYER_MM)
    placeholder = F.lit(0.0)
    initial_state = _build_state_struct(
        top=top, deep=deep, before=placeholder, potential_loss=placeholder
    )
    soil_df = _scan_with_state(
        _collect_station_series(monthly_df), initial_state, update_soil
    )
    return soil_df.withColumn("soil_mm", F.col("top") + F.col("deep"))


def _with_z_index(soil_df: DataFrame, capacity_mm: float) -> DataFrame:
    """Add ``z_index``, the CAFEC departure weighted to be comparable across seasons and climates."""
    rain = F.col("rain_mm")
    pet = F.col("pet_mm")
    initial_moisture = F.col("before")
    moisture_change = F.col("soil_mm") - initial_moisture
    recharge = F.greatest(moisture_change, F.lit(0.0))
    loss = F.greatest(-moisture_change, F.lit(0.0))
    evaporation = F.least(rain, pet) + loss
    runoff = F.greatest(rain - pet - recharge, F.lit(0.0))

    def compute_normal(amount: Column) -> Column:
        return F.avg(amount).over(monthly.calendar_month_window())

    def compute_cafec(actual: Column, potential: Column) -> Column:
        return potential * F.coalesce(
            F.try_divide(compute_normal(actual), compute_normal(potential)), F.lit(0.0)
        )

    cafec_rain = (
        compute_cafec(evaporation, pet)
        + compute_cafec(recharge, capacity_mm - initial_moisture)
        + compute_cafec(runoff, initial_moisture)
        - compute_cafec(loss, F.col("potential_loss"))
    )
    demand_to_supply = F.try_divide(
        compute_normal(pet + recharge + runoff), compute_normal(rain + loss)
    )
    departure = F.col("departure_inches")
    weight = (
        1.5
        * F.log10(
            F.try_divide(demand_to_supply + 2.8, compute_normal(F.abs(departure)))
        )
        + 0.5
    )
    return (
        soil_df.withColumn(
            "departure_inches", F.round((rain - cafec_rain) / MM_PER_INCH, 9)
        )
        .withColumn("z_index", departure * F.greatest(weight, F.lit(0.0)))
        .select("station", "month", "rain_mm", "pet_mm", "soil_mm", "z_index")
    )


def _fit_duration_factors(anomalies: DataFrame) -> DataFrame:
    """Fit each station's ``memory`` and ``gain`` factors for ``dry`` and ``wet`` spells.

    The factors come from the linear envelope of the most extreme rolling anomaly sums for each
    length in ``SPELL_MONTHS``. A spell on that line has an index magnitude of 4. Lengths that the
    record covers fewer than ``MIN_REPEATS`` times are excluded, as their extremes are unreliable.
    """
    station_window = Window.partitionBy("station").orderBy("month")

    def build_spell_struct(length: int) -> Column:
        is_contiguous = (
            F.col("month") - F.lag("month", length - 1).over(station_window)
            == length - 1
        )
        rolling_sum = F.col("so_far") - F.lag("up_to", length - 1).over(station_window)
        return F.struct(
            F.lit(length).alias("length"),
            F.when(is_contiguous, rolling_sum).alias("total"),
        )

    extremes = (
        anomalies.withColumn("so_far", F.sum("z_index").over(station_window))
        .withColumn("up_to", F.col("so_far") - F.col("z_index"))
        .withColumn("spells", F.array(*map(build_spell_struct, SPELL_MONTHS)))
        .select("station", F.inline("spells"))
        .groupBy("station", "length")
        .agg(
            (-F.min("total")).alias("dry"),
            F.max("total").alias("wet"),
            F.count("total").alias("n"),
        )
        .filter(F.col("n") >= MIN_REPEATS * F.col("length"))
    )
    slopes, factors = {}, []
    for spell_type in ("dry", "wet"):
        slopes[f"{spell_type}_slope"] = F.regr_slope(spell_type, "length").over(
            Window.partitionBy("station")
        )
        slope = F.max(f"{spell_type}_slope")
        intercept = F.max(
            F.col(spell_type) - F.col(f"{spell_type}_slope") * F.col("length")
        )
        one_month_extreme = F.when((slope > 0) & (intercept > 0), slope + intercept)
        factors.append((intercept / one_month_extreme).alias(f"{spell_type}_memory"))
        factors.append((EXTREME_INDEX / one_month_extreme).alias(f"{spell_type}_gain"))
    return extremes.withColumns(slopes).groupBy("station").agg(*factors)


def _next_index(before: Column, month: Column) -> Column:
    """Advance the index to ``month`` using the duration factors for the current spell type."""
    previous_index = before.raw_index
    is_dry = F.when(previous_index == 0, month.z_index).otherwise(previous_index) < 0
    memory, gain = (
        F.when(is_dry, F.col(f"dry_{factor}")).otherwise(F.col(f"wet_{factor}"))
        for factor in ("memory", "gain")
    )
    decayed_index = previous_index * F.pow(
        memory, F.coalesce(month.month - before.last_month, F.lit(1))
    )
    return _build_state_struct(
        raw_index=decayed_index + month.z_index * gain, last_month=month.month
    )
