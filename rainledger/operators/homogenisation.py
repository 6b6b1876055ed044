"""Homogenise monthly series by iteratively detecting and adjusting breakpoints against neighbours.

Moving or replacing a gauge changes the measured amounts, but not the number of rainy days. A
month's *catch*, the sum of the cube roots of its amounts, is therefore compared with the value
expected from its rainy days and its neighbours' catch. Cube roots limit the effect of single
storms. Weather cancels out in that ratio, so a step indicates a gauge change (Alexandersson 1986).

Each iteration splits every segment at its strongest step, unless a neighbour's step may have
induced it, and rescales all segments to the latest one. The next iteration tests the new segments
against the adjusted neighbours. The strongest step overall is never filtered out, so every
iteration adds a breakpoint. The loop ends when no significant step remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates
from rainledger.functions.stats import clamp
from rainledger.operators import daily
from rainledger.operators.nearest import neighbours
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.storage import materialise

SEGMENTS_SCHEMA = (
    "station string, since int, until int, levelling double, factor double"
)
MIN_RECORD_MONTHS = 36
MIN_SEGMENT_MONTHS = 12
MIN_NEIGHBOURS = 2
STEP_TOLERANCE_MONTHS = 12
MAX_CORRELATION = 0.999
# Weight of the prior (an average month), expressed as rainy days at neighbours of weight 1.
ORDINARY_DAYS = 60.0

# Significance threshold for a segment's strongest step, in standard errors. The false positive
# rate on homogeneous series is about 1 in 60.
STEP_CRITICAL_VALUE = 3.2


def homogenise(
    months: DataFrame, positions: DataFrame, k: int = 8, radius_km: float = 1000.0
) -> DataFrame:
    """Return monthly totals with ``factor`` and ``adjusted_total``, scaled to the latest segment.

    ``is_break`` marks the first month after a shift. A station needs two positively correlated
    neighbours with long records to be tested; otherwise its ``n_neighbours`` is 0 and its factor 1.
    """
    series = materialise(_with_gauge_catch(daily.filter_complete_months(months)))
    links = materialise(_build_weighted_links(series, positions, k, radius_km))

    segments = create_local_dataframe(months.sparkSession, SEGMENTS_SCHEMA)
    active_links = links
    while True:
        comparisons = materialise(
            _with_expected_catch(_assign_segments(series, segments), active_links)
        )
        steps = materialise(_find_strongest_steps(comparisons))
        if steps.isEmpty():
            break
        breakpoints = materialise(_filter_neighbour_induced_steps(steps, links))
        unchanged = segments.join(breakpoints, "station", "left_anti")
        segments = materialise(
            unchanged.unionByName(_rebuild_segments(comparisons, breakpoints))
        )
        active_links = _filter_affected_links(links, steps)

    neighbour_counts = links.groupBy("station").agg(
        F.count("*").cast("int").alias("n_neighbours")
    )
    return (
        _assign_segments(series, segments)
        .join(neighbour_counts, "station", "left")
        .select(
            "station",
            *dates.year_month_columns(F.col("month")),
            "total",
            "factor",
            (F.col("total") * F.col("factor")).alias("adjusted_total"),
            (F.col("month") == F.col("since")).alias("is_break"),
            F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
        )
    )


def _with_gauge_catch(months: DataFrame) -> DataFrame:
    """Add each month's ``rainy_days``, ``catch`` and the ``usual`` catch for that many rainy days.

    Rainfall intensity increases with the number of rainy days, following a power law fitted per
    station. ``exposure`` is the number of rainy days weighted by that intensity.
    """

    def station_sum(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("station"))

    positive_amounts = F.filter("amounts", lambda amount: amount > 0)
    cube_root_sum = F.aggregate(
        positive_amounts, F.lit(0.0), lambda acc, x: acc + F.cbrt(x)
    )
    days = F.col("rainy_days")
    catch = F.col("catch")
    centred_log_days = F.col("often")
    log_days = F.log(F.greatest(days, F.lit(1)))
    catch_per_day = F.try_divide(station_sum(catch), station_sum(days))
    # Adding 1 to the denominator keeps the exponent at 0 when the rainy day count is constant.
    exponent = F.try_divide(
        station_sum(catch * centred_log_days),
        catch_per_day * (station_sum(days * centred_log_days * centred_log_days) + 1),
    )
    catch_per_exposure = F.try_divide(
        station_sum(catch), station_sum(F.col("exposure"))
    )
    return (
        months.withColumns(
            {"rainy_days": F.size(positive_amounts), "catch": cube_root_sum}
        )
        .select("station", "month", "total", days, catch)
        .withColumn(
            "often",
            log_days - F.try_divide(station_sum(days * log_days), station_sum(days)),
        )
        .withColumn("exposure", days * F.exp(exponent * centred_log_days))
        .withColumn("usual", F.col("exposure") * catch_per_exposure)
        .drop("often")
    )


def _build_weighted_links(
    series: DataFrame, positions: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Return station-neighbour links, with explained over unexplained variance as ``weight``.

    The correlation uses rainy day counts, which are unaffected by a shift in either gauge.
    """
    eligible_stations = (
        series.groupBy("station").count().filter(F.col("count") >= MIN_RECORD_MONTHS)
    )
    links = neighbours(
        positions.join(eligible_stations, "station", "left_semi"), k, radius_km
    )
    neighbour_series = series.select("station", "month", "rainy_days").toDF(
        "neighbour", "month", "theirs"
    )
    stddev_product = F.stddev_pop("rainy_days") * F.stddev_pop("theirs")
    correlation = F.try_divide(F.covar_pop("rainy_days", "theirs"), stddev_product)
    r_squared = F.pow(clamp(F.col("correlation"), 0.0, MAX_CORRELATION), 2)
    return (
        links.join(neighbour_series, "neighbour")
        .join(series, ["station", "month"])
        .groupBy("station", "neighbour")
        .agg(
            F.when(F.count("*") >= MIN_SEGMENT_MONTHS, correlation).alias("correlation")
        )
        .filter(F.col("correlation") > 0)
        .withColumn("n", F.count("*").over(Window.partitionBy("station")))
        .filter(F.col("n") >= MIN_NEIGHBOURS)
        .select("station", "neighbour", (r_squared / (1 - r_squared)).alias("weight"))
    )


def _assign_segments(series: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each month to its segment, defaulting to a single unadjusted segment per station."""
    in_segment = F.expr(
        "station = owner AND month >= since AND (month < until OR until IS NULL)"
    )
    joined = series.join(
        segments.withColumnRenamed("station", "owner"), in_segment, "left"
    )
    return joined.fillna({"since": 0, "levelling": 1.0, "factor": 1.0})


def _with_expected_catch(series: DataFrame, links: DataFrame) -> DataFrame:
    """Return months with an ``expected`` catch: ``usual`` scaled by the neighbours' catch ratio."""
    catch_ratio = F.try_divide(F.col("catch") * F.col("levelling"), "usual")
    effective_weight = F.col("weight") * F.col("exposure")
    weighted_anomaly = F.coalesce(
        F.sum(effective_weight * (catch_ratio - 1)), F.lit(0.0)
    )
    reference_series = (
        links.join(series.withColumnRenamed("station", "neighbour"), "neighbour")
        .groupBy("station", "month")
        .agg(
            (1 + weighted_anomaly / (F.sum(effective_weight) + ORDINARY_DAYS)).alias(
                "heaviness"
            )
        )
    )
    expected = (F.col("usual") * F.col("heaviness")).alias("expected")
    comparisons = series.join(reference_series, ["station", "month"])
    return comparisons.select("station", "month", "since", "catch", expected).dropna()


def _find_strongest_steps(comparisons: DataFrame) -> DataFrame:
    """Return the ``month`` and relative ``size`` of each segment's strongest significant step.

    ``strength`` is the absolute cumulative residual before that month, in standard errors. The
    variance of a catch is assumed to grow with its expected value, so dry months get little weight.
    """
    segment_window = Window.partitionBy("station", "since")
    preceding_window = segment_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    level = F.try_divide(
        F.sum("catch").over(segment_window), F.sum("expected").over(segment_window)
    )
    residual = F.col("excess")
    fraction = F.try_divide(
        F.sum("expected").over(preceding_window), F.sum("expected").over(segment_window)
    )
    variance = (
        F.sum(residual * residual).over(segment_window) * fraction * (1 - fraction)
    )
    n = F.count("*").over(segment_window)
    n_before = F.count("*").over(preceding_window)
    # Variance below this threshold is floating-point noise.
    is_testable = (F.least(n_before, n - n_before) >= MIN_SEGMENT_MONTHS) & (
        variance > 1e-6
    )
    abs_cusum = F.abs(F.sum(residual).over(preceding_window))
    strength = F.when(is_testable, abs_cusum / F.sqrt(variance))
    size = F.try_divide(
        abs_cusum, F.sum("catch").over(segment_window) * fraction * (1 - fraction)
    )
    return (
        comparisons.withColumn("excess", F.col("catch") - level * F.col("expected"))
        .withColumns({"strength": strength, "size": size})
        .filter(F.col("strength") > STEP_CRITICAL_VALUE)
        .groupBy("station", "since")
        .agg(F.max(F.struct("strength", "month", "size")).alias("step"))
        .select("station", "step.*")
    )


def _filter_neighbour_induced_steps(steps: DataFrame, links: DataFrame) -> DataFrame:
    """Drop steps a neighbour may have induced, returning ``station`` and ``month`` for the rest.

    A step is deferred to the next iteration if a neighbour has a stronger one that either occurs
    at about the same time or is more than twice its size.
    """
    neighbour_steps = steps.select(
        F.col("station").alias("neighbour"), F.struct("*").alias("rival")
    )
    neighbour_step = F.col("rival")
    is_concurrent = (
        F.abs(neighbour_step.month - F.col("month")) <= STEP_TOLERANCE_MONTHS
    )
    is_induced = (neighbour_step.strength > F.col("strength")) & (
        is_concurrent | (neighbour_step.size > 2 * F.col("size"))
    )
    induced_steps = (
        steps.join(links, "station")
        .join(neighbour_steps, "neighbour")
        .filter(is_induced)
    )
    return steps.join(induced_steps, ["station", "month"], "left_anti").select(
        "station", "month"
    )


def _rebuild_segments(comparisons: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Recompute all segments for stations with new breakpoints.

    ``levelling`` scales a segment's catch to the level of the whole record. ``factor`` scales its
    amounts to the level of the latest segment with any rain.
    """
    station_window = Window.partitionBy("station")
    catch = F.col("catch")
    expected = F.col("expected")
    level = F.col("level")
    overall_level = F.try_divide(
        F.sum(catch).over(station_window), F.sum(expected).over(station_window)
    )
    latest_level = F.first(level, ignorenulls=True).over(
        station_window.orderBy(F.desc("since"))
    )
    return (
        comparisons.join(breakpoints, "station", "left_semi")
        .join(
            breakpoints.withColumn("new_since", F.col("month")),
            ["station", "month"],
            "left",
        )
        .withColumn(
            "since",
            F.greatest(
                "since", F.max("new_since").over(station_window.orderBy("month"))
            ),
        )
        .groupBy("station", "since")
        .agg(F.sum(catch).alias("catch"), F.sum(expected).alias("expected"))
        .withColumn("level", F.when(catch > 0, F.try_divide(catch, expected)))
        .select(
            "station",
            "since",
            F.lead("since").over(station_window.orderBy("since")).alias("until"),
            (overall_level / level).alias("levelling"),
            F.pow(latest_level / level, 3).alias("factor"),
        )
    )


def _filter_affected_links(links: DataFrame, steps: DataFrame) -> DataFrame:
    """Return all links of stations that have a step or a neighbour with one."""
    endpoints = links.select(
        "station", F.explode(F.array("station", "neighbour")).alias("end")
    )
    affected_stations = endpoints.join(
        steps.select(F.col("station").alias("end")), "end", "left_semi"
    )
    return links.join(affected_stations, "station", "left_semi")
