"""Archive maintenance: compaction, inventory and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates, day_sets
from rainledger.operators import packing, sieve
from rainledger.operators.countries import with_country_code
from rainledger.operators.yearly import PRECIPITATION
from rainledger.sources.observations import REJECT_REASONS
from rainledger.sources.schemas import OBSERVATION_KEY, OBSERVATION_VALUE_COLUMNS
from rainledger.sources.storage import materialise


def deduplicate_observations(
    observations: DataFrame, candidate_keys: DataFrame | None = None
) -> DataFrame:
    """Keep one observation per station, date and element, with row and distinct value counts.

    Prefer non-null values, then rows without a quality flag, then the largest value. Map-side
    aggregation reduces each key to its preferred row and distinct values before the only shuffle,
    so heavily duplicated keys do not cause skew.

    If ``candidate_keys`` from :func:`find_candidate_duplicate_keys` is provided, rows known to be
    unique bypass the shuffle.
    """
    if candidate_keys is not None:
        candidates, unique = sieve.split(observations, candidate_keys, *OBSERVATION_KEY)
        counts = F.lit(1).cast("bigint"), F.col("value").isNotNull().cast("bigint")
        return deduplicate_observations(candidates).union(
            unique.select(*OBSERVATION_KEY, *OBSERVATION_VALUE_COLUMNS, *counts)
        )

    priority = F.struct(
        F.col("value").isNotNull(), F.col("qflag").isNull(), *OBSERVATION_VALUE_COLUMNS
    )
    return observations.groupBy(*OBSERVATION_KEY).agg(
        *(F.max(priority)[name].alias(name) for name in OBSERVATION_VALUE_COLUMNS),
        F.count("*").alias("n_rows"),
        F.size(F.collect_set("value")).cast("bigint").alias("n_values"),
    )


def find_candidate_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return all duplicated keys, possibly with false positives from the same months.

    Only monthly aggregates are shuffled.
    """
    day = F.col("day")
    months = packing.group_by_month(observations, "station", "element").agg(
        (F.count("*") > F.bit_count(day_sets.collect_days(day))).alias("has_repeats"),
        day_sets.collect_duplicate_days(day).alias("days"),
    )
    days = months.filter("has_repeats").withColumn(
        "day", F.explode_outer(_day_set_to_array(F.col("days")))
    )
    date = (F.col("base") + day).cast(observations.schema["date"].dataType)
    return days.withColumn("date", date).select(*OBSERVATION_KEY)


def build_inventory(observations: DataFrame) -> DataFrame:
    """Summarise row counts, data quality and period of record per station and element.

    A day counts as reported if it has a valid date and a non-null value. Only monthly aggregates
    are shuffled and sorted.
    """
    is_valid_date = F.col("is_real")
    has_value = F.col("value").isNotNull()
    counts = {
        "n_rows": F.count("*"),
        "n_null": F.count_if(~has_value),
        "n_flagged": F.count("qflag"),
        "n_bad_dates": F.count_if(~is_valid_date),
    }
    validated = observations.withColumn("is_real", dates.is_valid_date(F.col("date")))
    month = dates.to_month_index(F.col("base"))
    reported_days = day_sets.collect_days(
        F.when(is_valid_date & has_value, F.col("day"))
    )
    months = packing.group_by_month(validated, "station", "element").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.bit_count(reported_days).alias("n_days"),
        dates.date_from_month_index(month, day_sets.first(reported_days)).alias(
            "first_day"
        ),
        dates.date_from_month_index(month, day_sets.last(reported_days)).alias(
            "last_day"
        ),
        day_sets.longest_gap(reported_days).alias("gap_within"),
    )
    series_window = Window.partitionBy("station", "element").orderBy("base")
    previous_day = F.max("last_day").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        months.withColumn("gap_before", F.datediff("first_day", previous_day) - 1)
        .groupBy("station", "element")
        .agg(
            *(F.sum(name).alias(name) for name in [*counts, "n_days"]),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max(F.greatest("gap_before", "gap_within")).alias("longest_gap"),
        )
    )


def audit_deliveries(
    checked_lines: DataFrame, candidate_keys: DataFrame | None = None
) -> DataFrame:
    """Count each file's rejected lines by reason, and its parseable, irregular and duplicate lines.

    Duplicates are detected by comparing the full line text. If ``candidate_keys`` from
    :func:`find_candidate_duplicate_line_keys` is provided, lines known to be unique are counted
    without being shuffled.
    """
    reason = F.col("reason")
    is_parseable = is_candidate = reason.isNull()
    if candidate_keys is not None:
        checked_lines = sieve.flag_possible_matches(
            _with_line_key(checked_lines), candidate_keys, "series", "place"
        )
        is_candidate = is_parseable & F.col(sieve.MAY_MATCH)
    line_counts = checked_lines.groupBy(
        "file_name",
        "reason",
        "is_regular",
        F.when(is_candidate, F.col("line")).alias("line"),
    ).count()

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return line_counts.groupBy("file_name").agg(
        F.sum("count").alias("n_lines"),
        *(
            count_lines_where(reason == name).alias(f"n_{name}")
            for name in REJECT_REASONS
        ),
        count_lines_where(is_parseable).alias("n_readable"),
        count_lines_where(is_parseable & ~F.col("is_regular")).alias("n_irregular"),
        (count_lines_where(F.col("line").isNotNull()) - F.count("line")).alias(
            "n_repeats"
        ),
    )


def find_candidate_duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """Return the (``series``, ``place``) key of every line duplicated within its file.

    The result may include false positives. Lines are not parsed, and only one narrow row per file,
    station, element and month is shuffled.
    """
    duplicate_slots = day_sets.collect_duplicate_days(F.col("place")).alias("places")
    months = (
        _with_line_key(lines)
        .groupBy("series")
        .agg(duplicate_slots)
        .filter(F.col("places") != 0)
    )
    return months.select(
        "series", F.explode(_day_set_to_array(F.col("places"))).alias("place")
    )


def find_first_invalid_lines(checked_lines: DataFrame) -> DataFrame:
    """Find each file's first non-blank line that does not parse as exactly eight valid fields.

    ``fault_line`` is the 1-based line number and ``fault`` is the first failed check. The line
    number is computed by counting preceding lines, which avoids sorting the file.
    """
    reason = F.col("reason")
    position = F.struct("block", "line_id")
    error = F.when(~F.col("is_regular"), "field_count")
    for name in OBSERVATION_KEY:
        error = error.when(F.col(name).isNull(), name)
    invalid_lines = checked_lines.filter(
        F.coalesce(reason != "blank", ~F.col("is_regular"))
    )
    first_errors = invalid_lines.groupBy("file_name").agg(
        F.min(position).alias("first"),
        F.min_by(error.otherwise("value"), position).alias("fault"),
    )
    leading_lines = checked_lines.join(materialise(first_errors), "file_name").filter(
        position <= F.col("first")
    )
    line_numbers = leading_lines.groupBy("file_name", "fault").agg(
        F.count("*").alias("fault_line")
    )
    return line_numbers.select("file_name", "fault_line", "fault")


def compute_means_and_rejects(routed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the yearly means and the rejected lines with their ``copies`` count, in one scan.

    Both outputs share one aggregation, which groups parseable lines by station and year, and
    rejected lines by file and raw text.
    """
    is_parseable = F.col("reason").isNull()
    source_file = F.when(~is_parseable, F.col("file_name")).alias("file_name")
    aggregated = materialise(
        routed_lines.filter(~is_parseable | (F.col("element") == PRECIPITATION))
        .groupBy("station", "yy", source_file, "line", "reason")
        .agg(
            F.count("*").alias("copies"),
            F.count("value").alias("n_values"),
            F.avg("value").alias("avg_prcp"),
        )
    )
    return (
        aggregated.filter(is_parseable).select("station", "yy", "n_values", "avg_prcp"),
        aggregated.filter(~is_parseable).select(
            "file_name", "line", "reason", "copies"
        ),
    )


def audit_catalogue_joins(
    means: DataFrame, stations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Report whether the catalogue joins drop or duplicate each observed or catalogued station."""
    observed = means.select("station", F.lit(True).alias("is_year"))
    catalogued = stations.select("station", F.lit(False).alias("is_year"))
    per_station = (
        observed.unionByName(catalogued)
        .groupBy("station")
        .agg(
            F.count_if("is_year").alias("n_years"),
            F.count_if(~F.col("is_year")).alias("n_station_entries"),
        )
    )
    count_columns = ["n_station_entries", "n_country_entries"]
    return (
        with_country_code(per_station)
        .join(countries.groupBy("code").count(), "code", "left")
        .withColumn("n_country_entries", F.coalesce("count", F.lit(0)))
        .select(
            "station",
            "n_years",
            *count_columns,
            ((F.col("n_years") > 0) & (F.least(*count_columns) == 0)).alias("dropped"),
            (F.greatest(*count_columns) > 1).alias("multiplied"),
        )
    )


def _with_line_key(lines: DataFrame) -> DataFrame:
    """Add ``series`` (a hash of file, station, month and element) and ``place`` (the day slot).

    Identical lines in a file always get the same key, even if malformed. A key collision between
    different lines only costs an extra comparison.
    """
    # Slice as binary because a line may not be valid UTF-8.
    date_prefix = F.substring_index("line", ",", 2).cast("binary")
    key_prefix = F.substring_index("line", ",", 3).cast("binary")
    date_end = F.length(date_prefix)
    series = F.xxhash64(
        "file_name",
        F.substring(date_prefix, 1, date_end - 2),
        F.substr(key_prefix, date_end + 1),
    )
    tens, units = (
        F.ascii(F.substring(date_prefix, offset, 1).cast("string"))
        for offset in (-2, -1)
    )
    return lines.withColumns(
        {"series": series, "place": (10 * tens + units) % packing.DAY_SLOTS + 1}
    )


def _day_set_to_array(day_set: Column) -> Column:
    all_days = F.sequence(F.lit(1), F.lit(packing.DAY_SLOTS))
    return F.filter(all_days, lambda day: day_sets.contains_day(day_set, day))
