"""Jobs that aggregate observed yearly precipitation by station and country."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators import archive, countries, views, yearly
from rainledger.plans import common
from rainledger.plans.catalogue import COUNTRIES, export_countries
from rainledger.session import run_concurrently
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.inputs import Inputs
from rainledger.sources.observations import QUARANTINE, validate_lines, route_lines
from rainledger.sources.outputs import Outputs
from rainledger.sources.progress import Build, compute_fingerprint
from rainledger.sources.storage import materialise

log = logging.getLogger(__name__)

YEAR_FILES = "prevYears"
HISTORY_SCHEMA = "country string, yy int, avg_prcp double"
HISTORY_COLUMNS = ["country", "yy", "avg_prcp"]
BACKFILL_YEARS = (2000, 2001, 2002, 2003, 2004)


def country_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    country_list: str | None = None,
    names: str = "first_token",
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Export each country's observed mean precipitation for mapping, one file per year.

    Writes ``country,value`` files under ``prevYears/yy=<year>`` and reads them back. Unless
    ``names`` is ``full``, countries are grouped by the first token of their name, which can merge
    distinct countries. Malformed CSV lines are written to ``quarantine``, or fail the job if
    ``strict`` is set.
    """
    inputs = Inputs(spark, input_dir, country_lines=country_list)
    outputs = Outputs(spark, output_dir, overwrite, [COUNTRIES, YEAR_FILES])
    common.quarantine_unreadable(inputs, outputs, strict)
    history = compute_observed_history(inputs, names).select(*HISTORY_COLUMNS)
    saved_history, _ = run_concurrently(
        spark,
        lambda: outputs.csv_by_year(YEAR_FILES, history),
        lambda: export_countries(inputs.catalogue_lines("country_lines"), outputs),
    )
    log.info(
        "The history covers %d distinct years",
        countries.count_years(saved_history).first().n_years,
    )
    return saved_history


def country_history_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Export the history by full country name directly from raw CSV deliveries.

    Malformed lines are written to ``quarantine`` with their occurrence counts. Returns the rows
    read back from the yearly files, with the station count for each value.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir, overwrite, [QUARANTINE, YEAR_FILES])
    means, rejected_lines = archive.compute_means_and_rejects(
        route_lines(validate_lines(inputs.delivery_lines()))
    )
    outputs.table(QUARANTINE, rejected_lines)
    history = materialise(countries.history(means, inputs.countries()))
    saved_history = outputs.csv_by_year(YEAR_FILES, history.select(*HISTORY_COLUMNS))
    return history.drop("avg_prcp").join(saved_history, ["country", "yy"])


def country_history_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] = BACKFILL_YEARS,
    names: str = "full",
) -> DataFrame:
    """Overwrite the history partitions for the given years, leaving other partitions unchanged.

    Years already built from the same inputs are skipped, so an interrupted run can resume.
    Returns the rows read back from the requested partitions.
    """
    if not years:
        return create_local_dataframe(spark, HISTORY_SCHEMA)
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir, overwrite=True)
    fingerprint = compute_fingerprint(
        spark, inputs.path("observations"), inputs.path("country_lines")
    )
    partition_dirs = {year: f"{YEAR_FILES}/yy={year}" for year in years}
    builds = {
        year: Build(spark, outputs.path(partition_dirs[year]), fingerprint, names)
        for year in partition_dirs
    }

    pending_years = [year for year, build in builds.items() if not build.is_finished()]
    if pending_years:
        means = yearly.compute_yearly_means(
            yearly.select_years(inputs.observations(), pending_years)
        )
        history = materialise(countries.history(means, inputs.countries(), names))
        for year in pending_years:
            year_history = history.filter(F.col("yy") == year).select(
                "country", "avg_prcp"
            )
            outputs.csv(partition_dirs[year], year_history)
            builds[year].finish()

    saved_history = outputs.read_csv(YEAR_FILES, HISTORY_SCHEMA)
    return saved_history.filter(F.col("yy").isin(list(partition_dirs))).select(
        *HISTORY_COLUMNS
    )


def history_year_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the years in the history, per country and overall, to find gaps in map coverage.

    Returns one row per country with its first and last year. A year counts as empty if it has
    observations but no values.
    """
    return countries.compute_year_coverage(
        compute_observed_history(Inputs(spark, input_dir))
    )


def country_year_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the year-over-year change, five-year mean and dryness rank within each country.

    Returns one row per country and year with a value. The change is a ratio to the previous year,
    and is null if that year is missing or has zero precipitation.
    """
    return countries.compute_yearly_change(
        compute_observed_history(Inputs(spark, input_dir))
    )


def country_anomaly_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute yearly country anomalies against station baselines to allow for changing coverage.

    Returns one row per country and year, using complete years from stations that have at least
    five. A ``percent_of_usual`` of 100 indicates an average year.
    """
    country_entries = Inputs(spark, input_dir).countries()
    return countries.compute_anomaly_history(
        common.full_years(spark, input_dir), country_entries
    )


def precipitation_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise mean precipitation by country code and year, by code, by year and overall.

    ``code`` or ``period`` is ``all`` in rows that aggregate over that dimension. Every level is
    averaged directly from the yearly station means, not from lower-level subtotals.
    """
    return countries.roll_up_means(station_yearly_means(spark, input_dir))


def station_yearly_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute yearly mean precipitation per station, including stations not in the catalogue.

    Returns one row per station and year with precipitation observations. The mean is null if all
    their values are null.
    """
    return common.load_yearly_means(spark, input_dir)


def element_yearly_means_sql(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the archive's SQL views and query the yearly means of every element.

    Returns one row per station, element and year, with keys as they appear in the archive. The
    views ``dated_observations``, ``precipitation`` and ``yearly_means`` remain registered in the
    session for further queries.
    """
    views.register_views(Inputs(spark, input_dir).observations())
    return spark.sql(views.ELEMENT_YEARLY_MEANS_SQL)


def compute_observed_history(inputs: Inputs, names: str = "full") -> DataFrame:
    """Compute observed mean precipitation per country and year from the inputs."""
    return countries.history(
        yearly.compute_yearly_means(inputs.observations()), inputs.countries(), names
    )
