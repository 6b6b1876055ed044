"""Streaming jobs that ingest CSV deliveries and update the country history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators import countries, yearly
from rainledger.sources import observations
from rainledger.sources.inputs import FILES_PER_BATCH, Inputs
from rainledger.streaming.runner import StreamGroup


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Watch a landing folder and append each delivered CSV file to the table exactly once.

    ``source`` is the landing folder or an input folder. In a single commit, each micro-batch
    appends its reports, partitioned by year, to ``lines/part=observations`` and its invalid lines
    to ``lines/part=quarantine``. Returns a summary of the reports per element and year.
    """
    inputs = Inputs.around(spark, source, "observation_lines")
    validated_lines = observations.validate_lines(
        inputs.stream("observation_lines", files_per_batch)
    )
    routed_lines = observations.route_lines(validated_lines)
    with StreamGroup(spark, output_dir, every) as streams:
        streams.append("lines", routed_lines, divided_by=["part", "yy"])
    return (
        streams.appended("lines", routed_lines)
        .filter(F.col("part") == observations.REPORTS)
        .groupBy("element", "yy")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("station").alias("n_stations"),
            F.count("value").alias("n_values"),
            F.sum("value").alias("value_sum"),
        )
    )


def stream_country_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the yearly means and country history, with no limit on late data.

    The streaming state is one sum and count per station-year. Each micro-batch upserts the changed
    means, then recomputes the history of the affected years. Other years are not read or written.
    """
    inputs = Inputs(spark, input_dir)
    streams = StreamGroup(spark, output_dir, every)
    country_entries = inputs.countries()
    means_table, history_table = map(
        streams.outputs.keyed_table, ("history_means", "history")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updated_means = means_table.upsert(batch_df)
        history_table.upsert(
            countries.history(means_table.read(near=updated_means), country_entries)
        )

    with streams:
        report_stream = inputs.stream("observations", files_per_batch)
        streams.each_batch(
            "history", yearly.compute_yearly_means(report_stream), upsert_batch
        )
    return history_table.read()
