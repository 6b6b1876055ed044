"""Streaming jobs over the archive's change feed of inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators import changes, climate, daily, drought, yearly
from rainledger.sources.inputs import FILES_PER_BATCH, Inputs
from rainledger.sources.schemas import OBSERVATION_KEY, OBSERVATION_VALUE_COLUMNS
from rainledger.streaming.runner import StreamGroup

FEED = "observation_updates"


def stream_observation_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the current value of every key in the feed, even if changes arrive out of order.

    The latest change per key is stored in a table, so executors hold no state between batches.
    Each batch reads and rewrites only the affected partitions.
    """
    streams = StreamGroup(spark, output_dir, every)
    state_table = streams.outputs.keyed_table("state")

    def upsert_latest_changes(batch_df: DataFrame, _: int) -> None:
        state_table.upsert(
            changes.winners(batch_df, state_table.read(near=yearly.with_year(batch_df)))
        )

    with streams:
        feed = Inputs(spark, input_dir).stream(FEED, files_per_batch)
        streams.each_batch("winners", feed, upsert_latest_changes)
    return state_table.read().select(
        *OBSERVATION_KEY, "update_id", "deleted", "value", "qflag"
    )


def stream_feed_lateness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track feed volume and the arrival lag of new reports per day and country code.

    Returns one row per UTC issue date and country code, with redelivered changes deduplicated. An
    insert is late if it arrives more than a week after its observation date.
    """
    with StreamGroup(spark, output_dir, every) as streams:
        lateness_table = streams.outputs.keyed_table("lateness")
        feed = Inputs(spark, input_dir).stream(FEED, files_per_batch)
        change_metadata = feed.drop("element", *OBSERVATION_VALUE_COLUMNS)
        metrics = changes.lateness(change_metadata.dropDuplicates(["update_id"]))
        streams.each_batch(
            "lateness", metrics, lambda batch_df, _: lateness_table.upsert(batch_df)
        )
    return lateness_table.read()


def stream_record_rain_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert for each report that exceeds its station's archived daily rainfall record.

    Record highs are computed once and stored, so batches and restarts never rescan the archive.
    Alerts are rare, so new ones are deduplicated against the alerts table itself.
    """
    inputs = Inputs(spark, input_dir)
    streams = StreamGroup(spark, output_dir, every)
    record_highs = streams.outputs.keyed_table("records")
    alerts_table = streams.outputs.keyed_table("alerts")
    if not record_highs.exists():
        record_highs.replace(
            climate.find_record_highs(daily.build_station_months(inputs.observations()))
        )

    def emit_alerts(batch_df: DataFrame, _: int) -> None:
        exceedances = batch_df.join(record_highs.read(), "station").filter(
            "value > record_prcp"
        )
        new_alerts = exceedances.dropDuplicates(["update_id"]).join(
            alerts_table.read(), "update_id", "left_anti"
        )
        alerts_table.upsert(new_alerts)

    with streams:
        feed = inputs.stream(FEED, files_per_batch)
        streams.each_batch("alerts", changes.rain_reports(feed), emit_alerts)
    return alerts_table.read()


def stream_dry_streaks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each station's streak of dry days, updating it as corrections arrive.

    A late change can split or merge any past streak, so the latest change per key is stored and
    each batch recomputes the streaks of the affected stations from their buckets.
    """
    streams = StreamGroup(spark, output_dir, every)
    reports_table = streams.outputs.keyed_table("streak_reports")
    streaks_table = streams.outputs.keyed_table("streaks")

    def update_streaks(batch_df: DataFrame, _: int) -> None:
        upserted = reports_table.upsert(
            changes.winners(batch_df, reports_table.read(near=batch_df))
        )
        affected_stations = upserted.select("station").distinct()
        known_days = changes.known_days(reports_table.read(near=upserted)).join(
            affected_stations, "station", "left_semi"
        )
        streaks = affected_stations.join(
            drought.compute_dry_streaks(known_days), "station", "left"
        )
        streaks_table.upsert(streaks.withColumn("removed", F.col("last_day").isNull()))

    with streams:
        feed = Inputs(spark, input_dir).stream(FEED, files_per_batch)
        streams.each_batch("streaks", yearly.select_element(feed), update_streaks)
    return streaks_table.read()
