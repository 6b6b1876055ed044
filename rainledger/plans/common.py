"""Intermediate tables shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.models import features
from rainledger.operators import daily, stations, yearly
from rainledger.sources.inputs import Inputs
from rainledger.sources.lines import read_lines
from rainledger.sources.observations import (
    QUARANTINE,
    validate_lines,
    select_invalid_lines,
)
from rainledger.sources.outputs import Outputs


def quarantine_unreadable(
    inputs: Inputs, outputs: Outputs, strict: bool = False
) -> None:
    """Write unparseable lines to ``quarantine`` if the observations are raw CSV.

    With ``strict``, any non-blank invalid line raises ``ValueError`` and nothing is written.
    """
    if not inputs.is_text("observations"):
        return
    rejected = select_invalid_lines(
        validate_lines(read_lines(inputs.spark, inputs.path("observations")))
    )
    if strict and (first := rejected.filter("reason <> 'blank'").first()):
        raise ValueError(
            f"Unreadable line in {first.file_name} ({first.reason}): {first.line:.80}"
        )
    outputs.table(QUARANTINE, rejected)


def load_yearly_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load yearly precipitation means without quality filtering."""
    return yearly.compute_yearly_means(Inputs(spark, input_dir).observations())


def load_station_months(
    spark: SparkSession, input_dir: str, at_least: int = 0
) -> DataFrame:
    """Load quality-filtered daily rainfall, with one row per station and month."""
    return daily.build_station_months(Inputs(spark, input_dir).observations(), at_least)


def month_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load rainfall totals for complete months."""
    return daily.month_totals(load_station_months(spark, input_dir))


def full_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load rainfall means and maxima for nearly complete years."""
    return daily.full_years(load_station_months(spark, input_dir))


def positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load one position per catalogued station."""
    return stations.positions(Inputs(spark, input_dir).stations())


def load_full_years_with_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load full years with station coordinates, dropping stations that have none."""
    return stations.attach_coordinates(
        full_years(spark, input_dir), positions(spark, input_dir)
    )


def load_weather_months(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load quality-filtered daily rain, snow and temperatures, one row per station and month."""
    element_months = daily.build_element_months(Inputs(spark, input_dir).observations())
    return daily.pivot_weather_months(element_months.repartition("station"))


def examples(
    spark: SparkSession,
    input_dir: str,
    preset: features.TrainingPreset = features.RIDGE_PRESET,
) -> DataFrame:
    """Load labelled examples for the linear model."""
    inputs = Inputs(spark, input_dir)
    return features.examples(inputs.observations(), inputs.stations(), preset)
