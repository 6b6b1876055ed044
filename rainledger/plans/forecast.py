"""Jobs that forecast precipitation per country."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rainledger.models import features, forecasts, linear
from rainledger.models.features import RIDGE_PRESET
from rainledger.models.linear import LinearModel
from rainledger.plans import common
from rainledger.plans.catalogue import (
    COUNTRIES,
    STATION_TABLE,
    STATIONS,
    export_countries,
    export_stations,
)
from rainledger.plans.history import compute_observed_history
from rainledger.plans.training import MODEL, TRAINING, store_model, store_training_table
from rainledger.session import run_concurrently
from rainledger.sources import catalogues, tables
from rainledger.sources.inputs import Inputs
from rainledger.sources.outputs import Outputs
from rainledger.sources.storage import materialise

PREDICTION = "prediction"
FORECAST_YEAR = 2020


def country_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = FORECAST_YEAR,
    penalty: float = RIDGE_PRESET.penalty,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Fit the ridge model and forecast one year for every country using the legacy rules.

    These rules keep results comparable with earlier exports: countries are grouped by the first
    token of their name, coordinates are scaled by the bounds of the whole catalogue, and scores are
    rescaled using a fixed range of 0 to 8000. For results in physical units, run
    ``country_forecast_corrected``. Malformed CSV lines are written to ``quarantine``, or fail the
    job if ``strict`` is set.
    """
    outputs = _create_forecast_outputs(spark, output_dir, year, overwrite)
    model, stations, countries = _prepare_model_and_catalogues(
        Inputs(spark, input_dir), outputs, penalty, strict
    )
    if model:
        model = forecasts.with_fixed_range(
            forecasts.with_catalogue_bounds(model, stations)
        )
    forecast = forecasts.forecast_by_country(
        model, stations, countries, year, names="first_token"
    )
    return outputs.csv(f"{PREDICTION}/{year}", forecast.select("country", "avg_prcp"))


def country_forecast_corrected(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = FORECAST_YEAR,
    penalty: float = RIDGE_PRESET.penalty,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Fit the ridge model and forecast precipitation by full country name, in 0.1 mm per day.

    Station features are scaled by the bounds saved with the model. Returns one row per country with
    the count and mean of its station forecasts, and writes a ``country,value`` file to
    ``prediction/<year>``. Malformed CSV lines are written to ``quarantine``, or fail the job if
    ``strict`` is set.
    """
    outputs = _create_forecast_outputs(spark, output_dir, year, overwrite)
    model, stations, countries = _prepare_model_and_catalogues(
        Inputs(spark, input_dir), outputs, penalty, strict
    )
    forecast = materialise(
        forecasts.forecast_by_country(model, stations, countries, year)
    )
    outputs.csv(f"{PREDICTION}/{year}", forecast.select("country", "avg_prcp"))
    return forecast.select("country", "n_forecasts", "avg_prcp")


def country_forecast_horizon(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_year: int = 2016,
    last_year: int = 2050,
    model: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Forecast a range of years for every country using the latest saved model.

    Writes one ``country,value`` file per year under ``prediction/<year>``. ``overwrite`` replaces
    the entire ``prediction`` directory, so it never mixes forecasts from different models.
    """
    inputs = Inputs(spark, input_dir, saved_models=model)
    outputs = Outputs(spark, output_dir, overwrite, [PREDICTION])
    latest_model = linear.get_latest_model(inputs.table("saved_models"))
    forecast = forecasts.forecast_year_range(
        latest_model, inputs.stations(), inputs.countries(), first_year, last_year
    )
    forecast = materialise(forecast)
    outputs.csv_by_plain_year(PREDICTION, forecast.select("country", "yy", "avg_prcp"))
    return forecast


def country_drought_outlook(
    spark: SparkSession,
    input_dir: str,
    *,
    year: int = FORECAST_YEAR,
    model: str | None = None,
) -> DataFrame:
    """Compare each country's forecast with its history to show where less rain is expected.

    Returns one row per country that has both a history and a forecast. ``percent_of_history`` is
    below 100 where the latest saved model predicts a year drier than the historical mean.
    """
    inputs = Inputs(spark, input_dir, saved_models=model)
    latest_model = linear.get_latest_model(inputs.table("saved_models"))
    forecast = forecasts.forecast_by_country(
        latest_model, inputs.stations(), inputs.countries(), year
    )
    return forecasts.compare_to_history(compute_observed_history(inputs), forecast)


def forecast_intervals(
    spark: SparkSession, input_dir: str, *, year: int = FORECAST_YEAR
) -> DataFrame:
    """Compute each station's forecast with a 95% prediction interval.

    Returns one row per station entry, from an OLS fit on all examples. The interval is
    ``prediction`` plus or minus ``half_width``, and widens with distance from the observed
    locations and years.
    """
    inputs = Inputs(spark, input_dir)
    stations = inputs.stations()
    examples = features.examples(inputs.observations(), stations)
    return forecasts.forecast_with_intervals(examples, stations, year)


def _create_forecast_outputs(
    spark: SparkSession, output_dir: str | None, year: int, overwrite: bool
) -> Outputs:
    subdirs = [STATIONS, COUNTRIES, TRAINING, MODEL, f"{PREDICTION}/{year}"]
    return Outputs(spark, output_dir, overwrite, subdirs)


def _prepare_model_and_catalogues(
    inputs: Inputs, outputs: Outputs, penalty: float, strict: bool
) -> tuple[LinearModel | None, DataFrame, DataFrame]:
    """Write the catalogues, training table and model, and return the saved model and catalogues."""
    common.quarantine_unreadable(inputs, outputs, strict)
    preset = replace(RIDGE_PRESET, penalty=penalty)
    observations = inputs.observations()
    station_lines, country_lines = map(
        inputs.catalogue_lines, ("station_lines", "country_lines")
    )

    def train_model() -> LinearModel | None:
        stations = catalogues.station_entries(station_lines)
        training_table = store_training_table(observations, stations, preset, outputs)
        return linear.get_latest_model(store_model(training_table, preset, outputs))

    model, _, countries = run_concurrently(
        inputs.spark,
        train_model,
        lambda: export_stations(station_lines, outputs),
        lambda: export_countries(country_lines, outputs),
    )
    return (
        model,
        tables.read_stations(inputs.spark, outputs.path(STATION_TABLE)),
        countries,
    )
