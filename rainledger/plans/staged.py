"""Point forecasts at station coordinates, run standalone or at the end of a four-stage pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.models import forecasts, linear
from rainledger.models.features import OLS_PRESET
from rainledger.plans import common
from rainledger.plans.catalogue import STATION_TABLE, STATIONS, export_stations
from rainledger.plans.training import MODEL, TRAINING, store_model, store_training_table
from rainledger.sources import storage, tables
from rainledger.sources.inputs import Inputs
from rainledger.sources.observations import QUARANTINE
from rainledger.sources.outputs import Outputs
from rainledger.sources.progress import Build, compute_fingerprint

POINTS = "predictions"
POINT_YEAR = 2016
POINT_COLUMNS = ["line_id", "station", "latitude", "longitude", "prediction"]
RUN_MARKER = "_STAGED_RUN"


def point_forecast(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
    year: int = POINT_YEAR,
    files: int = 1,
    overwrite: bool = False,
) -> DataFrame:
    """Forecast one year at every catalogued station's coordinates using the latest saved model.

    ``source`` is an input directory, or a station catalogue text file if ``model`` gives the path
    to the saved models. Writes ``prediction,latitude,longitude`` rows in catalogue order to the
    output path with the year appended. ``files`` sets the number of output files.
    """
    inputs = Inputs.around(spark, source, "station_lines", saved_models=model)
    output_path = (
        f"{output_dir or storage.new_shared_path(spark, 'output') + '/' + POINTS}{year}"
    )
    parent_dir, _, subdir = output_path.rpartition("/")
    outputs = Outputs(spark, parent_dir or ".", overwrite, [subdir])
    latest_model = linear.get_latest_model(inputs.table("saved_models"))
    predictions = storage.materialise(
        forecasts.forecast_by_station(latest_model, inputs.stations(), year)
    )
    _write_points(predictions, outputs, subdir, files)
    return predictions.select(*POINT_COLUMNS, "raw_score")


def staged_forecast_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = POINT_YEAR,
) -> DataFrame:
    """Run a resumable pipeline of catalogue export, training table, model fit and point forecast.

    Each stage reads the saved output of upstream stages. A rerun skips stages already completed
    with the same inputs, and rebuilds incomplete or stale stages and everything downstream of them.
    Existing output is only overwritten in a directory marked by an earlier staged run.
    """
    inputs = Inputs(spark, input_dir)
    predictions_subdir = f"{POINTS}{year}"
    outputs = _claim_outputs(
        spark, output_dir, [STATIONS, QUARANTINE, TRAINING, MODEL, predictions_subdir]
    )

    def read_stations() -> DataFrame:
        return tables.read_stations(spark, outputs.path(STATION_TABLE))

    def create_stage(subdir: str, *dependencies: str) -> Build:
        return Build(spark, outputs.path(subdir), *dependencies)

    catalogue_stage = create_stage(
        STATIONS, compute_fingerprint(spark, inputs.path("station_lines"))
    )
    if not catalogue_stage.is_finished():
        export_stations(inputs.catalogue_lines("station_lines"), outputs)
        catalogue_stage.finish()

    training_stage = create_stage(
        TRAINING,
        catalogue_stage.state(),
        compute_fingerprint(spark, inputs.path("observations")),
    )
    if not training_stage.is_finished():
        common.quarantine_unreadable(inputs, outputs)
        store_training_table(
            inputs.observations(), read_stations(), OLS_PRESET, outputs
        )
        training_stage.finish()

    model_stage = create_stage(MODEL, training_stage.state())
    if not model_stage.is_finished():
        store_model(
            tables.read_training(spark, outputs.path(TRAINING)), OLS_PRESET, outputs
        )
        model_stage.finish()

    latest_model = linear.get_latest_model(
        tables.read_models(spark, outputs.path(MODEL))
    )
    predictions = forecasts.forecast_by_station(latest_model, read_stations(), year)
    forecast_stage = create_stage(predictions_subdir, model_stage.state())
    if not forecast_stage.is_finished():
        _write_points(predictions, outputs, predictions_subdir)
        forecast_stage.finish()
    return predictions.select(*POINT_COLUMNS)


def _claim_outputs(
    spark: SparkSession, output_dir: str | None, subdirs: list[str]
) -> Outputs:
    """Return overwritable outputs, requiring ``subdirs`` to be absent if there is no run marker."""
    outputs = Outputs(spark, output_dir, overwrite=True)
    if not storage.exists(spark, outputs.path(RUN_MARKER)):
        outputs.require_absent(subdirs)
        storage.touch(spark, outputs.path(RUN_MARKER))
    return outputs


def _write_points(
    predictions: DataFrame, outputs: Outputs, subdir: str, files: int = 1
) -> None:
    outputs.csv(
        subdir,
        predictions.select("line_id", "prediction", "latitude", "longitude"),
        files,
    )
