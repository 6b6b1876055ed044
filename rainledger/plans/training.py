"""Jobs that prepare training data and fit linear models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.models import features, linear
from rainledger.models.features import (
    FEATURES,
    OLS_PRESET,
    RIDGE_PRESET,
    TrainingPreset,
    MinMaxScaling,
)
from rainledger.models.moments import compute_moments_by_key, merge_moments
from rainledger.operators import yearly
from rainledger.operators.countries import with_country_code
from rainledger.plans import common
from rainledger.sources import tables
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.inputs import Inputs
from rainledger.sources.outputs import Outputs
from rainledger.sources.storage import materialise

TRAINING = "training"
MODEL = "model"
WEIGHTS = [f"w_{feature}" for feature in FEATURES]
GRADIENT_DESCENT_SCHEMA = "iterations int, w_year double, w_latitude double, w_longitude double, train_mse double"


def training_table_build(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    station_text: str | None = None,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Write the training table of rounded yearly precipitation means and station coordinates.

    ``source`` is an input directory, or an observations directory if ``station_text`` gives the
    path to a raw or normalised catalogue. Malformed CSV lines are written to ``quarantine``, or
    fail the job if ``strict`` is set. Returns the table read back from storage.
    """
    inputs = Inputs.around(spark, source, "observations", station_lines=station_text)
    outputs = Outputs(spark, output_dir, overwrite, [TRAINING])
    common.quarantine_unreadable(inputs, outputs, strict)
    return store_training_table(
        inputs.observations(), inputs.stations(), OLS_PRESET, outputs
    )


def train_plain_model(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    split: str = "hash",
    seed: int = 0,
    overwrite: bool = False,
) -> DataFrame:
    """Fit an OLS model without an intercept, save it with its scaling bounds, and evaluate it.

    ``source`` is a saved training table, or an input directory from which one is built and saved
    first. The test error is computed by scoring the test set with the reloaded model. A fit with no
    unique solution is logged and returns no rows. ``split`` is ``hash`` (on station and year) or
    ``random``.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir, overwrite, [MODEL])
    if inputs.is_input_folder():
        common.quarantine_unreadable(inputs, outputs)
        training_table = store_training_table(
            inputs.observations(), inputs.stations(), OLS_PRESET, outputs
        )
    else:
        training_table = tables.read_training(spark, source)
    model_table = store_model(training_table, OLS_PRESET, outputs, seed, split)
    if reloaded_model := linear.get_latest_model(model_table):
        examples = features.split(
            yearly.known_means(training_table), OLS_PRESET.train_share, seed, split
        )
        test_metrics = linear.evaluate(
            examples.filter(~F.col("is_train")), reloaded_model
        )
        model_table = model_table.withColumn(
            "test_mse", test_metrics.select("mse").scalar()
        )
    return model_table.select(
        "n_train", "n_test", *WEIGHTS, "min_prcp", "max_prcp", "test_mse"
    )


def train_ridge_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = RIDGE_PRESET.penalty,
    split: str = "hash",
    seed: int = 0,
    overwrite: bool = False,
) -> DataFrame:
    """Fit the ridge model on unrounded means, save it with its scaling bounds, and report its MSE.

    Returns one row read back from ``model``, or no rows if no model could be fitted. The training
    table is written to ``training``. ``split`` is ``hash`` (on station and year) or ``random``.
    """
    inputs = Inputs(spark, input_dir)
    preset = replace(RIDGE_PRESET, penalty=penalty)
    outputs = Outputs(spark, output_dir, overwrite, [TRAINING, MODEL])
    common.quarantine_unreadable(inputs, outputs)
    training_table = store_training_table(
        inputs.observations(), inputs.stations(), preset, outputs
    )
    model_table = store_model(training_table, preset, outputs, seed, split)
    return model_table.select(
        "n_train", "n_test", *WEIGHTS, "intercept", "train_mse", "test_mse"
    )


def scaled_examples(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write the ridge model's scaling bounds and scaled examples with a deterministic split.

    The saved examples also include a ``features`` vector (year, latitude, longitude) for Spark ML.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir, overwrite, ["bounds", "examples"])
    means = yearly.known_means(yearly.compute_yearly_means(inputs.observations()))
    examples = materialise(means.join(inputs.stations(), "station"))
    bounds = outputs.table(
        "bounds", features.build_scaling_table(examples, RIDGE_PRESET)
    )
    scaling = MinMaxScaling.from_fields(bounds.fillna(0.0).first())
    scaled = features.split(
        features.scale_examples(examples, scaling), RIDGE_PRESET.train_share
    )
    columns = ["label", *(f"x_{feature}" for feature in FEATURES), "is_train"]
    assembled = features.assemble_features(
        scaled.select("station", "yy", "line_id", *columns)
    )
    return outputs.table("examples", assembled).drop("features")


def gradient_descent_fit(
    spark: SparkSession,
    input_dir: str,
    *,
    step: float = 0.1,
    max_iterations: int = 5000,
) -> DataFrame:
    """Fit the OLS model by gradient descent, to reproduce weights originally trained that way.

    Returns one row with the iteration count, weights and training MSE. Gradient descent stops
    before reaching the optimum that ``train_plain_model`` finds.
    """
    examples = common.examples(spark, input_dir, OLS_PRESET)
    moments_by_split = compute_moments_by_key(
        features.split(examples, OLS_PRESET.train_share), "is_train"
    )
    if True not in moments_by_split:
        return create_local_dataframe(spark, GRADIENT_DESCENT_SCHEMA)
    scaling = merge_moments(moments_by_split.values()).scaling(OLS_PRESET)
    model, iterations = linear.descend(
        moments_by_split[True], scaling, step, max_iterations
    )
    metrics = {"iterations": iterations, "train_mse": model.mse(moments_by_split[True])}
    return create_local_dataframe(
        spark, GRADIENT_DESCENT_SCHEMA, [model.fields() | metrics]
    )


def country_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = RIDGE_PRESET.penalty,
    overwrite: bool = False,
) -> DataFrame:
    """Fit a ridge model per country code, and save the models and scaling bounds in one table.

    A single linear model cannot capture precipitation worldwide. Returns one row per code. All
    models share global scaling bounds so that they are comparable.
    """
    outputs = Outputs(spark, output_dir, overwrite, ["country_models"])
    examples = with_country_code(common.examples(spark, input_dir))
    models = linear.train_per_group(
        examples, "code", replace(RIDGE_PRESET, penalty=penalty)
    )
    model_table = outputs.table("country_models", models)
    return model_table.select("code", "n_examples", *WEIGHTS, "intercept", "train_mse")


def store_training_table(
    observations: DataFrame,
    stations: DataFrame,
    preset: TrainingPreset,
    outputs: Outputs,
) -> DataFrame:
    """Write the preset's training table to ``training`` and read it back."""
    return outputs.table(
        TRAINING, features.build_training_table(observations, stations, preset.digits)
    )


def store_model(
    training_table: DataFrame,
    preset: TrainingPreset,
    outputs: Outputs,
    seed: int = 0,
    split: str = "hash",
) -> DataFrame:
    """Fit a model, write its weights, bounds and errors as a row in ``model``, and read it back."""
    return outputs.table(MODEL, linear.train(training_table, preset, seed, split))
