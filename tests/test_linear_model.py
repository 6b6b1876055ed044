"""Tests for the linear model (against NumPy and Spark ML) and its training and forecast jobs."""

import logging
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from rainledger.models import features, forecasts, linear
from rainledger.models.features import OLS_PRESET, RIDGE_PRESET
from rainledger.models.moments import (
    compute_moments_by_key,
    compute_moments,
    merge_moments,
)
from rainledger.plans import catalogue, forecast, staged, training
from rainledger.sources.schemas import STATIONS_SCHEMA, TRAINING_SCHEMA
from tests.compare import assert_rows_equal, fetch_expected_rows
from tests.files import read_csv_rows, list_data_files, stopped_before_marking
from tests.made_up import make_df

SCALED_COLUMNS = ["x_year", "x_latitude", "x_longitude"]


def linear_target(year, latitude, longitude):
    return 20 + 0.5 * (year - 2000) - 0.1 * latitude + 0.02 * longitude


def make_linear_examples(spark, noise):
    rng = np.random.default_rng(0)
    locations = rng.uniform(-80, 80, (60, 2)).tolist()
    rows = [
        (
            linear_target(year, *location) + rng.normal(0, noise),
            f"AA{index}",
            year,
            *location,
        )
        for index, location in enumerate(locations)
        for year in range(2000, 2006)
    ]
    return make_df(spark, TRAINING_SCHEMA, rows)


@pytest.fixture(scope="module")
def examples(spark):
    return make_linear_examples(spark, noise=3)


def fitted(examples, preset):
    return linear.get_latest_model(
        linear.train(examples, replace(preset, train_share=1.0))
    )


def test_model_recovers_and_extrapolates_noiseless_linear_target(spark):
    model = fitted(
        make_linear_examples(spark, noise=0), replace(RIDGE_PRESET, penalty=0)
    )
    extrapolated_df = forecasts.forecast_by_station(
        model, make_df(spark, STATIONS_SCHEMA, [(1, "ZZ", 90, -180)]), 2100
    )
    assert extrapolated_df.first().prediction == pytest.approx(
        linear_target(2100, 90, -180)
    )


def test_ridge_penalty_applies_to_intercept(examples):
    model = fitted(examples, RIDGE_PRESET)
    scaled_pdf = features.scale_examples(examples, model.scaling).toPandas()
    design_matrix = np.column_stack(
        [scaled_pdf[SCALED_COLUMNS], np.ones(len(scaled_pdf))]
    )
    penalty_matrix = np.sqrt(RIDGE_PRESET.penalty * len(scaled_pdf)) * np.eye(4)
    expected = np.linalg.lstsq(
        np.vstack([design_matrix, penalty_matrix]), [*scaled_pdf.label, 0, 0, 0, 0]
    )[0]
    assert [*model.weights, model.intercept] == pytest.approx(expected)


def test_ols_fit_matches_spark_ml(examples):
    model = fitted(examples, OLS_PRESET)
    features_df = features.assemble_features(
        features.scale_examples(examples, model.scaling)
    )
    expected = LinearRegression(fitIntercept=False, solver="normal").fit(features_df)
    assert model.weights == pytest.approx(expected.coefficients.toArray())
    mse = linear.evaluate(examples, model).first().mse
    assert mse == pytest.approx(expected.summary.meanSquaredError)
    assert mse == pytest.approx(model.mse(compute_moments(examples)))


def test_merged_group_moments_match_global_moments(examples):
    global_moments = compute_moments(examples)
    merged_moments = merge_moments(
        compute_moments_by_key(examples.repartition(7), "yy").values()
    )
    for name, value in vars(global_moments).items():
        assert getattr(merged_moments, name) == pytest.approx(value, abs=1e-9)


def test_scaling_round_trips(examples):
    scaling = compute_moments(examples).scaling(RIDGE_PRESET)
    round_trip_df = examples.select(scaling.unscale(scaling.scale(features.LABEL)))
    assert_rows_equal(round_trip_df, examples.select("avg_prcp"))


@pytest.mark.parametrize("method", ["hash", "random"])
def test_split_approximates_requested_train_fraction(examples, method):
    split_df = features.split(examples, 0.8, method=method)
    assert split_df.where("is_train").count() / split_df.count() == pytest.approx(
        0.8, abs=0.07
    )


def test_hash_split_is_independent_of_partitioning(examples):
    assert_rows_equal(
        features.split(examples.repartition(5), 0.6), features.split(examples, 0.6)
    )


def test_rank_deficient_fit_is_reported(spark, caplog):
    collinear_rows = [(n % 7, f"AA{n}", 2000 + n % 5, n / 10, n / 5) for n in range(50)]
    examples_df = make_df(spark, TRAINING_SCHEMA, collinear_rows)
    assert linear.train(examples_df, OLS_PRESET).isEmpty()
    assert "no unique solution" in caplog.text
    assert linear.train(examples_df, RIDGE_PRESET).count() == 1
    stations_df = make_df(spark, STATIONS_SCHEMA, [(1, "AA", 0, 0)])
    assert forecasts.forecast_with_intervals(examples_df, stations_df, 2020).isEmpty()


def test_prediction_intervals_match_ols_formula(spark, odd_world):
    rows = fetch_expected_rows("examples", odd_world)
    design_matrix = np.array(
        [[1, row["yy"], row["latitude"], row["longitude"]] for row in rows]
    )
    weights, [rss], *_ = np.linalg.lstsq(
        design_matrix, [row["avg_prcp"] for row in rows]
    )
    variance = rss / (len(rows) - 4)
    gram_inverse = np.linalg.inv(design_matrix.T @ design_matrix)

    expected = []
    for entry in fetch_expected_rows("station_entries", odd_world):
        x = np.array([1, 2020, entry["latitude"], entry["longitude"]])
        half_width = 1.96 * np.sqrt(variance * (1 + x @ gram_inverse @ x))
        expected.append((entry["line_id"], entry["station"], x @ weights, half_width))
    assert_rows_equal(forecast.forecast_intervals(spark, odd_world), expected)


def test_country_forecast_writes_output_for_every_stage(
    spark, raw_folder, tmp_path, caplog
):
    output_dir = tmp_path / "output"
    with caplog.at_level(logging.INFO, "rainledger"):
        forecast_df = forecast.country_forecast_corrected(
            spark, str(raw_folder), str(output_dir), year=2030
        )
    assert "Held-out mean squared error" in caplog.text
    output_names = {path.name for path in output_dir.iterdir()}
    assert output_names == {
        "stations",
        "countries",
        "quarantine",
        "training",
        "model",
        "prediction",
    }

    exported_predictions = {
        country: float(value)
        for country, value in read_csv_rows(output_dir / "prediction/2030")
    }
    assert set(exported_predictions) == {
        "United Alpha",
        "United Beta",
        'Gamma, The "Free"',
        "Delta",
    }
    assert exported_predictions == {
        row.country: row.avg_prcp for row in forecast_df.collect()
    }
    with pytest.raises(FileExistsError):
        forecast.country_forecast(spark, str(raw_folder), str(output_dir))

    options = {
        "model": str(output_dir / "model"),
        "first_year": 2029,
        "last_year": 2031,
    }
    forecast.country_forecast_horizon(spark, str(raw_folder), str(tmp_path), **options)
    saved_model_predictions = {
        country: float(value)
        for country, value in read_csv_rows(tmp_path / "prediction/2030")
    }
    assert saved_model_predictions == pytest.approx(exported_predictions)
    assert len(list_data_files(tmp_path / "prediction")) == 3


def test_running_stages_individually_matches_full_pipeline(spark, odd_world, tmp_path):
    output_dir = str(tmp_path)
    station_text_path = f"{output_dir}/stations/text"
    catalogue.station_catalogue_export(spark, odd_world, output_dir)
    observations_path = f"{odd_world}/observations.parquet"
    training.training_table_build(
        spark, observations_path, output_dir, station_text=station_text_path
    )
    training.train_plain_model(spark, f"{output_dir}/training", output_dir)
    staged.point_forecast(
        spark, station_text_path, f"{output_dir}/points", model=f"{output_dir}/model"
    )

    exported_rows = [
        tuple(map(float, row)) for row in read_csv_rows(tmp_path / "points2016")
    ]
    pipeline_df = staged.staged_forecast_run(spark, odd_world)
    assert_rows_equal(
        pipeline_df.select("prediction", "latitude", "longitude"), exported_rows
    )
    with pytest.raises(FileExistsError):
        staged.staged_forecast_run(spark, odd_world, output_dir)


def test_staged_run_resumes_from_incomplete_stage(spark, odd_world, tmp_path):
    with stopped_before_marking("/model/"):
        staged.staged_forecast_run(spark, odd_world, str(tmp_path))
    committed_files = list_data_files(tmp_path / "stations") | list_data_files(
        tmp_path / "training"
    )
    uncommitted_files = list_data_files(tmp_path / "model")

    resumed_df = staged.staged_forecast_run(spark, odd_world, str(tmp_path))
    assert_rows_equal(
        resumed_df,
        [row.values() for row in fetch_expected_rows("staged_forecast_run", odd_world)],
    )
    output_files = list_data_files(tmp_path)
    assert (
        committed_files <= output_files
        and uncommitted_files
        and not uncommitted_files & output_files
    )

    staged.staged_forecast_run(spark, odd_world, str(tmp_path))
    assert list_data_files(tmp_path) == output_files
