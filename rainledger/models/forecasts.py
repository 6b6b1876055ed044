"""Forecasts per station and per country."""

from __future__ import annotations

import logging
import math
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.functions.stats import sum_columns
from rainledger.models import features, linear
from rainledger.models.features import FEATURES, VARIABLES
from rainledger.models.linear import LinearModel
from rainledger.models.moments import compute_moments
from rainledger.operators.countries import compute_country_means
from rainledger.operators.yearly import known_means
from rainledger.sources.frames import create_local_dataframe

log = logging.getLogger(__name__)

# The legacy rules unscale every score to a fixed precipitation range, from 0 to this value.
LEGACY_MAX_PRCP = 8000.0
Z_SCORE_95 = 1.96


def with_catalogue_bounds(model: LinearModel, stations: DataFrame) -> LinearModel:
    """Legacy rule: scale coordinates with the catalogue's bounds instead of the training bounds."""
    catalogue_bounds = (
        stations.agg(*features.bounds("latitude", "longitude")).first().asDict()
    )
    if None in catalogue_bounds.values():
        return model
    return replace(model, scaling=replace(model.scaling, **catalogue_bounds))


def with_fixed_range(
    model: LinearModel, max_prcp: float = LEGACY_MAX_PRCP
) -> LinearModel:
    """Legacy rule: unscale scores to a fixed range instead of the training label range."""
    return replace(
        model, scaling=replace(model.scaling, min_prcp=0.0, max_prcp=max_prcp)
    )


def forecast_by_station(
    model: LinearModel | None, stations: DataFrame, year: int
) -> DataFrame:
    """Return the ``prediction`` for every station entry in the given year."""
    return linear.predict(features.build_scoring_table(stations, year), model)


def forecast_by_country(
    model: LinearModel | None,
    stations: DataFrame,
    countries: DataFrame,
    year: int,
    names: str = "full",
) -> DataFrame:
    """Return the year's mean, minimum and maximum forecast over each country's station entries."""
    station_forecasts = forecast_by_station(model, stations, year)
    country_forecasts = compute_country_means(
        station_forecasts, countries, "prediction", names=names
    )
    return country_forecasts.drop("n_stations").withColumnRenamed(
        "n_joined", "n_forecasts"
    )


def forecast_year_range(
    model: LinearModel | None,
    stations: DataFrame,
    countries: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Extend :func:`forecast_by_country` to an inclusive range of years.

    Each additional year shifts every forecast by the same amount, so stations are scored once and
    only the country aggregates are exploded by year.
    """
    if last_year < first_year:
        raise ValueError(
            f"The horizon ends in {last_year}, before it starts in {first_year}"
        )
    year_slope = model.scaling.unscale_step(model.slopes()[0]) if model else F.lit(0.0)
    trend_offset = (F.col("yy") - first_year) * year_slope
    forecast_columns = ("avg_prcp", "lowest_prcp", "highest_prcp")
    return (
        forecast_by_country(model, stations, countries, first_year)
        .withColumn("yy", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .select(
            "country",
            "yy",
            *((F.col(name) + trend_offset).alias(name) for name in forecast_columns),
        )
    )


def compare_to_history(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Express each country's forecast as a percentage of its historical mean; null if mean <= 0."""
    country_history = (
        known_means(history)
        .groupBy("country")
        .agg(F.avg("avg_prcp").alias("history_prcp"))
    )
    country_forecasts = forecast.select(
        "country", F.col("avg_prcp").alias("forecast_prcp")
    )
    historical_mean = F.col("history_prcp")
    percent = F.when(
        historical_mean > 0, 100 * F.col("forecast_prcp") / historical_mean
    )
    return country_history.join(country_forecasts, "country").withColumn(
        "percent_of_history", percent
    )


def score_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, if ``ok``, the requested model's ``prediction``.

    The status is ``bad_input`` if the year is null or the coordinates are invalid, and otherwise
    ``unknown_model`` if ``model_id`` matches no saved model. Supports streaming DataFrames.
    """
    joined_df = requests.join(models, "model_id", "left")
    is_valid = F.col("yy").isNotNull() & geo.is_valid_position(
        F.col("latitude"), F.col("longitude")
    )
    status = (
        F.when(~is_valid, "bad_input")
        .when(F.isnull("span"), "unknown_model")
        .otherwise("ok")
    )
    prediction = F.when(is_valid, LinearModel.from_fields(joined_df).prediction())
    return joined_df.select(
        "request_id", status.alias("status"), prediction.alias("prediction")
    )


def forecast_with_intervals(
    examples: DataFrame, stations: DataFrame, year: int
) -> DataFrame:
    """Return an OLS forecast and its 95% prediction interval half-width per station entry.

    The result is empty unless the fit is unique and has at least one residual degree of freedom.
    """
    schema = "line_id bigint, station string, prediction double, half_width double"
    moments = compute_moments(examples)
    degrees_of_freedom = moments.n - len(FEATURES) - 1 if moments else 0
    if degrees_of_freedom < 1 or not linear.has_full_rank(
        moments.covariances[:-1, :-1]
    ):
        log.warning(
            "No intervals: the examples are too few or do not determine one fit"
        )
        return create_local_dataframe(stations.sparkSession, schema)

    feature_covariance = moments.covariances[:-1, :-1]
    slopes = np.linalg.solve(feature_covariance, moments.covariances[:-1, -1])
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    residual_std = math.sqrt(
        moments.squared_error(slopes, intercept) * moments.n / degrees_of_freedom
    )

    def project_features(weights: np.ndarray) -> Column:
        terms = zip(FEATURES, moments.means.tolist(), weights.tolist())
        return sum_columns(
            (F.col(VARIABLES[name]) - mean) * weight for name, mean, weight in terms
        )

    whitening = np.linalg.inv(np.linalg.cholesky(feature_covariance))
    leverage = (
        1 + sum_columns(project_features(axis) ** 2 for axis in whitening)
    ) / moments.n
    return features.build_scoring_table(stations, year).select(
        "line_id",
        "station",
        (project_features(slopes) + float(moments.means[-1])).alias("prediction"),
        (Z_SCORE_95 * residual_std * F.sqrt(1 + leverage)).alias("half_width"),
    )
