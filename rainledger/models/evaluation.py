"""Linear model evaluation: extrapolation checks, error metrics, drift and penalty tuning."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rainledger.functions.keys import HASH_RANGE, hash_station_year
from rainledger.functions.stats import sum_columns
from rainledger.models import features, linear
from rainledger.models.features import LABEL, VARIABLES, TrainingPreset
from rainledger.models.linear import LinearModel
from rainledger.models.moments import (
    NUM_VARIABLES,
    Moments,
    compute_moments_by_key,
    merge_moments,
    summary,
)
from rainledger.operators.countries import with_country_code
from rainledger.operators.stations import COORDINATES
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.schemas import MODEL_FIELDS
from rainledger.sources.storage import materialise

log = logging.getLogger(__name__)

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
TRIAL_MODELS_SCHEMA = f"seed int, {MODEL_FIELDS}, test_mse double"


def compare_bounds(examples: DataFrame, stations: DataFrame) -> DataFrame:
    """Return training and catalogue bounds, and count the entries outside the training bounds."""
    n_rows = F.count("*").alias("n_rows")
    train_stats = materialise(
        examples.agg(n_rows, *features.bounds(LABEL, *COORDINATES)).select(
            F.lit("training").alias("source"),
            "*",
            F.lit(0).cast("bigint").alias("n_outside"),
        )
    )
    train_bounds = train_stats.first()
    in_bounds = F.lit(True)
    for name in COORDINATES:
        in_bounds &= F.col(name).between(
            F.lit(train_bounds[f"min_{name}"]), F.lit(train_bounds[f"max_{name}"])
        )
    catalogue_stats = stations.agg(
        n_rows,
        *features.bounds(*COORDINATES),
        F.count_if(~in_bounds).alias("n_outside"),
    ).withColumn("source", F.lit("catalogue"))
    return train_stats.unionByName(catalogue_stats, allowMissingColumns=True)


def holdout_predictions(examples: DataFrame, preset: TrainingPreset) -> DataFrame:
    """Fit on the training set and return the test set with a ``prediction`` column."""
    examples = materialise(examples)
    model = linear.get_latest_model(linear.train(examples, preset))
    test_df = features.split(examples, preset.train_share).filter(~F.col("is_train"))
    return linear.predict(test_df, model)


def error_by_code(predictions: DataFrame) -> DataFrame:
    """Compute the observed mean, predicted mean and RMSE per country code."""
    error = F.col("prediction") - F.col("avg_prcp")
    return (
        with_country_code(predictions)
        .groupBy("code")
        .agg(
            F.count("*").alias("n_test"),
            F.avg("avg_prcp").alias("mean_observed"),
            F.avg("prediction").alias("mean_predicted"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def errors_by_year(models: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute ``mse`` (in the model's scaled units) and ``rmse`` (in 0.1 mm) per model and year.

    Avoids a cross join of examples and models: a linear model's MSE is its squared error at the
    mean example plus its error variance, and both can be derived from the yearly moments.
    """
    yearly_moments = (
        examples.groupBy("yy").agg(*summary()).withColumnRenamed("yy", "year")
    )
    moments_array = yearly_moments.agg(
        F.collect_list(F.struct(*yearly_moments.columns))
    ).scalar()
    mean_example = {
        name: F.col("means")[index] for index, name in enumerate(VARIABLES.values())
    }
    model_years = (
        models.withColumn("years", moments_array)
        .select(*models.columns, F.inline("years"))
        .withColumns(mean_example)
    )

    def compute_mse(error_at_mean: Column, slopes_col: str) -> Column:
        slope = F.col(slopes_col)
        covariance = F.col("covariances")
        index_pairs = (
            divmod(index, NUM_VARIABLES)
            for index in range(NUM_VARIABLES * NUM_VARIABLES)
        )
        variance = sum_columns(
            slope[i] * slope[j] * covariance[i * NUM_VARIABLES + j]
            for i, j in index_pairs
        )
        return error_at_mean**2 + F.greatest(variance, F.lit(0.0))

    model = LinearModel.from_fields(model_years)
    scaling = model.scaling
    error_slopes = {
        "scaled": F.array(*model.slopes(), -scaling.rate(LABEL)),
        "unscaled": F.array(*map(scaling.unscale_step, model.slopes()), F.lit(-1.0)),
    }
    return model_years.withColumns(error_slopes).select(
        "model_id",
        F.col("year").alias("yy"),
        F.col("n").alias("n_examples"),
        compute_mse(model.score() - scaling.scale(LABEL), "scaled").alias("mse"),
        F.sqrt(compute_mse(model.prediction() - F.col("avg_prcp"), "unscaled")).alias(
            "rmse"
        ),
    )


def cross_validate(
    examples: DataFrame,
    preset: TrainingPreset,
    penalties: Sequence[float] = PENALTIES,
    n_folds: int = 5,
) -> DataFrame:
    """Compute the k-fold cross-validation MSE of every penalty in a single pass over the data.

    ``is_best`` marks the lowest MSE, with ties going to the largest penalty. Returns an empty
    DataFrame if fewer than two folds contain examples.
    """
    schema = "penalty double, n_examples bigint, cv_mse double, is_best boolean"
    fold_moments = compute_moments_by_key(
        examples, hash_station_year(F.col("station"), F.col("yy")) % n_folds
    )
    if len(fold_moments) < 2:
        return create_local_dataframe(examples.sparkSession, schema)
    total_moments = merge_moments(fold_moments.values())
    scaling = total_moments.scaling(preset)

    def sum_squared_errors(fold: int, penalty: float) -> float:
        train_moments = merge_moments(
            fold_moments[other] for other in sorted(fold_moments) if other != fold
        )
        model = linear.fit(train_moments, scaling, penalty, preset.intercept)
        return model.mse(fold_moments[fold]) * fold_moments[fold].n

    mse_by_penalty = {
        float(penalty): math.fsum(
            sum_squared_errors(fold, penalty) for fold in fold_moments
        )
        / total_moments.n
        for penalty in penalties
    }
    best_penalty = min(
        mse_by_penalty, key=lambda penalty: (mse_by_penalty[penalty], -penalty)
    )
    rows = (
        {
            "penalty": penalty,
            "n_examples": total_moments.n,
            "cv_mse": mse,
            "is_best": penalty == best_penalty,
        }
        for penalty, mse in mse_by_penalty.items()
    )
    return create_local_dataframe(examples.sparkSession, schema, rows)


def backtest(examples: DataFrame, preset: TrainingPreset) -> DataFrame:
    """Run a yearly expanding-window backtest of the model against a station-mean baseline.

    For stations with no history, the baseline falls back to the mean of all earlier examples.
    Each year's bounds, fit and errors are derived from yearly summaries computed in a single pass.
    """
    schema = (
        "yy int, n_train bigint, n_test bigint, model_rmse double, baseline_rmse double"
    )
    rows, train_moments = [], None
    for year_summary in sorted(
        _year_summaries(examples).collect(), key=lambda row: row.yy
    ):
        test_moments = Moments.from_row(year_summary)
        if train_moments:
            scaling = train_moments.scaling(preset)
            model = linear.fit(train_moments, scaling, preset.penalty, preset.intercept)
            rows.append(
                {
                    "yy": year_summary.yy,
                    "n_train": train_moments.n,
                    "n_test": test_moments.n,
                    "model_rmse": model.rmse(test_moments),
                    "baseline_rmse": _baseline_rmse(
                        year_summary, train_moments.means[-1]
                    ),
                }
            )
        train_moments = train_moments + test_moments if train_moments else test_moments
    return create_local_dataframe(examples.sparkSession, schema, rows)


def _year_summaries(examples: DataFrame) -> DataFrame:
    """Aggregate moments, baseline squared errors and new-station label statistics per year."""
    examples = materialise(examples)
    label = F.col("avg_prcp")
    historical_mean = F.col("usual")
    history_window = (
        Window.partitionBy("station")
        .orderBy("yy")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    station_means = (
        examples.groupBy("station", "yy")
        .agg(F.sum(label).alias("total"), F.count("*").alias("n"))
        .select(
            "station",
            "yy",
            (
                F.sum("total").over(history_window) / F.sum("n").over(history_window)
            ).alias("usual"),
        )
    )
    new_station_label = F.when(historical_mean.isNull(), label)
    return (
        examples.join(station_means, ["station", "yy"])
        .groupBy("yy")
        .agg(
            *summary(),
            F.sum((label - historical_mean) ** 2).alias("known_errors"),
            F.count(new_station_label).alias("n_new"),
            F.avg(new_station_label).alias("new_mean"),
            F.var_pop(new_station_label).alias("new_variance"),
        )
        .fillna(0.0, ["known_errors", "new_mean", "new_variance"])
    )


def _baseline_rmse(year_summary: Row, overall_mean: float) -> float:
    new_station_sse = year_summary.n_new * (
        year_summary.new_variance + (year_summary.new_mean - overall_mean) ** 2
    )
    return math.sqrt((year_summary.known_errors + new_station_sse) / year_summary.n)


def split_trials(
    examples: DataFrame, preset: TrainingPreset, seeds: Sequence[int]
) -> DataFrame:
    """Return every example once per seed, with its train/test assignment and that model's score.

    Each example is assigned independently by hashing the seed, its ``line_id`` and its year. Unlike
    ``rand``, this is deterministic across task retries. All models are fitted from one aggregation.
    """
    hash_fraction = (
        F.pmod(F.xxhash64("seed", "line_id", "yy"), F.lit(HASH_RANGE)) / HASH_RANGE
    )
    exploded_seeds = F.explode(F.lit(sorted(set(seeds))).cast("array<int>"))
    trials = materialise(examples).withColumn("seed", exploded_seeds)
    trials = trials.withColumn("is_train", hash_fraction < preset.train_share)
    split_moments = compute_moments_by_key(trials, F.struct("seed", "is_train"))

    model_rows = []
    for seed in sorted({seed for seed, _ in split_moments}):
        train_moments = split_moments.get((seed, True))
        test_moments = split_moments.get((seed, False))
        scaling = merge_moments(filter(None, (train_moments, test_moments))).scaling(
            preset
        )
        model = train_moments and linear.fit(
            train_moments, scaling, preset.penalty, preset.intercept
        )
        test_mse = model and test_moments and model.mse(test_moments)
        log.info("Held-out mean squared error with seed %d: %s", seed, test_mse)
        model_rows.append(
            (model or scaling).fields() | {"seed": seed, "test_mse": test_mse}
        )
    models = create_local_dataframe(
        examples.sparkSession, TRIAL_MODELS_SCHEMA, model_rows
    )
    trial_model = LinearModel.from_fields(models)
    label = trial_model.scaling.scale(features.LABEL).alias("label")
    score = trial_model.score().alias("score")
    scored = trials.join(models, "seed")
    return scored.select(
        "seed", "line_id", "yy", "station", label, "is_train", score, "test_mse"
    )
