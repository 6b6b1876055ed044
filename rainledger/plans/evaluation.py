"""Jobs that evaluate the linear models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rainledger.models import evaluation
from rainledger.models.features import RIDGE_PRESET
from rainledger.operators import yearly
from rainledger.plans import common
from rainledger.sources.inputs import Inputs


def scaling_bounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare training and catalogue bounds, counting stations whose forecasts extrapolate.

    Returns two rows: ``training`` and ``catalogue``.
    """
    stations = Inputs(spark, input_dir).stations()
    return evaluation.compare_bounds(common.examples(spark, input_dir), stations)


def holdout_predictions(
    spark: SparkSession, input_dir: str, *, penalty: float = RIDGE_PRESET.penalty
) -> DataFrame:
    """Predict every held-out station-year with the ridge model.

    Returns one row per held-out example, with the observed ``avg_prcp`` and its ``prediction``,
    both in 0.1 mm/day.
    """
    preset = replace(RIDGE_PRESET, penalty=penalty)
    predictions = evaluation.holdout_predictions(
        common.examples(spark, input_dir), preset
    )
    return predictions.select(
        "station", "yy", "latitude", "longitude", "avg_prcp", "prediction"
    )


def holdout_error_by_country(
    spark: SparkSession, input_dir: str, *, penalty: float = RIDGE_PRESET.penalty
) -> DataFrame:
    """Compute the ridge model's error on held-out station-years per country code.

    Returns one row per code, with the observed and predicted means and the RMSE, all in
    0.1 mm/day.
    """
    return evaluation.error_by_code(
        holdout_predictions(spark, input_dir, penalty=penalty)
    )


def saved_model_evaluation(
    spark: SparkSession, input_dir: str, *, model: str | None = None
) -> DataFrame:
    """Evaluate every saved model on each year of the archive to detect drift.

    Returns one row per model and year. ``mse`` is in the model's own scaled units; ``rmse`` is in
    0.1 mm/day, so it is comparable across models.
    """
    models = Inputs(spark, input_dir, saved_models=model).table("saved_models")
    return evaluation.errors_by_year(models, common.examples(spark, input_dir))


def penalty_cross_validation(
    spark: SparkSession,
    input_dir: str,
    *,
    penalties: Sequence[float] = evaluation.PENALTIES,
    folds: int = 5,
) -> DataFrame:
    """Select the model's regularisation penalty by cross-validation.

    Returns one row per penalty with its out-of-fold error. One row is flagged ``is_best``.
    """
    return evaluation.cross_validate(
        common.examples(spark, input_dir), RIDGE_PRESET, penalties, folds
    )


def forecast_backtest(
    spark: SparkSession, input_dir: str, *, penalty: float = RIDGE_PRESET.penalty
) -> DataFrame:
    """Run a walk-forward backtest, using each station's own mean as the baseline.

    Each year is predicted from earlier years only. Returns one row per year except the first. The
    model is only useful where ``model_rmse`` is below ``baseline_rmse``.
    """
    return evaluation.backtest(
        common.examples(spark, input_dir), replace(RIDGE_PRESET, penalty=penalty)
    )


def random_split_trials(
    spark: SparkSession,
    input_dir: str,
    *,
    seeds: Sequence[int] = tuple(range(10)),
    train_share: float = RIDGE_PRESET.train_share,
) -> DataFrame:
    """Train the ridge model on several random splits to measure the variability of its error.

    Returns one row per seed and example, with its split assignment, scaled label and prediction,
    and that seed's holdout MSE, which is also logged.
    """
    means = yearly.known_means(common.load_yearly_means(spark, input_dir))
    examples = means.join(Inputs(spark, input_dir).stations(), "station")
    return evaluation.split_trials(
        examples, replace(RIDGE_PRESET, train_share=train_share), seeds
    )
