"""Linear regression: training, serialisation to a table row, and inference."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.stats import sum_columns
from rainledger.models import features
from rainledger.models.features import (
    FEATURES,
    VARIABLES,
    TrainingPreset,
    MinMaxScaling,
)
from rainledger.models.moments import (
    Moments,
    compute_moments_by_key,
    compute_moments,
    merge_moments,
    summary,
)
from rainledger.operators.yearly import known_means
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.schemas import MODEL_FIELDS, MODELS_SCHEMA
from rainledger.sources.storage import materialise

log = logging.getLogger(__name__)

TRAINED_MODELS_SCHEMA = (
    f"{MODELS_SCHEMA}, n_train bigint, n_test bigint, train_mse double, test_mse double"
)

# Features are treated as collinear if their normalised Gram matrix has an eigenvalue below this.
RANK_TOLERANCE = 1e-12


class RankDeficientError(ValueError):
    """Raised when the features are linearly dependent, so the fit has no unique solution."""


@dataclass(frozen=True)
class LinearModel:
    """Weights for year, latitude and longitude, plus an intercept, in scaled units.

    As in ``MinMaxScaling``, values are scalars, or columns when each row has its own model.
    """

    scaling: MinMaxScaling
    weights: tuple[float | Column, ...]
    intercept: float | Column = 0.0

    @classmethod
    def from_fields(cls, source: Any) -> LinearModel:
        """Build a model from the named fields of a Row, dict or DataFrame."""
        weights = tuple(source[f"w_{feature}"] for feature in FEATURES)
        return cls(MinMaxScaling.from_fields(source), weights, source["intercept"])

    def fields(self) -> dict[str, float | Column]:
        """Return the model parameters keyed by column name."""
        weights = {
            f"w_{feature}": weight for feature, weight in zip(FEATURES, self.weights)
        }
        return self.scaling.fields() | weights | {"intercept": self.intercept}

    def score(self) -> Column:
        """Return the model output for ``yy``, ``latitude`` and ``longitude``, in scaled units."""
        return self._combine(self.scaling.scale(feature) for feature in FEATURES)

    def raw_score(self) -> Column:
        """Apply the weights to unscaled features to match legacy exports. Not a valid forecast."""
        return self._combine(F.col(VARIABLES[feature]) for feature in FEATURES)

    def prediction(self) -> Column:
        """Unscale the score to precipitation. Extrapolates past the bounds and may be negative."""
        return self.scaling.unscale(self.score())

    def slopes(self) -> list[Column]:
        """Return the change in score per year, degree of latitude and degree of longitude."""
        return [
            self.scaling.rate(name) * weight
            for name, weight in zip(FEATURES, self.weights)
        ]

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error from the examples' moments, in scaled units."""
        return moments.scaled(self.scaling).squared_error(self.weights, self.intercept)

    def rmse(self, moments: Moments) -> float:
        """Compute the root mean squared error of the predictions, in units of 0.1 mm."""
        scaling = self.scaling
        label_scale = scaling.width(features.LABEL) / scaling.span
        raw_label_moments = moments.scaled(
            replace(scaling, min_prcp=0.0, max_prcp=scaling.span)
        )
        weights = (label_scale * weight for weight in self.weights)
        intercept = label_scale * self.intercept + scaling.min_prcp
        return math.sqrt(raw_label_moments.squared_error(weights, intercept))

    def _combine(self, values: Iterator[Column]) -> Column:
        return (
            sum_columns(x * weight for x, weight in zip(values, self.weights))
            + self.intercept
        )


def has_full_rank(gram: np.ndarray) -> bool:
    """Return whether a Gram or covariance matrix has full rank."""
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return False
    return np.linalg.eigvalsh(gram / np.outer(norms, norms))[0] > RANK_TOLERANCE


def fit(
    moments: Moments, scaling: MinMaxScaling, penalty: float, intercept: bool = True
) -> LinearModel:
    """Fit a ridge regression, minimising MSE plus ``penalty`` times the squared coefficient norm.

    The intercept is regularised along with the weights, which Spark ML does not support.
    """
    gram, target = moments.scaled(scaling).normal_equations(intercept)
    if not penalty and not has_full_rank(gram):
        raise RankDeficientError(
            "year, latitude and longitude are linearly dependent in the examples"
        )
    solution = np.linalg.solve(gram + penalty * np.eye(len(target)), target).tolist()
    return LinearModel(
        scaling, tuple(solution[: len(FEATURES)]), *solution[len(FEATURES) :]
    )


@np.errstate(over="ignore", invalid="ignore")
def descend(
    moments: Moments,
    scaling: MinMaxScaling,
    step: float = 0.1,
    max_iterations: int = 5000,
    tolerance: float = 0.001,
) -> tuple[LinearModel, int]:
    """Fit by gradient descent without an intercept; return the model and the iteration count.

    The learning rate decays as ``1 / sqrt(iteration)``. Training stops once the update is within
    tolerance, usually before reaching the optimum. The moments give the exact full-batch gradient,
    so iterations do not rescan the data.
    """
    gram, target = moments.scaled(scaling).normal_equations(intercept=False)
    weights, iteration = np.zeros(len(FEATURES)), 0
    for iteration in range(1, max_iterations + 1):
        update = step / math.sqrt(iteration) * (gram @ weights - target)
        weights -= update
        if iteration > 1 and np.linalg.norm(update) < tolerance * max(
            1, np.linalg.norm(weights)
        ):
            break
    if not np.isfinite(weights).all():
        log.warning(
            "Gradient descent diverged; look for impossible years or lower the step"
        )
    return LinearModel(scaling, tuple(weights.tolist())), iteration


def train(
    training: DataFrame, preset: TrainingPreset, seed: int = 0, split: str = "hash"
) -> DataFrame:
    """Compute scaling bounds, split, fit and evaluate in a single pass over a training table.

    Returns a one-row model table (``TRAINED_MODELS_SCHEMA``). Logs a warning and returns an empty
    table if there are no training examples or the fit has no unique solution. Scaling bounds cover
    both the train and test sets.
    """
    examples = features.split(known_means(training), preset.train_share, seed, split)
    moments_by_split = compute_moments_by_key(examples, "is_train")
    train_moments = moments_by_split.get(True)
    test_moments = moments_by_split.get(False)
    empty_result = create_local_dataframe(training.sparkSession, TRAINED_MODELS_SCHEMA)
    if train_moments is None:
        log.warning("No model: there are no training examples")
        return empty_result
    scaling = merge_moments(moments_by_split.values()).scaling(preset)
    try:
        model = fit(train_moments, scaling, preset.penalty, preset.intercept)
    except RankDeficientError as exc:
        log.warning("No model, as the fit has no unique solution: %s", exc)
        return empty_result
    metrics = {
        "model_id": 0,
        "n_train": train_moments.n,
        "n_test": test_moments.n if test_moments else 0,
        "train_mse": model.mse(train_moments),
        "test_mse": model.mse(test_moments) if test_moments else None,
    }
    log.info(
        "Held-out mean squared error over %(n_test)d examples: %(test_mse)s", metrics
    )
    return create_local_dataframe(
        training.sparkSession, TRAINED_MODELS_SCHEMA, [model.fields() | metrics]
    )


def train_per_group(examples: DataFrame, key: str, preset: TrainingPreset) -> DataFrame:
    """Train one model per value of a string column, with global scaling bounds and no test split.

    Each group is reduced to its moments by partial aggregation and fitted on the executors, so
    skewed group sizes do not create a bottleneck.
    """
    schema = f"{key} string, n_examples bigint, {MODEL_FIELDS}, train_mse double"
    examples = materialise(examples.select(key, *VARIABLES.values()))
    global_moments = compute_moments(examples)
    if global_moments is None:
        return create_local_dataframe(examples.sparkSession, schema)
    scaling = global_moments.scaling(preset)

    def fit_group(group: Any) -> dict:
        moments = Moments.from_row(group)
        model = fit(moments, scaling, preset.penalty, preset.intercept)
        metrics = {"n_examples": moments.n, "train_mse": model.mse(moments)}
        return {key: getattr(group, key)} | model.fields() | metrics

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(fit_group, batch.itertuples()))

    return examples.groupBy(key).agg(*summary()).mapInPandas(fit_batches, schema)


def get_latest_model(models: DataFrame) -> LinearModel | None:
    """Return the model with the highest ``model_id``, or None if the table is empty."""
    row = models.orderBy(F.desc("model_id")).first()
    return LinearModel.from_fields(row) if row else None


def predict(df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add ``score``, ``raw_score`` and ``prediction``. Return no rows if ``model`` is None."""
    names = ("score", "raw_score", "prediction")
    if model is None:
        return df.limit(0).withColumns(dict.fromkeys(names, F.lit(None).cast("double")))
    values = (model.score(), model.raw_score(), model.prediction())
    return df.withColumns(dict(zip(names, values)))


def evaluate(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Score every example and return one row: ``n_examples`` and the ``mse`` in scaled units."""
    error = model.score() - model.scaling.scale(features.LABEL)
    return examples.agg(
        F.count("*").alias("n_examples"), F.avg(error * error).alias("mse")
    )
