"""Machine learning jobs for patterns that the linear model cannot capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.models import (
    comparison,
    dry_months,
    features,
    nested_grid,
    regimes,
    seasonal,
)
from rainledger.operators import monthly
from rainledger.plans import common
from rainledger.sources.outputs import Outputs
from rainledger.sources.storage import materialise


def nonlinear_rain_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_share: float = 0.8,
    overwrite: bool = False,
) -> DataFrame:
    """Fit and save a nested grid model of regional and yearly effects, and score the test set.

    Returns one row per complete station-year in the test set, with the ``observed`` mean and the
    saved model's ``prediction``.
    """
    outputs = Outputs(spark, output_dir, overwrite, ["nonlinear_model"])
    examples = materialise(
        features.split(
            common.load_full_years_with_positions(spark, input_dir), train_share
        )
    )
    model_table = outputs.table(
        "nonlinear_model", nested_grid.fit(examples.filter("is_train"))
    )
    predictions = nested_grid.predict(examples.filter(~F.col("is_train")), model_table)
    return predictions.select(
        "station", "yy", F.col("avg_prcp").alias("observed"), "prediction"
    )


def forecast_method_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate mean baselines, linear models and the nonlinear model on the same test set.

    Uses complete years only. Returns one row per method with its errors in 0.1 mm per day, to help
    select the method to publish.
    """
    return comparison.compare_methods(
        common.load_full_years_with_positions(spark, input_dir), features.RIDGE_PRESET
    )


def monthly_rain_forecast(
    spark: SparkSession, input_dir: str, *, year: int = 2011
) -> DataFrame:
    """Forecast each station's monthly precipitation for one year from earlier years.

    Returns one row per month for each station with at least 24 earlier monthly totals. ``low`` and
    ``high`` bound an 80% prediction interval. ``observed`` is the actual total, if in the archive.
    """
    return seasonal.forecast_year(common.month_totals(spark, input_dir), year)


def rain_regime_clusters(
    spark: SparkSession, input_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster stations by seasonal precipitation profile, regardless of country.

    Returns one row per station that has all twelve monthly normals, with its wettest month,
    ``cluster`` and ``distance`` to the cluster centroid.
    """
    normals = monthly.compute_normals(common.month_totals(spark, input_dir))
    return regimes.cluster_profiles(
        regimes.compute_seasonal_profiles(normals), clusters
    )


def dry_month_classifier(
    spark: SparkSession, input_dir: str, *, first_year: int = 2009
) -> DataFrame:
    """Predict the probability that a station's next month is dry from the preceding months.

    The model is trained on the years before ``first_year``. Returns one row per station and month
    after the training period, with the predicted ``probability`` and the actual label ``is_dry``.
    """
    return dry_months.dry_month_probabilities(
        common.month_totals(spark, input_dir), first_year
    )
