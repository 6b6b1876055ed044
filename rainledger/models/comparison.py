"""Compare methods for predicting yearly station precipitation on a shared test set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.models import features, linear, nested_grid
from rainledger.models.features import TrainingPreset
from rainledger.models.moments import compute_moments
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.storage import materialise

SCORES_SCHEMA = "method string, n_test bigint, bias double, mae double, rmse double"
LIGHT_PENALTY = 0.001


def compare_methods(examples: DataFrame, preset: TrainingPreset) -> DataFrame:
    """Compute the bias, MAE and RMSE of each ``method`` on the test set.

    The station-mean baseline falls back to the overall mean for stations with no training examples.
    """
    examples = materialise(features.split(examples, preset.train_share))
    train_df = examples.filter("is_train")
    test_df = examples.filter(~F.col("is_train"))
    moments = compute_moments(train_df)
    if moments is None:
        return create_local_dataframe(examples.sparkSession, SCORES_SCHEMA)

    scaling = moments.scaling(preset)
    overall_mean = F.lit(float(moments.means[-1]))
    predictions = {
        "overall_mean": overall_mean,
        "station_mean": F.coalesce("own_mean", overall_mean),
        "penalised_plane": linear.fit(moments, scaling, preset.penalty).prediction(),
        "lightly_penalised_plane": linear.fit(
            moments, scaling, LIGHT_PENALTY
        ).prediction(),
        "nested_grid": F.col("prediction"),
    }
    station_means = train_df.groupBy("station").agg(F.avg("avg_prcp").alias("own_mean"))
    error = F.col("predicted") - F.col("avg_prcp")
    return (
        nested_grid.predict(test_df, nested_grid.fit(train_df))
        .join(station_means, "station", "left")
        .withColumns(predictions)
        .unpivot("avg_prcp", list(predictions), "method", "predicted")
        .groupBy("method")
        .agg(
            F.count("*").alias("n_test"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )
