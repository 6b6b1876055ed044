"""Streaming jobs that score forecast requests and retrain the model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.models import forecasts, linear
from rainledger.models.features import RIDGE_PRESET
from rainledger.operators.stations import attach_coordinates
from rainledger.plans.means_store import MeansStore
from rainledger.plans.training import WEIGHTS
from rainledger.sources import storage
from rainledger.sources.inputs import FILES_PER_BATCH, Inputs
from rainledger.streaming.feed import FEED
from rainledger.streaming.runner import StreamGroup


def stream_request_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each request for a location and year once, using the saved model it specifies.

    Predictions are appended to ``answers``. The ``status`` is ``ok``, ``bad_input`` or
    ``unknown_model``.
    """
    inputs = Inputs(spark, input_dir, saved_models=model)
    requests = inputs.stream("forecast_requests", files_per_batch).dropDuplicates(
        ["request_id"]
    )
    predictions = forecasts.score_requests(requests, inputs.table("saved_models"))
    with StreamGroup(spark, output_dir, every) as streams:
        streams.append("answers", predictions)
    return streams.appended("answers", predictions)


def stream_model_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = RIDGE_PRESET.penalty,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Retrain and save the ridge model after each batch of changes to the archive.

    The archive is read only on the first run. Each batch recomputes just the affected yearly
    means, then the model is trained on all stored means. Each model is written to ``models`` with
    an increasing id, so that directory can be passed to any job that accepts saved models.
    """
    inputs = Inputs(spark, input_dir)
    streams = StreamGroup(spark, output_dir, every)
    preset = replace(RIDGE_PRESET, penalty=penalty, train_share=1.0)
    store = MeansStore(streams.outputs)
    stations = inputs.stations()
    store.fill(inputs.observations())
    models_dir = streams.outputs.path("models")

    def train_and_publish(model_id: int) -> None:
        model = linear.train(attach_coordinates(store.means.read(), stations), preset)
        model_path = f"{models_dir}/model_id={model_id:010d}"
        model.drop("model_id").write.parquet(model_path, mode="overwrite")
        storage.commit(spark, model_path)

    def refresh_model(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh(store.record(batch_df))
        train_and_publish(batch_id + 1)

    with streams:
        streams.each_batch(
            "models", inputs.stream(FEED, files_per_batch), refresh_model
        )
    if not storage.list_committed(spark, models_dir):
        train_and_publish(0)
    latest_model = spark.read.parquet(
        f"{models_dir}/{storage.list_committed(spark, models_dir)[-1]}"
    )
    return latest_model.select(
        F.col("n_train").alias("n_examples"), *WEIGHTS, "intercept"
    )
