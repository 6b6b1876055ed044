"""Runs a pipeline of corpus stages, either for the final result only or with resumable checkpoints."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rainledger.llm.tables import read_table, table_path
from rainledger.sources import progress, storage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's output path, its row counts, and whether an earlier run's output was reused."""

    name: str
    path: str
    rows_in: int
    rows_out: int
    reused: bool


def apply_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], corpus_dir: str
) -> DataFrame:
    """Apply the stages to the ``documents`` table and materialise the result in shared storage.

    Each result is written as Parquet and read back. The stage's intermediate tables and the
    previous result are then deleted, so shared storage never holds more than two results.
    """
    if not stages:
        return read_table(spark, corpus_dir, "documents")
    *upstream, (_, last_stage) = stages
    path = storage.new_scratch_path(spark)
    with storage.scratch(spark):
        return storage.materialise(
            last_stage(spark, apply_stages(spark, upstream, corpus_dir), corpus_dir),
            path,
        )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
    side_tables: Sequence[str] = (),
) -> list[StageResult]:
    """Apply the stages to the ``documents`` table, checkpointing each result under ``output_dir``.

    A stage is skipped if it has already completed on the same input: the same upstream result and
    the same files for ``documents`` and the ``side_tables``. Stages are identified by name, so
    rename a stage when its settings change. Each attempt writes a new folder, which is valid only
    once committed, and nothing is overwritten. Intermediate tables are deleted when a stage ends.
    """
    input_paths = (table_path(corpus_dir, name) for name in ("documents", *side_tables))
    input_version = progress.compute_fingerprint(spark, *input_paths)
    docs = read_table(spark, corpus_dir, "documents")
    results, rows_in = [], docs.count()
    for name, stage in stages:
        stage_dir, prefix = (
            f"{output_dir}/{name}",
            hashlib.sha256(input_version.encode()).hexdigest()[:16],
        )
        committed = [
            entry
            for entry in storage.list_committed(spark, stage_dir)
            if entry.startswith(prefix)
        ]
        attempt = committed[0] if committed else f"{prefix}-{uuid.uuid4().hex}"
        path = f"{stage_dir}/{attempt}"
        if not committed:
            with storage.scratch(spark):
                stage(spark, docs, corpus_dir).write.parquet(path)
            storage.commit(spark, path)
        docs = spark.read.parquet(path)
        results.append(StageResult(name, path, rows_in, docs.count(), bool(committed)))
        input_version = attempt
        rows_in = results[-1].rows_out
    return results
