"""Helpers for the Parquet tables in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(corpus_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a folder of files."""
    return f"{str(corpus_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus folder."""
    return spark.read.parquet(table_path(corpus_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``; false for a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
