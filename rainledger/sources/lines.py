"""Readers that load text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.storage import materialise

SPLIT_KEY = ["file_path", "file_block_start"]
OFFSETS_SCHEMA = "file_path string, file_block_start bigint, offset bigint"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's full path (``file``), ``file_name`` and ``size`` without opening it."""
    return spark.read.load(path, "binaryFile").select(
        F.col("path").alias("file"),
        F.col("_metadata.file_name").alias("file_name", metadata={}),
        F.col("length").alias("size"),
    )


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    *metadata_fields: str,
) -> DataFrame:
    """Read files or a folder as ``file_name`` and ``line`` with a batch or streaming reader.

    Lines end in LF or CRLF; an embedded CR is not a line separator. ``metadata_fields`` names
    additional fields to select from Spark's ``_metadata`` column.
    """
    metadata_columns = (f"_metadata.{name}" for name in (*metadata_fields, "file_name"))
    line = F.expr(r"trim(TRAILING '\r' FROM value)").alias("line")
    return reader.text(path, lineSep="\n").select(*metadata_columns, line)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files in batch mode using :func:`scan_lines`."""
    return scan_lines(spark.read, path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a sequential ``line_id``.

    IDs start at 1 and continue across files in path order. The text is never sorted or shuffled:
    lines are numbered within their input split, then offset by the row counts of earlier splits.
    """
    position = F.monotonically_increasing_id()
    lines = materialise(
        scan_lines(spark.read, path, *SPLIT_KEY).withColumn("position", position)
    )
    split_stats = lines.groupBy(*SPLIT_KEY).agg(
        F.count("*").alias("n"), F.min("position").alias("first")
    )
    offsets, next_id = [], 1
    for split in sorted(split_stats.collect()):
        offsets.append(split.asDict() | {"offset": next_id - split.first})
        next_id += split.n
    lines_with_offsets = lines.join(
        create_local_dataframe(spark, OFFSETS_SCHEMA, offsets), SPLIT_KEY, "left"
    )
    line_id = F.col("position") + F.col("offset")
    return lines_with_offsets.select(line_id.alias("line_id"), "file_name", "line")
