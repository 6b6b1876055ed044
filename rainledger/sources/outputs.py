"""Writers for the files and tables in a job's output folder.

Returned DataFrames are read back from storage, so downstream steps use what was actually written.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainledger.session import DEFAULTS, OPEN_FILES_SETTING, with_settings
from rainledger.sources import lines, storage, tables
from rainledger.sources.keyed_table import KeyedTable

# Use RFC 4180 quoting and disable trimming so that any name round-trips unchanged.
CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Outputs:
    """Writes named outputs to a single folder.

    If no folder is given, a new one under the cluster's shared folder is used. By default, an
    existing output is an error, and those listed in ``names`` are checked before any work starts.
    ``overwrite`` replaces only the outputs being written, never the folder or its other contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        overwrite: bool = False,
        names: Iterable[str] = (),
    ):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else storage.new_shared_path(spark, "output")
        )
        self.mode = "overwrite" if overwrite else "errorifexists"
        if not overwrite:
            self.require_absent(names)

    def require_absent(self, names: Iterable[str]) -> None:
        """Raise ``FileExistsError`` if any of the named outputs already exists."""
        for name in names:
            if storage.exists(self.spark, self.path(name)):
                raise FileExistsError(f"Refusing to overwrite {self.path(name)}")

    def path(self, name: str) -> str:
        """Return the path of an output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table."""
        self._writer(df).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def table_by_year(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table partitioned by ``yy``, with one file per task and year.

        Unless the session overrides it, tasks use concurrent file writers instead of sorting rows.
        """
        max_open_files = self.spark.conf.get(
            OPEN_FILES_SETTING, DEFAULTS[OPEN_FILES_SETTING]
        )
        unsorted_df = with_settings(df, {OPEN_FILES_SETTING: max_open_files})
        storage.write_partitioned(unsorted_df, self.path(name), ["yy"], self.mode)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def keyed_table(self, name: str) -> KeyedTable:
        """Return a keyed table that recurring jobs update incrementally."""
        return tables.keyed_table(self.spark, self.folder, name)

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Quarantine a recurring job's rejected rows under ``run=<UTC time>``."""
        self.table(f"{name}/run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}", df)

    def text(self, name: str, df: DataFrame, num_files: int = 1) -> DataFrame:
        """Write the ``line`` column as text, ordered by ``line_id`` if present."""
        self._writer(_repartition_for_files(df, num_files)).text(self.path(name))
        return lines.read_lines(self.spark, self.path(name)).select("line")

    def csv(self, name: str, df: DataFrame, num_files: int = 1) -> DataFrame:
        """Write headerless CSV. If ``line_id`` is present, sort by it and then drop it."""
        self._writer(_repartition_for_files(df, num_files)).options(**CSV_OPTIONS).csv(
            self.path(name)
        )
        return self.read_csv(name, df.drop("line_id").schema)

    def csv_by_year(self, name: str, df: DataFrame) -> DataFrame:
        """Write country-level rows as one headerless CSV file per year, under ``yy=<year>``."""
        writer = self._writer(df.repartition("yy")).partitionBy("yy")
        writer.options(**CSV_OPTIONS).csv(self.path(name))
        return self.read_csv(name, df.schema).select(*df.columns)

    def csv_by_plain_year(self, name: str, df: DataFrame) -> None:
        """Write CSV like :meth:`csv_by_year`, without the ``yy=`` prefix in folder names."""
        self.csv_by_year(name, df)
        for folder in storage.glob_paths(self.spark, self.path(name), "yy=*"):
            parent, _, year = folder.rpartition("yy=")
            storage.rename(self.spark, folder, parent + year)

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read back a CSV output."""
        return (
            self.spark.read.schema(schema).options(**CSV_OPTIONS).csv(self.path(name))
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.mode(self.mode).option("partitionOverwriteMode", "static")


def _repartition_for_files(df: DataFrame, num_files: int) -> DataFrame:
    """Repartition to one task per output file.

    Values are cast to strings before the shuffle, so the few writer tasks only have to copy them.
    """
    data_columns = [name for name in df.columns if name != "line_id"]
    string_df = df.withColumns(
        {name: F.col(name).cast("string") for name in data_columns}
    )
    if "line_id" not in df.columns:
        return string_df.repartition(num_files)
    sorted_df = string_df.repartitionByRange(num_files, "line_id").sortWithinPartitions(
        "line_id"
    )
    return sorted_df.drop("line_id")
