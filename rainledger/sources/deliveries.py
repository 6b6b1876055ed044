"""Incremental ingestion of CSV deliveries, loading each file exactly once."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.sources import lines, storage
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.inputs import Inputs
from rainledger.sources.observations import QUARANTINE, REPORTS, route_lines
from rainledger.sources.schemas import OBSERVATION_FIELDS, OBSERVATIONS_SCHEMA

log = logging.getLogger(__name__)

SOURCE = "observation_lines"
LEDGER = "files"
FILES_SCHEMA = "file string, file_name string, size bigint"
LINES_SCHEMA = "line_id bigint, file_name string, block bigint, line string"
PART_SCHEMAS = {
    REPORTS: f"line_id bigint, file_name string, {OBSERVATIONS_SCHEMA}, yy int",
    QUARANTINE: "line_id bigint, file_name string, line string, reason string",
    LEDGER: f"{FILES_SCHEMA}, highest_id bigint",
}


@dataclass(frozen=True)
class Delivery:
    """A batch of files (``FILES_SCHEMA``) and their lines (``LINES_SCHEMA``).

    Line order is defined by ``block``, then ``line_id``.
    """

    files: DataFrame
    lines: DataFrame


class DeliveryStore:
    """Stores reports partitioned by year, quarantined lines, and a ledger of ingested files.

    Each load writes its lines to ``part=<part>/load=<id>`` without a shuffle and becomes visible
    once its ledger entry is committed. An interrupted load is never read, and its files remain
    pending for the next load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def pending(self, inputs: Inputs) -> Delivery:
        """Return the input files and lines that have not been loaded yet.

        Text files are identified by full path and never reread; a change in size is only logged.
        New lines get increasing, non-consecutive IDs above the current maximum. A Parquet table of
        lines supplies its own IDs, and its files are identified by name.
        """
        if inputs.is_text(SOURCE):
            return self._pending_text(inputs.path(SOURCE))
        loaded_files = self.read(LEDGER).select(F.col("file").alias("file_name"))
        new_lines = inputs.table(SOURCE).join(loaded_files, "file_name", "left_anti")
        files = new_lines.selectExpr(
            "file_name AS file", "file_name", "bigint(NULL) AS size"
        ).distinct()
        return Delivery(files, new_lines.withColumn("block", F.lit(0)))

    def add(self, files: DataFrame, validated_lines: DataFrame) -> None:
        """Append the validated lines, then commit their source files to the ledger."""
        load_id = uuid.uuid4().hex
        columns = [
            "part",
            "line_id",
            "file_name",
            *OBSERVATION_FIELDS,
            "yy",
            "line",
            "reason",
        ]
        routed_lines = route_lines(validated_lines).select(
            *columns, F.lit(load_id).alias("load")
        )
        storage.write_partitioned(
            routed_lines, self.folder, ["part", "load", "yy"], mode="append"
        )

        reports, rejects = (
            self._read(part, {f"load={load_id}"}) for part in (REPORTS, QUARANTINE)
        )
        max_id_df = (
            reports.select("line_id")
            .union(rejects.select("line_id"))
            .agg(F.max("line_id"))
        )
        ledger_entry_path = f"{self._path(LEDGER)}/load={load_id}"
        files.withColumn("highest_id", max_id_df.scalar()).write.parquet(
            ledger_entry_path
        )
        storage.commit(self.spark, ledger_entry_path)

    def read(self, part: str = REPORTS) -> DataFrame:
        """Read one of the tables in ``PART_SCHEMAS`` across all committed loads."""
        return self._read(
            part, set(storage.list_committed(self.spark, self._path(LEDGER)))
        )

    def _pending_text(self, path: str) -> Delivery:
        ledger = self.read(LEDGER)
        loaded_files = ledger.select("file", F.col("size").alias("loaded_size"))
        input_files = lines.list_files(self.spark, path).join(
            loaded_files, "file", "left"
        )
        new_files = []
        for file in input_files.filter(
            ~F.col("size").eqNullSafe(F.col("loaded_size"))
        ).collect():
            if file.loaded_size is None:
                new_files.append(file.asDict())
            else:
                log.warning(
                    "%s has changed since it was loaded, and is skipped", file.file
                )

        files = create_local_dataframe(self.spark, FILES_SCHEMA, new_files)
        if not new_files:
            return Delivery(files, create_local_dataframe(self.spark, LINES_SCHEMA))
        first_id = (ledger.agg(F.max("highest_id")).first()[0] or 0) + 1
        paths = [storage.escape_glob(file["file"]) for file in new_files]
        raw_lines = lines.scan_lines(self.spark.read, paths, "file_block_start")
        numbered_lines = raw_lines.withColumn(
            "line_id", F.monotonically_increasing_id() + first_id
        )
        return Delivery(
            files, numbered_lines.withColumnRenamed("file_block_start", "block")
        )

    def _read(self, part: str, load_dirs: set[str]) -> DataFrame:
        empty_df = create_local_dataframe(self.spark, PART_SCHEMAS[part])
        table_path = self._path(part)
        folders = [
            path
            for path in storage.glob_paths(self.spark, table_path)
            if path.split("/")[-1] in load_dirs
        ]
        if not folders:
            return empty_df
        reader = self.spark.read.schema(f"{PART_SCHEMAS[part]}, load string").option(
            "basePath", table_path
        )
        return reader.parquet(*folders).select(*empty_df.columns)

    def _path(self, part: str) -> str:
        return f"{self.folder}/part={part}"
