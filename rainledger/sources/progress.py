"""Completion markers that let a restarted job skip outputs that are already up to date."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rainledger.sources import storage

log = logging.getLogger(__name__)


def compute_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or rewritten.

    Spark sums a hash of each file's path, size and modification time; no content is read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(38, 0)")
    return str(files.agg(F.sum(file_hash)).first()[0])


class Build:
    """Tracks whether an output folder is up to date with its dependencies.

    ``dependencies`` are strings that identify the inputs and parameters. The completion marker is
    named after a hash of these and the folder's file listing, so a folder that is partially
    written, built from other inputs or modified afterwards does not count as finished.
    """

    def __init__(self, spark: SparkSession, folder: str, *dependencies: str):
        self.spark = spark
        self.folder = folder
        self.origin = dependencies

    def state(self) -> str:
        """Hash the dependencies and current file listing, for use as a downstream dependency."""
        payload = repr((self.origin, storage.list_data_files(self.spark, self.folder)))
        return hashlib.sha256(payload.encode()).hexdigest()

    def is_finished(self) -> bool:
        """Return whether the folder was built from these dependencies and is unmodified since."""
        finished = storage.exists(self.spark, self._marker())
        log.info("%s is %s", self.folder, "up to date" if finished else "to be built")
        return finished

    def finish(self) -> None:
        """Write the folder's completion marker."""
        storage.touch(self.spark, self._marker())

    def _marker(self) -> str:
        return f"{self.folder}/_BUILT_{self.state()}"
