"""Path resolution and readers for job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.sources import catalogues, lines, storage
from rainledger.sources.observations import (
    validate_lines,
    read_observations,
    select_valid_reports,
)
from rainledger.sources.schemas import TABLE_SCHEMAS

RAW_FILES = {
    "observations": "data",
    "observation_lines": "data",
    "station_lines": "station/stations",
    "station_supplement_lines": "station/supplement",
    "country_lines": "station/countries",
}
FILES_PER_BATCH = 1000


class Inputs:
    """Locates and reads the inputs in a folder, as Parquet tables or raw text.

    An input resolves to ``<name>.parquet`` (a file or a folder) if that exists, and otherwise to
    its text path in ``RAW_FILES``. Keyword arguments override the paths of individual inputs, as in
    ``Inputs(spark, folder, station_lines="/exports/stations.txt")``. An override is read as text
    unless it ends in ``.parquet`` or the input has no text format.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: str | None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._elsewhere = {
            name: str(path).rstrip("/") for name, path in overrides.items() if path
        }

    @classmethod
    def around(
        cls, spark: SparkSession, source: str, name: str, **overrides: str | None
    ) -> Inputs:
        """Create inputs from ``source``: an input folder or the path of the input ``name``."""
        if not cls(spark, source).is_input_folder():
            overrides[name] = source
        return cls(spark, source, **overrides)

    def is_input_folder(self) -> bool:
        """Return whether the folder contains any known input."""
        return any(self._search(name) for name in TABLE_SCHEMAS)

    def path(self, name: str) -> str:
        """Resolve the path of an input, or raise ``FileNotFoundError``."""
        path = self._elsewhere.get(name) or self._search(name)
        if path is None:
            raise FileNotFoundError(
                f"No {name} at {' or '.join(self._candidates(name))}"
            )
        return path

    def is_text(self, name: str) -> bool:
        """Return whether an input is raw text."""
        return name in RAW_FILES and not self.path(name).endswith(".parquet")

    def observations(self) -> DataFrame:
        """Read the daily reports, dropping invalid lines if the input is text."""
        if self.is_text("observations"):
            return read_observations(self.spark, self.path("observations"))
        return self.table("observations")

    def delivery_lines(self) -> DataFrame:
        """Read the delivered CSV lines as ``file_name`` and ``line``."""
        if self.is_text("observation_lines"):
            return lines.read_lines(self.spark, self.path("observation_lines"))
        return self.table("observation_lines").drop("line_id")

    def catalogue_lines(self, name: str) -> DataFrame:
        """Read a catalogue as ``line_id`` and ``line``."""
        if self.is_text(name):
            return lines.read_numbered_lines(self.spark, self.path(name)).drop(
                "file_name"
            )
        return self.table(name)

    def stations(self) -> DataFrame:
        """Read and parse the station catalogue."""
        return catalogues.station_entries(self.catalogue_lines("station_lines"))

    def countries(self) -> DataFrame:
        """Read and parse the country list."""
        return catalogues.parse_country_entries(self.catalogue_lines("country_lines"))

    def table(self, name: str) -> DataFrame:
        """Read a Parquet input with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read an input as a streaming file source."""
        path = self.path(name)
        if storage.is_file(self.spark, path):
            # A file stream requires a folder or a glob, so express a single file as a glob.
            parent, slash, file_name = path.rpartition("/")
            path = f"{storage.escape_glob(parent)}{slash}{{{storage.escape_glob(file_name)}}}"
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if not self.is_text(name):
            return reader.schema(TABLE_SCHEMAS[name]).parquet(path)
        raw_lines = lines.scan_lines(reader, path)
        return (
            select_valid_reports(validate_lines(raw_lines))
            if name == "observations"
            else raw_lines
        )

    def _candidates(self, name: str) -> list[str]:
        raw_paths = [f"{self.folder}/{RAW_FILES[name]}"] if name in RAW_FILES else []
        return [f"{self.folder}/{name}.parquet", *raw_paths]

    def _search(self, name: str) -> str | None:
        existing_paths = (
            path for path in self._candidates(name) if storage.exists(self.spark, path)
        )
        return next(existing_paths, None)
