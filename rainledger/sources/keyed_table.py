"""Copy-on-write upserts on plain Parquet that rewrite only the affected partitions."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators import packing, sieve
from rainledger.session import get_parallelism, with_settings
from rainledger.sources import storage
from rainledger.sources.frames import create_local_dataframe

MANIFEST = "_manifest.json"
CHANGES = "changes"
# Bundles expand about 40x when unpacked, so keep partitions small enough to sort in memory.
BUNDLE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "6m"}


@dataclass(frozen=True)
class Manifest:
    """Table metadata: bucket count, version number, and the version folder of each partition."""

    buckets: int
    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)


class KeyedTable:
    """A single-writer table partitioned by year, by a hash bucket of one key, or by both.

    An upsert reads and rewrites only the partitions containing its keys; a read is a plain scan.
    Each write goes to a new version folder that becomes visible on commit. Writes are therefore
    atomic, upserts are idempotent, and :meth:`read` returns an immutable snapshot. Files are never
    deleted; :meth:`superseded` lists the folders that can be cleaned up.

    The bucket count equals the parallelism of the session that creates the table.

    Set ``holds_reports`` for an archive of daily reports. Its rows are packed into bundles for the
    shuffle, and an upsert joins only the affected months.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        bucket_by: str | None = None,
        by_year: bool = False,
        holds_reports: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.bucket_by = bucket_by
        self.holds_reports = holds_reports
        self._levels = ["yy", "bucket"] if by_year else ["bucket"]
        self._empty = create_local_dataframe(spark, schema)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(storage.list_committed(self.spark, self.path))

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, pruned to the partitions of the rows in ``near`` if given."""
        manifest = self._manifest()
        partitions = manifest.parts.keys()
        if near is not None and partitions:
            partitions &= self._parts_of(near, manifest)
        return self._load({part: manifest.parts[part] for part in partitions})

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. Duplicate keys are allowed, and missing columns read as null."""
        projected_df = df.select(
            *(name for name in self._empty.columns if name in df.columns)
        )
        empty_manifest = Manifest(get_parallelism(self.spark), self._manifest().number)
        self._write(
            projected_df,
            _next_version_folder(empty_manifest),
            empty_manifest,
            empty_manifest.parts,
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows by key, deleting the keys for which ``removed`` is true.

        Each row replaces all existing rows with its key. The ``removed`` column is optional. Keys
        must be unique and non-null. Returns the upserted rows, materialised and cheap to reread.
        """
        is_removed = F.col("removed") if "removed" in df.columns else F.lit(False)
        if not self.exists():
            self.replace(df.filter(~is_removed))
            return self.read()

        manifest = self._manifest()
        version = _next_version_folder(manifest)
        flagged_df = df.select(*self._empty.columns, is_removed.alias("removed"))
        changes = storage.materialise(flagged_df, f"{self.path}/{version}/{CHANGES}")
        affected_partitions = self._parts_of(changes, manifest)
        to_rewrite = {
            part: folder
            for part, folder in manifest.parts.items()
            if part in affected_partitions
        }
        unchanged = {
            part: folder
            for part, folder in manifest.parts.items()
            if part not in affected_partitions
        }
        self._write(
            self._merge(self._load(to_rewrite), changes), version, manifest, unchanged
        )
        return changes.filter(~F.col("removed")).drop("removed")

    def superseded(self) -> list[str]:
        """List the committed folders that the current snapshot does not reference."""
        current_partitions = self._manifest().parts
        return [
            f"{self.path}/{version}/{part}"
            for version in storage.list_committed(self.spark, self.path)
            for part in self._folders(version, [CHANGES]) + self._written_parts(version)
            if current_partitions.get(part) != version
        ]

    def _manifest(self) -> Manifest:
        versions = storage.list_committed(self.spark, self.path)
        if not versions:
            return Manifest(buckets=1)
        manifest_json = storage.read_text(
            self.spark, f"{self.path}/{versions[-1]}/{MANIFEST}"
        )
        return Manifest(**json.loads(manifest_json))

    def _bucket(self, manifest: Manifest) -> Column:
        return (
            F.pmod(F.xxhash64(self.bucket_by), manifest.buckets)
            if self.bucket_by
            else F.lit(0)
        )

    def _parts_of(self, df: DataFrame, manifest: Manifest) -> set[str]:
        partitions = (
            df.withColumn("bucket", self._bucket(manifest))
            .select(*self._levels)
            .distinct()
        )
        return {
            "/".join(f"{name}={row[name]}" for name in self._levels)
            for row in partitions.collect()
        }

    def _written_parts(self, version: str) -> list[str]:
        return self._folders(version, [f"{name}=*" for name in self._levels])

    def _folders(self, version: str, patterns: list[str]) -> list[str]:
        paths = storage.glob_paths(
            self.spark, f"{self.path}/{version}", "/".join(patterns)
        )
        return [path.rpartition(f"/{version}/")[2] for path in paths]

    def _load(self, partitions: dict[str, str]) -> DataFrame:
        if not partitions:
            return self._empty
        folders = sorted(
            f"{self.path}/{version}/{part}" for part, version in partitions.items()
        )
        reader = self.spark.read.schema(f"{self.schema}, version string, bucket int")
        return (
            reader.option("basePath", self.path)
            .parquet(*folders)
            .select(*self._empty.columns)
        )

    def _merge(self, target_df: DataFrame, changes: DataFrame) -> DataFrame:
        if not self.holds_reports:
            return merge_changes(target_df, changes, self.keys)
        candidate_df, unaffected_df = sieve.split(
            target_df, changes, *packing.month_key()
        )
        return merge_changes(
            candidate_df.hint("merge"), changes, self.keys
        ).unionByName(unaffected_df)

    def _gather(self, df: DataFrame, manifest: Manifest) -> DataFrame:
        """Add ``bucket`` and repartition by the partition columns.

        Without this shuffle, every task would write a file to every table partition.
        """
        bucketed_df = df.withColumn("bucket", self._bucket(manifest))
        # Rebalancing splits partitions skewed by a high-volume station, but Spark ignores the hint
        # when adaptive query execution is off, as in the micro-batches of a stateful stream.
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return bucketed_df.hint("rebalance", *self._levels)
        return bucketed_df.repartition(*self._levels)

    def _write(
        self,
        df: DataFrame,
        version: str,
        base_manifest: Manifest,
        unchanged: dict[str, str],
    ) -> None:
        folder = f"{self.path}/{version}"
        if self.holds_reports:
            bundles = self._gather(packing.bundle(df), base_manifest)
            partitioned_df = with_settings(packing.unbundle(bundles), BUNDLE_SETTINGS)
        else:
            partitioned_df = self._gather(df, base_manifest)
        sort_columns = (
            [*self._levels, self.bucket_by] if self.bucket_by else self._levels
        )
        storage.write_partitioned(
            partitioned_df.sortWithinPartitions(sort_columns),
            folder,
            self._levels,
            "append",
        )
        partitions = unchanged | dict.fromkeys(self._written_parts(version), version)
        manifest = Manifest(base_manifest.buckets, base_manifest.number + 1, partitions)
        storage.write_text(
            self.spark, f"{folder}/{MANIFEST}", json.dumps(asdict(manifest))
        )
        storage.commit(self.spark, folder)


def merge_changes(
    target_df: DataFrame, changes: DataFrame, keys: list[str]
) -> DataFrame:
    """Upsert ``changes`` into ``target_df`` by key, deleting the keys flagged as ``removed``."""
    unchanged_df = target_df.join(changes, keys, "left_anti")
    return unchanged_df.unionByName(changes.filter(~F.col("removed")).drop("removed"))


def _next_version_folder(manifest: Manifest) -> str:
    return f"version={manifest.number + 1:010d}-{uuid.uuid4().hex}"
