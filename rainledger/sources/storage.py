"""Utilities for Hadoop-compatible file systems and the cluster's shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rainledger.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMMIT_MARKER = "_COMMITTED"

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Where the setting is missing, a local session gets a temporary folder. A cluster does not,
    because its executors would each see a different one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not folder and not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="rainledger-"))
    return sc.getCheckpointDir()


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    ``path`` defaults to a scratch path in the shared folder. The copy survives executor loss and
    gives Spark accurate size statistics: a join broadcasts it if it is under the session's
    threshold, and otherwise shuffles it with skew handling.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path for an intermediate table.

    The enclosing :func:`scratch` block, if any, deletes it on exit.
    """
    folder = new_shared_path(spark, "step")
    _scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created inside the block.

    Write out any results that are needed later before the block ends. Only paths generated by
    :func:`new_scratch_path` are deleted, never caller-supplied or configured ones. Blocks may be
    nested.
    """
    scratch_paths: list[str] = []
    token = _scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in scratch_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "error"
) -> None:
    """Write a Parquet table partitioned by the columns in ``by``."""
    df.write.option("partitionOverwriteMode", "static").parquet(path, mode, list(by))


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_data_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Recursively list a folder's data files as sorted (name, size, modification time) tuples."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    data_files = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            data_files += list_data_files(spark, f"{folder}/{name}")
        else:
            data_files.append((name, status.getLen(), status.getModificationTime()))
    return sorted(data_files)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def commit(spark: SparkSession, folder: str) -> None:
    """Write a folder's commit marker. Creating one empty file is atomic, even on object stores."""
    touch(spark, f"{folder}/{COMMIT_MARKER}")


def list_committed(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the committed folders in ``parent``."""
    return [
        path.split("/")[-2] for path in glob_paths(spark, parent, f"*/{COMMIT_MARKER}")
    ]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
