"""Helpers for inspecting a job's output files and injecting mid-job failures."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from rainledger.sources import storage


def get_single_data_file(directory: Path) -> Path:
    """Return the only data file in a directory."""
    [data_file] = directory.glob("part-*")
    return data_file


def read_csv_rows(directory: Path) -> list[list[str]]:
    """Return the sorted rows of a directory's only CSV file, parsed with Python's csv module."""
    with get_single_data_file(directory).open(encoding="utf-8", newline="") as csv_file:
        return sorted(csv.reader(csv_file))


def list_data_files(directory: Path) -> set[Path]:
    """List a directory's data files recursively. Spark gives every file it writes a unique name."""
    return set(directory.rglob("part-*"))


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the local files that a DataFrame would scan."""
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


@contextmanager
def stopped_before_marking(part: str) -> Iterator[None]:
    """Inject and expect a failure between a write and its marker on a path containing ``part``."""
    original_touch = storage.touch

    def touch_or_fail(spark, path):
        if part in path:
            raise RuntimeError("stopped by the test")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "touch", touch_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
