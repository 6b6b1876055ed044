"""Pack daily values into one row per month to reduce shuffle size.

Nearly every station-day has a single report, so grouping by date would shuffle the whole archive.
Grouping by month, with one array slot per day, shuffles a thirtieth of the rows. The aggregation
happens map-side in each scan task, so a station that sends many duplicate reports costs no more to
shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

DAY_SLOTS = 31
BUNDLED_COLUMNS = ["date", "value"]


def split_dates(reports: DataFrame) -> DataFrame:
    """Add ``base`` and ``day`` columns such that ``date`` equals ``base + day``.

    ``day`` ranges from 1 to 31, so the base of a valid date is its month as ``yyyyMM00``. Dates
    with an out-of-range day are preserved in separate groups.
    """
    date = F.col("date").cast("bigint")
    day = F.pmod(F.pmod(date, 100) - 1, DAY_SLOTS).cast("int") + 1
    return reports.withColumn("day", day).withColumn("base", date - F.col("day"))


def group_by_month(reports: DataFrame, *keys: str) -> GroupedData:
    """Apply :func:`split_dates` and group by ``keys`` and ``base``."""
    return split_dates(reports).groupBy(*keys, "base")


def month_key() -> list[Column]:
    """Return the key columns identifying a report's station, element and month."""
    return [F.col("station"), F.col("element"), F.floor(F.col("date") / 100)]


def aggregate_per_day(agg_expr: str) -> Column:
    """Return an array of a SQL aggregate's result per day, for use with :func:`group_by_month`."""
    return F.expr(f"array({', '.join(_build_per_day_exprs(agg_expr))})")


def sum_over_days(agg_expr: str) -> Column:
    """Sum the integer results of :func:`aggregate_per_day`, for use with :func:`group_by_month`."""
    return F.expr(
        " + ".join(
            f"coalesce({day_expr}, 0L)" for day_expr in _build_per_day_exprs(agg_expr)
        )
    )


def unpack(months: DataFrame, *array_cols: str) -> DataFrame:
    """Explode the arrays into one row per day slot, with its ``date`` and each array's element."""
    days = months.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(DAY_SLOTS - 1)))
    )
    columns = {name: F.get(name, "place") for name in array_cols}
    columns["date"] = (F.col("base") + F.col("place") + 1).try_cast("int")
    return days.withColumns(columns).drop("base", "place")


def bundle(reports: DataFrame) -> DataFrame:
    """Collect each of ``BUNDLED_COLUMNS`` into an array, grouping by all other columns.

    All reports are kept, including duplicates. Grouping happens within a single Arrow batch of one
    task, so a bundle stays small regardless of how many reports a station has.
    """
    key_cols = [name for name in reports.columns if name not in BUNDLED_COLUMNS]

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            groups = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("place", "list")]
            )
            indices = groups["place_list"].combine_chunks()
            bundles = groups.select(key_cols)
            for name in BUNDLED_COLUMNS:
                list_array = pa.ListArray.from_arrays(
                    indices.offsets, batch[name].take(indices.values)
                )
                bundles = bundles.append_column(name, list_array)
            yield from bundles.to_batches()

    output_template = reports.select(
        *key_cols, *(F.array(name).alias(name) for name in BUNDLED_COLUMNS)
    )
    return reports.mapInArrow(bundle_batches, output_template.schema.toNullable())


def unbundle(bundles: DataFrame) -> DataFrame:
    """Explode the output of :func:`bundle` back into one row per report."""
    return bundles.select(
        *bundles.drop(*BUNDLED_COLUMNS).columns,
        F.inline(F.arrays_zip(*BUNDLED_COLUMNS)),
    )


def _build_per_day_exprs(agg_expr: str) -> list[str]:
    # With FILTER a report updates only its own day's aggregate; a CASE WHEN would update all 31.
    return [f"{agg_expr} FILTER (WHERE day = {day})" for day in range(1, DAY_SLOTS + 1)]
