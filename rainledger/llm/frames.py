"""Skew-tolerant joins and running totals, for data where one key may have a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainledger.sources.storage import materialise

BROADCAST_ROWS_CONFIG_KEY = "spark.rainledger.broadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def document_key(documents: DataFrame) -> Column:
    """Build a join key from the id and text hash. As a struct, it matches even with a null id."""
    digest = F.xxhash64(documents["text"])
    return F.struct(documents["doc_id"].alias("doc_id"), digest.alias("digest"))


def can_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows can be broadcast to avoid shuffling document text.

    The threshold is set by ``spark.rainledger.broadcastRows``.
    """
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_CONFIG_KEY, str(DEFAULT_MAX_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the threshold.

    Larger inputs use a plain shuffle, which suits joins by document. Skewed keys need a lookup join.
    """
    return F.broadcast(df) if can_broadcast(df.sparkSession, row_count) else df


def semi_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in the ``doc`` column of ``keys``."""
    return _filter_by_key(documents, keys, "left_semi")


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``doc`` column of ``keys``."""
    return _filter_by_key(documents, keys, "left_anti")


def _filter_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = materialise(keys.select("doc"))
    keys = broadcast_if_small(keys, keys.count())
    return documents.join(keys, document_key(documents) == keys["doc"], how)


def with_running_total(df: DataFrame, order_by: Column, amount: Column) -> DataFrame:
    """Add ``offset``: the sum of ``amount`` over all preceding rows, sorted by ``order_by``.

    Rows are range-partitioned, and each partition is sorted in a separate task.
    """
    partition_cols = {"whole": F.lit(0), "range": F.spark_partition_id()}
    # Range boundaries are sampled, so materialise to keep the partition assignment stable.
    partitioned = materialise(
        df.repartitionByRange(order_by).withColumns(partition_cols)
    )
    return with_offsets(partitioned, *partition_cols, [order_by], amount).drop(
        *partition_cols
    )


def with_offsets(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``: the sum of ``amount`` over the preceding rows in the group.

    Rows are sorted by ``bucket_col``, then ``order_by``. A task processes either one bucket's rows
    or one total per bucket, never an entire group. Group and bucket values must not be null.
    """
    bucket_totals = df.groupBy(group_col, bucket_col).agg(F.sum(amount).alias("total"))
    group_window = Window.partitionBy(group_col).orderBy(bucket_col)
    base_offset = F.sum("total").over(group_window) - F.col("total")
    bucket_offsets = bucket_totals.select(
        group_col, bucket_col, base_offset.alias("offset")
    )
    bucket_window = Window.partitionBy(group_col, bucket_col).orderBy(*order_by)
    running_total = F.sum(amount).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(bucket_offsets, [group_col, bucket_col]).withColumn(
        "offset", F.col("offset") + running_total - amount
    )
