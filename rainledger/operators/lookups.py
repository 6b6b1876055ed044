"""Skew-tolerant joins between a large DataFrame and a lookup table.

The lookup table is broadcast if its measured size is small. Otherwise both sides are shuffled, and
each hot key is salted in proportion to its row count. Neither strategy needs adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.session import get_broadcast_threshold, get_parallelism
from rainledger.sources.storage import materialise

# Salt buckets are hashed to tasks, so several per task balance the load better than one.
SHARES_PER_TASK = 8
KEY = "lookup_key"
WAYS = "lookup_ways"
SALT = "lookup_salt"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the same rows as ``df.join(lookup_df, on, how)`` for inner, left, semi or anti joins.

    The lookup table is broadcast if its size as text is within the session's broadcast threshold.
    Either side may be scanned twice, so pass stored tables or cheap views of them. The salt is a
    hash of the row's values, so it is deterministic across task retries; exact duplicate rows go
    to the same partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    # Equal numbers of different types have different hashes.
    if df.select(join_keys).dtypes != lookup_df.select(join_keys).dtypes:
        raise ValueError(
            f"Both sides of a lookup must have the same types in {join_keys}"
        )
    if _estimate_text_size(lookup_df) <= get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    hot_keys = F.broadcast(_find_hot_keys(df, join_keys))
    salted, replicated = (
        side.join(hot_keys, F.xxhash64(*join_keys) == F.col(KEY), "left")
        for side in (df, lookup_df)
    )
    n_buckets = F.coalesce(WAYS, F.lit(1))
    salted = salted.select(
        *df.columns, F.pmod(F.xxhash64(*df.columns), n_buckets).alias(SALT)
    )
    replicated = replicated.select(
        *lookup_df.columns, F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias(SALT)
    )
    # Without the hint, Spark would broadcast a side whose compressed size is within the threshold.
    return salted.join(replicated.hint("merge"), [*join_keys, SALT], how).drop(SALT)


def _estimate_text_size(df: DataFrame) -> int:
    """Return the size in bytes as text, which tracks memory use unlike compressed file size."""
    return df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key whose rows exceed one bucket.

    For any input, there are fewer hot keys than ``SHARES_PER_TASK`` times the parallelism.
    """
    key_counts = materialise(df.groupBy(F.xxhash64(*join_keys).alias(KEY)).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    bucket_size = 1 + total_rows // (SHARES_PER_TASK * get_parallelism(df.sparkSession))
    n_buckets = F.ceil(F.col("count") / bucket_size)
    return key_counts.filter(F.col("count") > bucket_size).select(
        KEY, n_buckets.alias(WAYS)
    )
