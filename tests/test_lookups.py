from collections import Counter

import pytest
from pyspark.sql import functions as F

from rainledger.operators.lookups import lookup_join
from rainledger.sources.storage import materialise


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with key 1, a sixth with null and a sixth with unmatched key -1."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 = 1 THEN -1 WHEN id % 6 > 2 THEN id END AS key"
    return spark.range(12_000).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    """Return a lookup table with two rows per key, including the null key."""
    return spark.range(8_000).selectExpr("nullif(id % 4000, 0) AS key", "id AS value")


@pytest.fixture
def plain_shuffles(configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")


def get_join_strategies(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {name for name in ("BroadcastHashJoin", "SortMergeJoin") if name in plan}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_lookup_join_matches_standard_join(rows, table, plain_shuffles, how):
    actual_df = lookup_join(rows, table, "key", how)
    expected_df = rows.join(table, "key", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_hot_keys_are_spread_across_partitions(rows, table, plain_shuffles):
    def get_max_partition_fraction(df):
        row_counts = Counter(
            row[0] for row in df.select(F.spark_partition_id(), "value").collect()
        )
        return max(row_counts.values()) / row_counts.total()

    assert get_max_partition_fraction(rows.join(table, "key", "left")) > 0.45
    assert get_max_partition_fraction(lookup_join(rows, table, "key", "left")) < 0.25


def test_broadcast_depends_on_byte_size_not_row_count(spark, rows, plain_shuffles):
    narrow_df, wide_df = (
        spark.range(2).selectExpr("id AS key", f"space({n}) AS pad") for n in (9, 900)
    )
    assert get_join_strategies(lookup_join(rows, narrow_df, "key")) == {
        "BroadcastHashJoin"
    }
    assert "SortMergeJoin" in get_join_strategies(lookup_join(rows, wide_df, "key"))


def test_large_table_with_small_compressed_size_is_not_broadcast(
    spark, configure, rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    padded_df = materialise(
        spark.range(0, 500, 1, 1).selectExpr("id AS key", "space(900) AS pad")
    )
    assert "SortMergeJoin" in get_join_strategies(lookup_join(rows, padded_df, "key"))


def test_empty_input_returns_no_rows(rows, table, plain_shuffles):
    assert lookup_join(rows.filter("id < 0"), table, "key", "left").collect() == []


def test_rejects_full_join_and_mismatched_key_types(rows, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, table, "key", "full")
    with pytest.raises(ValueError, match="same types"):
        lookup_join(rows, table.withColumn("key", F.col("key").cast("int")), "key")
