"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from rainledger.jobs import JOBS
from rainledger.operators import archive, water_balance
from rainledger.plans import common
from rainledger.sources import keyed_table, storage
from rainledger.sources.inputs import Inputs
from rainledger.sources.schemas import OBSERVATION_KEY
from tests.compare import assert_matches_definition


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_world, capsys):
    plan = get_query_plan(common.load_yearly_means(spark, odd_world), capsys)
    assert "EqualTo(element,PRCP)" in plan
    assert (
        "ReadSchema: struct<station:string,date:int,element:string,value:int>" in plan
    )


def test_raw_line_is_split_only_once(spark, raw_folder, capsys):
    assert (
        get_query_plan(common.load_yearly_means(spark, str(raw_folder)), capsys).count(
            "split("
        )
        == 1
    )


def test_driest_90_days_sorts_monthly_rows_not_daily_rows(spark, odd_world, capsys):
    operators = parse_operators(
        get_query_plan(JOBS["driest_90_days"](spark, odd_world), capsys)
    )
    assert operators.count("Sort") == 1
    assert not {"Sort", "Window", "Exchange"} & set(
        operators[operators.index("Generate") :]
    )


def test_top_stations_limit_is_applied_before_shuffle(spark, odd_world, capsys):
    operators = parse_operators(
        get_query_plan(JOBS["driest_wettest_stations"](spark, odd_world), capsys)
    )
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


@pytest.mark.parametrize("name", ["copied_station_months", "monthly_gap_fill"])
def test_joins_are_correct_with_auto_broadcast_disabled(
    spark, configure, odd_world, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_definition(JOBS[name](spark, odd_world), name, odd_world)


def test_compaction_partially_aggregates_before_single_shuffle(
    spark, odd_world, capsys
):
    operators = parse_operators(
        get_query_plan(
            archive.deduplicate_observations(Inputs(spark, odd_world).observations()),
            capsys,
        )
    )
    assert operators[:-1] == [
        "Scan",
        "ObjectHashAggregate",
        "Exchange",
        "ObjectHashAggregate",
    ]


def test_merge_changes_splits_skewed_partitions_in_shuffle_join(
    spark, configure, odd_world, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    observations_df = storage.materialise(
        Inputs(spark, odd_world).observations().repartition(4)
    )
    changes_df = observations_df.where("date = 20060606").selectExpr(
        "*", "true AS removed"
    )
    merged_df = keyed_table.merge_changes(observations_df, changes_df, OBSERVATION_KEY)
    merged_df.collect()
    assert "skew=true" in get_query_plan(merged_df, capsys)


def test_soil_moisture_index_uses_no_python_udfs(spark, odd_world, capsys, monkeypatch):
    monkeypatch.setattr(water_balance, "materialise", lambda df: df)
    operators = parse_operators(
        get_query_plan(JOBS["soil_moisture_drought_index"](spark, odd_world), capsys)
    )
    assert not re.search("Python|Pandas|Arrow", " ".join(operators))


def test_nonlinear_model_shuffles_only_fine_cells(spark, configure, odd_world, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_query_plan(JOBS["nonlinear_rain_model"](spark, odd_world), capsys)
    assert parse_operators(plan).count("BroadcastHashJoin") == 1
    assert "LessThan(level,6)" in plan and "GreaterThanOrEqual(level,6)" in plan
