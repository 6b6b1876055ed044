"""Tests for readers, table storage and the shared folder."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rainledger.session import run_concurrently
from rainledger.sources import lines, storage
from rainledger.sources.inputs import Inputs
from rainledger.sources.keyed_table import KeyedTable
from rainledger.sources.observations import read_observations
from rainledger.sources.outputs import Outputs
from tests.compare import assert_rows_equal
from tests.files import (
    read_csv_rows,
    list_data_files,
    get_input_files,
    stopped_before_marking,
)
from tests.made_up import make_df

ROW_SCHEMA = "name string, yy int, amount int"


def test_read_observations_skips_malformed_lines_and_preserves_text(spark, tmp_path):
    # Synthetic input; the last three lines are deliberately malformed.
    text = 'A1,20000101,PRCP,10,",,S,0700\nA1,20000102,PRCP,T\nID,DATE,ELEMENT\n,20000101,PRCP,1\n'
    (tmp_path / "2000.csv.gz").write_bytes(gzip.compress(text.encode()))
    observations_df = read_observations(spark, str(tmp_path))
    assert_rows_equal(
        observations_df, [("A1", 20000101, "PRCP", 10, '"', None, "S", "0700")]
    )


def test_lines_are_numbered_in_reading_order_across_files_and_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    input_lines = [f"line {i}" * (i % 3) for i in range(1500)]
    for name, start in (("a", 0), ("b", 500), ("c", 1000)):
        (tmp_path / name).write_text(
            "\r\n".join(input_lines[start : start + 500]) + "\n"
        )
    numbered_df = lines.read_numbered_lines(spark, str(tmp_path))
    assert_rows_equal(
        numbered_df.select("line_id", "line"), list(enumerate(input_lines, 1))
    )


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="station/countries"):
        Inputs(spark, str(tmp_path)).countries()


def test_csv_export_round_trips_special_strings(spark, tmp_path):
    names = sorted(
        ['A, "The"', "back\\slash\\", " padded ", "#first", "null", "two\nlines", "É"]
    )
    rows = [(name, 0.1 + 0.2) for name in names]
    stored_df = Outputs(spark, str(tmp_path)).csv(
        "out", make_df(spark, "a string, b double", rows)
    )
    assert sorted(stored_df.collect()) == rows
    assert [name for name, _ in read_csv_rows(tmp_path / "out")] == names


@pytest.mark.parametrize(
    "bucket_by, by_year", [(None, False), ("name", False), ("name", True)]
)
def test_keyed_table_applies_upserts_in_order(spark, tmp_path, bucket_by, by_year):
    table = KeyedTable(
        spark, str(tmp_path), ROW_SCHEMA, ["name", "yy"], bucket_by, by_year
    )
    assert table.read().isEmpty()
    initial_rows = [("a", 1, 1), ("a", 1, 2), ("b", 1, 3), ("c", -2, 4), ("c", -2, 4)]
    table.replace(make_df(spark, ROW_SCHEMA, initial_rows))
    initial_snapshot_df = table.read()
    assert table.superseded() == []

    change_schema = f"{ROW_SCHEMA}, removed boolean"
    table.upsert(
        make_df(spark, change_schema, [("a", 1, 5, False), ("d", 3, 6, False)])
    )
    table.upsert(
        make_df(spark, change_schema, [("a", 1, None, False), ("b", 1, None, True)])
    )
    expected = [("a", 1, None), ("c", -2, 4), ("c", -2, 4), ("d", 3, 6)]
    assert_rows_equal(table.read(), expected)

    table.upsert(make_df(spark, ROW_SCHEMA, [("b", 1, 7)]))
    assert_rows_equal(table.read(), [*expected, ("b", 1, 7)])
    assert_rows_equal(initial_snapshot_df, initial_rows)
    superseded_files = set().union(
        *(list_data_files(Path(folder)) for folder in table.superseded())
    )
    assert (
        superseded_files
        and get_input_files(table.read())
        == list_data_files(tmp_path) - superseded_files
    )


def test_keyed_table_ignores_uncommitted_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["name"])
    table.replace(make_df(spark, ROW_SCHEMA, [("a", 1, 1)]))
    with stopped_before_marking("version="):
        table.upsert(make_df(spark, ROW_SCHEMA, [("a", 1, 2)]))
    table.upsert(make_df(spark, ROW_SCHEMA, [("b", 1, 3)]))
    assert_rows_equal(table.read(), [("a", 1, 1), ("b", 1, 3)])


def test_keyed_table_writes_one_file_per_partition_without_aqe(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.enabled", "false")
    df = make_df(
        spark, ROW_SCHEMA, [(str(n), n % 2, n) for n in range(200)]
    ).repartition(4)
    KeyedTable(
        spark, str(tmp_path), ROW_SCHEMA, ["name"], "name", by_year=True
    ).replace(df)
    files = list_data_files(tmp_path)
    assert len(files) == len({file.parent for file in files})


def test_year_partitioned_write_avoids_sort_in_new_session(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    original_conf = new_session.conf.getAll
    df = new_session.range(50).selectExpr("id", "int(id % 3) AS yy")
    stored_df = Outputs(new_session, str(tmp_path)).table_by_year("table", df)
    new_session.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        new_session._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_rows_equal(stored_df, df.collect())
    assert all(".gz." in file.name for file in list_data_files(tmp_path))
    assert (
        new_session.conf.getAll == original_conf
        and not new_session.catalog.listTables("global_temp")
    )


def test_intermediate_results_are_written_to_shared_folder(spark):
    stored_df = storage.materialise(spark.range(3))
    shared_path = urlparse(storage.get_shared_folder(spark)).path
    assert (
        urlparse(spark.conf.get(storage.SHARED_FOLDER_SETTING, "")).path in shared_path
    )
    assert all(shared_path in path for path in stored_df.inputFiles())
    assert_rows_equal(stored_df, [(0,), (1,), (2,)])


def test_partitioned_write_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    storage.write_partitioned(
        make_df(spark, ROW_SCHEMA, [("a", 1, 1)]), str(tmp_path / "table"), ["yy"]
    )
    assert (tmp_path / "table/yy=1").exists() and spark.conf.getAll == original_conf


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "second") == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
