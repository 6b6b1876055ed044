"""Tests for the history and catalogue jobs, using hand-written inputs and expected values."""

import logging

import pytest

from rainledger.jobs import JOBS
from rainledger.operators import stations, yearly
from rainledger.plans import catalogue, history
from rainledger.sources import tables
from rainledger.sources.inputs import Inputs
from tests import made_up
from tests.compare import assert_rows_equal, fetch_expected_rows
from tests.files import (
    read_csv_rows,
    list_data_files,
    get_single_data_file,
    stopped_before_marking,
)

GAMMA_COUNTRY_NAME = 'Gamma, The "Free"'
FULL_NAME_HISTORY = [
    ("United Alpha", 2000, 26.25),
    ("United Alpha", 2001, 0.0),
    ("United Beta", 2000, 7.0),
    (GAMMA_COUNTRY_NAME, 2000, 9.0),
    (GAMMA_COUNTRY_NAME, 2001, None),
]


def test_yearly_means_round_half_away_from_zero(spark):
    values = {"A": [10, 15], "B": [-10, -15], "C": [None]}
    rows = [
        (station, 20000101, "PRCP", value)
        for station in values
        for value in values[station]
    ]
    means_df = yearly.compute_yearly_means(made_up.observations(spark, rows), digits=0)
    assert_rows_equal(
        means_df.select("station", "avg_prcp"), [("A", 13.0), ("B", -13.0), ("C", None)]
    )


def test_history_groups_countries_by_first_token_by_default(
    spark, raw_folder, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "rainledger"):
        actual_df = history.country_history(spark, str(raw_folder), str(tmp_path))
    united_rows = [("United", 2000, (12.5 + 40 + 7) / 3), ("United", 2001, 0.0)]
    assert_rows_equal(
        actual_df, [*united_rows, ("Gamma,", 2000, 9.0), ("Gamma,", 2001, None)]
    )
    assert read_csv_rows(tmp_path / "prevYears/yy=2001") == [
        ["Gamma,", ""],
        ["United", "0.0"],
    ]
    assert "2 distinct years" in caplog.text


def test_replacing_existing_output_requires_overwrite(spark, raw_folder, tmp_path):
    stale_file = tmp_path / "prevYears/yy=1999/part-0.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("Old,1.0\n")
    with pytest.raises(FileExistsError):
        history.country_history(spark, str(raw_folder), str(tmp_path))
    assert list_data_files(tmp_path) == {stale_file}

    actual_df = history.country_history(
        spark, str(raw_folder), str(tmp_path), names="full", overwrite=True
    )
    assert_rows_equal(actual_df, FULL_NAME_HISTORY)
    assert raw_folder.exists()


def test_history_from_csv_quarantines_malformed_lines(spark, raw_folder, tmp_path):
    # Synthetic lines, deliberately malformed.
    (raw_folder / "data/late.csv").write_text(
        "AA000000001,20000103,PRCP,T\n" * 2 + "\n"
    )
    actual_df = history.country_history_from_csv(spark, str(raw_folder), str(tmp_path))
    assert_rows_equal(actual_df.drop("n_stations"), FULL_NAME_HISTORY)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [
            ("late.csv", "AA000000001,20000103,PRCP,T", "bad_value", 2),
            ("late.csv", "", "blank", 1),
        ],
    )


def test_history_jobs_handle_malformed_input_consistently(spark, raw_folder, tmp_path):
    # Synthetic lines, deliberately malformed: non-ASCII digits, a trace marker, a hyphenated date.
    malformed_lines = [
        "BB1,20000102,PRCP,١٠٠",
        "BB1,20020101,PRCP,T",
        "BB1,2000-01-03,PRCP,5",
    ]
    (raw_folder / "data/dirty.csv").write_text(
        "\n".join(malformed_lines), encoding="utf-8"
    )
    actual_df = history.country_history(
        spark, str(raw_folder), str(tmp_path / "out"), names="full"
    )
    assert_rows_equal(
        actual_df,
        history.country_history_from_csv(spark, str(raw_folder)).drop("n_stations"),
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows_equal(quarantined_df.select("line"), zip(malformed_lines))


@pytest.mark.parametrize(
    "name", ["country_history", "country_forecast", "training_table_build"]
)
def test_strict_mode_fails_on_malformed_line(spark, raw_folder, tmp_path, name):
    # Synthetic line, deliberately malformed.
    (raw_folder / "data/dirty.csv").write_text("\nBB1,20020101,PRCP,T\n")
    with pytest.raises(ValueError, match=r"dirty.csv \(bad_value\)"):
        JOBS[name](spark, str(raw_folder), str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_export_preserves_catalogue_order(spark, tmp_path):
    lines = [(n, f"S{n % 7}   {n / 8:.4f}   0.0000 ") for n in range(600)]
    for offset in range(4):
        input_dir = made_up.write_tables(
            tmp_path / "input", station_lines=lines[::-1][offset::4]
        )
    for num_files, options in ((1, {}), (3, {"files": 3})):
        catalogue.station_catalogue_export(
            spark, input_dir, f"{tmp_path}/{num_files}", **options
        )
        output_files = sorted(list_data_files(tmp_path / f"{num_files}/stations/text"))
        assert len(output_files) == num_files
        assert "".join(file.read_text() for file in output_files).splitlines() == [
            x for _, x in lines
        ]


def test_backfill_resumes_and_preserves_other_partitions(spark, raw_folder, tmp_path):
    def run_backfill():
        years = [2000, 2001, 2002]
        return history.country_history_backfill(
            spark, str(raw_folder), str(tmp_path), years=years
        )

    history_dir = tmp_path / "prevYears"
    for year in (1999, 2000, 2002):
        (history_dir / f"yy={year}").mkdir(parents=True)
        (history_dir / f"yy={year}/part-0.csv").write_text("Old,1.0\n")
    with stopped_before_marking("yy=2001"):
        run_backfill()
    committed_files = list_data_files(history_dir / "yy=2000")

    assert_rows_equal(run_backfill(), FULL_NAME_HISTORY)
    assert list_data_files(history_dir / "yy=2000") == committed_files
    assert read_csv_rows(history_dir / "yy=1999") == [["Old", "1.0"]]

    (raw_folder / "data/late.csv").write_text("DD000000001,20000101,PRCP,3\n")
    assert_rows_equal(run_backfill(), [*FULL_NAME_HISTORY, ("Delta", 2000, 3.0)])


def test_sql_job_registers_queryable_views(spark, raw_folder):
    assert history.element_yearly_means_sql(spark, str(raw_folder)).count() == 8
    assert spark.table("precipitation").count() == 9
    yearly_max_df = spark.sql("SELECT yy, max(avg_prcp) FROM yearly_means GROUP BY yy")
    assert_rows_equal(yearly_max_df, [(2000, 99.0), (2001, 0.0)])


def test_station_export_round_trips(spark, raw_folder, tmp_path):
    input_path = raw_folder / "station/stations"
    output_dir = tmp_path / "stations"
    exported_df = catalogue.station_catalogue_export(
        spark, str(input_path), str(tmp_path)
    )
    lines = get_single_data_file(output_dir / "text").read_text().splitlines()
    assert len(lines) == 5 and "AA000000001   10.5000   -20.2500 " in lines
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "rejected")), [(5, "ID LATITUDE LONGITUDE")]
    )
    assert_rows_equal(
        tables.read_stations(spark, str(output_dir / "table")).drop("line_id"),
        exported_df,
    )
    assert_rows_equal(
        catalogue.station_catalogue_export(spark, str(output_dir / "text")), exported_df
    )


def test_country_export_round_trips(spark, raw_folder, tmp_path):
    exported_df = catalogue.country_catalogue_export(
        spark, str(raw_folder), str(tmp_path)
    )
    output_dir = tmp_path / "countries"
    assert (
        f"CC   {GAMMA_COUNTRY_NAME}"
        in get_single_data_file(output_dir / "text").read_text().splitlines()
    )
    assert_rows_equal(spark.read.parquet(str(output_dir / "rejected")), [(5, "EE")])
    assert_rows_equal(
        catalogue.country_catalogue_export(spark, str(output_dir / "text")), exported_df
    )


def test_repeated_upsert_leaves_station_positions_unchanged(spark, odd_world, tmp_path):
    first_run_df = catalogue.station_catalogue_upsert(spark, odd_world, str(tmp_path))
    second_run_df = catalogue.station_catalogue_upsert(spark, odd_world, str(tmp_path))
    position_columns = ["station", "latitude", "longitude"]
    assert_rows_equal(
        second_run_df.select(position_columns), first_run_df.select(position_columns)
    )
    assert {row.status for row in second_run_df.collect()} == {"kept", "confirmed"}
    assert spark.read.parquet(str(tmp_path / "rejected_supplement")).count() == 2 * 4


def test_surrogate_keys_resolve_to_station_coordinates(spark, odd_world):
    keyed_df = catalogue.station_numeric_keys(spark, odd_world)
    labels_df = keyed_df.select(keyed_df.station_key.cast("double"))
    expected = [
        tuple(row.values())[:3] for row in fetch_expected_rows("positions", odd_world)
    ]
    assert_rows_equal(
        stations.resolve_station_keys(labels_df, keyed_df).drop("station_key"), expected
    )
    assert all(0 <= row.station_key <= 2**53 for row in keyed_df.collect())


def test_surrogate_keys_are_unique_and_deterministic_on_hash_collision(
    spark, odd_world, monkeypatch
):
    monkeypatch.setattr(stations, "KEY_HASH_RANGE", 3)
    positions_df = stations.positions(Inputs(spark, odd_world).stations())
    keyed_rows = stations.add_surrogate_keys(positions_df).collect()
    assert len({row.station_key for row in keyed_rows}) == len(keyed_rows) > 3
    assert_rows_equal(
        stations.add_surrogate_keys(positions_df.repartition(5)), keyed_rows
    )
