"""Tests that streams match batch results regardless of batch boundaries, order and restarts."""

import pytest
from rainledger.plans.staged import point_forecast
from rainledger.sources import storage
from rainledger.streaming import deliveries, feed, serving
from tests import made_up
from tests.compare import assert_rows_equal
from tests.files import list_data_files
from tests.made_up import FEED_START

# (stream name, streaming input, last table written by each micro-batch or None for the file sink)
STREAMS = [
    ("stream_csv_ingest", "observation_lines", None),
    ("stream_country_history", "observations", "/history/"),
    ("stream_observation_state", "observation_updates", "/state/"),
    ("stream_feed_lateness", "observation_updates", "/lateness/"),
    ("stream_record_rain_alerts", "observation_updates", "/alerts/"),
    ("stream_dry_streaks", "observation_updates", "/streaks/"),
    ("stream_request_scoring", "forecast_requests", None),
    ("stream_model_refresh", "observation_updates", "/models/"),
]


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max(output_dir.glob("checkpoints/*/commits/[0-9]*"))
    for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        file.unlink(missing_ok=True)


def test_observation_state_writes_one_file_per_partition_without_state_store(
    spark, tmp_path
):
    rows = [
        (n, FEED_START, "insert", f"AA{n}", 20120101, "PRCP", n) for n in range(200)
    ]
    input_dir = made_up.write_tables(tmp_path / "input", observation_updates=rows)
    assert feed.stream_observation_state(spark, input_dir, str(tmp_path)).count() == 200
    files = list_data_files(tmp_path / "state")
    assert len(files) == len({file.parent for file in files})
    assert not list(tmp_path.glob("checkpoints/*/state"))


def test_csv_ingest_loads_valid_lines_and_quarantines_malformed_lines(
    spark, raw_folder, tmp_path
):
    # Add a synthetic, deliberately malformed line.
    (raw_folder / "data/late.csv").write_text("AA000000001;20000103;PRCP;1\n")
    summary_df = deliveries.stream_csv_ingest(
        spark, str(raw_folder / "data"), str(tmp_path)
    )
    expected = [("PRCP", 2000, 7, 5, 6, 180), ("PRCP", 2001, 2, 2, 1, 0)]
    assert_rows_equal(summary_df, [*expected, ("TMAX", 2000, 1, 1, 1, 300)])
    quarantined_df = spark.read.parquet(str(tmp_path / "lines")).filter(
        "part = 'quarantine'"
    )
    assert_rows_equal(
        quarantined_df.select("file_name", "reason"), [("late.csv", "no_key")]
    )


def test_late_changes_merge_split_and_remove_streaks(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "2")

    def apply_changes_and_get_streaks(*changes):
        rows = [
            (seq, FEED_START, operation, "AA01", date, "PRCP", 0)
            for seq, operation, date in changes
        ]
        input_dir = made_up.write_tables(tmp_path / "input", observation_updates=rows)
        streaks_df = feed.stream_dry_streaks(spark, input_dir, str(tmp_path / "output"))
        return [(row.streak_days, row.longest_streak) for row in streaks_df.collect()]

    days = (20111231, 20120101, 20120102)
    assert apply_changes_and_get_streaks(
        (1, "insert", days[0]), (2, "insert", days[2])
    ) == [(1, 1)]
    assert apply_changes_and_get_streaks(
        (3, "insert", days[1]), (0, "delete", days[0])
    ) == [(3, 3)]
    assert (
        apply_changes_and_get_streaks(
            *((4 + n, "delete", day) for n, day in enumerate(days))
        )
        == []
    )


def test_forecasts_use_latest_published_model(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "input"
    output_dir = str(tmp_path / "output")
    key = ("AA01", 20000101, "PRCP")
    made_up.write_tables(
        input_dir, observations=[(*key, 10)], station_lines=[(1, "AA01 45 10")]
    )

    def apply_change_and_refresh_model(seq, operation, value):
        made_up.write_tables(
            input_dir, observation_updates=[(seq, FEED_START, operation, *key, value)]
        )
        paths_before = storage.glob_paths(spark, storage.get_shared_folder(spark))
        latest_model_df = serving.stream_model_refresh(
            spark, str(input_dir), output_dir
        )
        assert (
            storage.glob_paths(spark, storage.get_shared_folder(spark)) == paths_before
        )
        return latest_model_df

    for seq, value in enumerate([20, 30]):
        assert (
            apply_change_and_refresh_model(seq, "update", value).first().n_examples == 1
        )
        forecast_df = point_forecast(
            spark, str(input_dir), model=f"{output_dir}/models"
        )
        assert forecast_df.first().prediction == value
    assert apply_change_and_refresh_model(2, "delete", None).isEmpty()
