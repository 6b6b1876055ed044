"""Tests for the command-line interface."""

import pytest

from rainledger import cli
from rainledger.jobs import JOBS
from tests.files import read_csv_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_supports_help(capsys):
    parser = cli.build_parser()
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--files-per-batch" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types(raw_folder, tmp_path):
    paths = [str(raw_folder), str(tmp_path)]
    options = ["--years", "2001", "2002", "--names", "first_token"]
    assert cli.main(["country_history_backfill", *paths, *options]) == 0
    assert read_csv_rows(tmp_path / "prevYears/yy=2001") == [
        ["Gamma,", ""],
        ["United", "0.0"],
    ]
    assert not (tmp_path / "prevYears/yy=2000").exists()


def test_replacing_saved_report_requires_overwrite_flag(
    spark, raw_folder, tmp_path, capsys
):
    command = ["station_yearly_means", str(raw_folder), str(tmp_path)]
    assert [
        cli.main(command),
        cli.main(command),
        cli.main([*command, "--overwrite"]),
    ] == [0, 1, 0]
    assert "Refusing to overwrite" in capsys.readouterr().err
    assert spark.read.parquet(str(tmp_path / "station_yearly_means")).count() == 7
