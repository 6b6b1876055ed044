"""Tests that job outputs match their SQL definitions and pure-Python reference implementations."""

import pytest

from rainledger.definitions import load_sql_definition, has_sql_definition
from rainledger.jobs import JOBS
from tests import made_up
from tests.compare import assert_matches_definition
from tests.plain import REFERENCE_JOBS
from tests.plain.world import ReferenceDataset

DEFINED_JOBS = [
    name for name in JOBS if has_sql_definition(name) or name in REFERENCE_JOBS
]


@pytest.fixture(scope="module")
def odd_rows():
    return ReferenceDataset(made_up.odd_world())


@pytest.mark.parametrize(
    "name",
    [
        "country_forecast",
        "country_history",
        "staged_forecast_run",
        "gradient_descent_fit",
        "drought_regions",
    ],
)
def test_job_matches_definition_on_sample_archive(spark, sample_tables, name):
    input_dir = str(sample_tables / "sf0.01")
    assert assert_matches_definition(JOBS[name](spark, input_dir), name, input_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "drought_pattern_modes",
        "kriged_rain_map",
        "monthly_rain_forecast",
        "random_split_trials",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_world, name):
    assert JOBS[name](spark, empty_world).collect() == []


@pytest.mark.parametrize("name", ["stream_feed_lateness", "point_forecast"])
def test_job_matches_definition_in_non_utc_time_zone_without_ansi_mode(
    spark, configure, odd_world, name
):
    configure("spark.sql.session.timeZone", "Pacific/Kiritimati")
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_definition(JOBS[name](spark, odd_world), name, odd_world)


def test_loading_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        load_sql_definition("no_such_job")
