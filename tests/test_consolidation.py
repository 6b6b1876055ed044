"""Tests for data consolidation: connected components and version history."""

import random
from datetime import date

import pytest

from rainledger.operators import versions
from rainledger.operators.components import connected_components
from rainledger.sources.inputs import Inputs
from tests import made_up
from tests.executions import traffic
from tests.made_up import FEED_START, make_df, make_precipitation_rows

START_DATE = date(2005, 1, 20)


def test_connected_components_separates_chain_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(120)] + [(1000, n) for n in range(1001, 1200)]
    roots = dict(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    )
    assert len(roots) == 321 and roots[0] != roots[1000]
    assert all(roots[a] == roots[b] for a, b in edges)


@pytest.fixture
def one_correction(tmp_path):
    """Create an input directory with 2,000 days of precipitation and one update from 5 to 77."""
    change = (1, FEED_START, "update", "A", 20050505, "PRCP", 77)
    observations = make_precipitation_rows("A", START_DATE, [5] * 2000)
    return made_up.write_tables(
        tmp_path, observations=observations, observation_updates=[change]
    )


def test_version_history_shuffles_only_changed_months(spark, configure, one_correction):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(spark, one_correction)
    with traffic(spark) as metrics:
        updates_df = inputs.table("observation_updates")
        actual = versions.build_version_history(
            inputs.observations(), updates_df
        ).collect()
    assert len(actual) == 2001 and [row.date for row in actual if row.valid_to] == [
        20050505
    ]
    assert 0 < sum(metrics.shuffles) < 100
