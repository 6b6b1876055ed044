"""Tests for archive ingestion audits, observation bundling and approximate quantiles."""

import gzip
from collections import Counter, defaultdict

import pytest

from rainledger.operators import packing, sketches
from rainledger.operators.archive import (
    audit_deliveries,
    find_candidate_duplicate_line_keys,
)
from rainledger.sources.observations import validate_lines
from tests import made_up


def test_audit_counts_duplicates_in_edge_case_lines(spark):
    # Synthetic lines, some of them deliberately corrupted.
    well_formed = [
        b"A,20000101,PRCP,1,,,,",
        b"A,20000101,PRCP,01,,,,",
        b"A,20000132,PRCP,1,,,,",
    ]
    irregular = [b"A,+20000101,PRCP", b"A,-7,PRCP,", b"\xf0,5,PRCP", "Ä,0,é".encode()]
    malformed = [
        b"",
        b" ",
        None,
        b"A;20000101;PRCP;1",
        b"A,,PRCP",
        b"A,20000101,PRCP,T,,,,",
    ]
    copies_by_file = {"once.csv": 1, "twice.csv": 2, None: 3}
    rows = [
        (name, x)
        for name, n in copies_by_file.items()
        for x in (well_formed + irregular + malformed) * n
    ]
    lines_df = spark.createDataFrame(rows, "file_name string, line binary")
    lines_df = lines_df.selectExpr("file_name", "string(line) AS line")

    def run_audit(df):
        return audit_deliveries(
            validate_lines(df), find_candidate_duplicate_line_keys(df)
        ).collect()

    assert {row[0]: row[1:] for row in run_audit(lines_df)} == {
        name: (13 * n, 2 * n, 2 * n, n, n, 7 * n, 4 * n, 7 * (n - 1))
        for name, n in copies_by_file.items()
    }
    assert run_audit(lines_df.limit(0)) == []


def test_bundling_preserves_rows_and_respects_batch_size(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        ("A", n % 5 or None, "PRCP", n % 3 or None, None if n % 9 else "T")
        for n in range(200)
    ]
    observations_df = made_up.observations(spark, rows)
    bundled_df = packing.bundle(observations_df)
    assert max(len(row.date) for row in bundled_df.collect()) == 7
    unbundled_df = packing.unbundle(bundled_df).select(observations_df.columns)
    assert Counter(unbundled_df.collect()) == Counter(observations_df.collect())


def test_approximate_quantiles_are_within_rank_tolerance(spark):
    large_group = [
        ("AA01", 20000101, "PRCP", n * 7919 % 50_000, None, None) for n in range(60_000)
    ]
    observations = [
        (*row, None, None)[:6] for row in made_up.odd_world()["observations"]
    ] + large_group
    groups = defaultdict(list)
    for station, date, element, value, _, qflag in observations:
        if element == "PRCP" and qflag is None and (value or 0) > 0:
            groups[station[:2], date // 10_000].append(value)

    actual = sketches.estimate_rain_quantiles(
        made_up.observations(spark, observations)
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.code, row.yy]
        assert (row.n_values, row.max_value) == (len(values), max(values))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.002) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.002) * len(values) - 1
            )
