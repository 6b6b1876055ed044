"""Tests comparing column expressions with Python's date, string and math functions."""

import hashlib
import random
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainledger.functions import dates, day_sets, geo, keys, stats, text
from rainledger.operators import packing
from tests import brute_force, made_up
from tests.compare import assert_rows_equal
from tests.made_up import MAX_INT32, make_df


def apply(spark, function, data_type, values):
    df = make_df(spark, f"place int, x {data_type}", list(enumerate(values)))
    return [
        row[1] for row in sorted(df.select("place", function(F.col("x"))).collect())
    ]


def test_date_parsing_matches_python_calendar(spark):
    def parse_date(date_int):
        try:
            day = date(date_int // 10_000, date_int // 100 % 100, date_int % 100)
        except ValueError:
            return None
        return day if 1700 <= day.year <= 2999 else None

    years = (1699, 1700, 1900, 2000, 2004, 2011, 2999, 3000, -2000)
    date_ints = [
        year * 10_000 + month_day for year in years for month_day in range(1400)
    ]
    date_ints += [0, MAX_INT32, -MAX_INT32 - 1]
    assert apply(spark, dates.real_date, "int", date_ints) == [
        parse_date(date_int) for date_int in date_ints
    ]


def test_year_extraction_uses_floor_division(spark):
    date_ints = [20001231, 20019999, 9999, -1, MAX_INT32]
    assert apply(spark, dates.year_of, "int", date_ints) == [2000, 2001, 0, -1, 214748]


def test_day_sets(spark):
    rng = random.Random(0)
    cases = [rng.sample(range(1, 32), size) for size in range(1, 32)] + [
        [1],
        [31],
        [1, 31],
    ]
    rows = [(case_id, day) for case_id, days in enumerate(cases) for day in days * 2]
    days_col = day_sets.collect_days(F.col("day"))
    actual_df = (
        make_df(spark, "number int, day int", [*rows, (-1, None)])
        .groupBy("number")
        .agg(
            day_sets.first(days_col),
            day_sets.last(days_col),
            day_sets.longest_gap(days_col),
            day_sets.run_length(days_col, day_sets.last(days_col)),
            day_sets.contains_day(days_col, 7),
        )
    )

    def compute_expected_stats(days):
        longest_gap = max(np.diff(sorted(days)) - 1, default=0)
        last_run_length = max(days) - max(set(range(max(days))) - set(days))
        return min(days), max(days), int(longest_gap), last_run_length, 7 in days

    expected = [
        (case_id, *compute_expected_stats(days)) for case_id, days in enumerate(cases)
    ]
    assert_rows_equal(actual_df, [*expected, (-1, None, None, None, None, False)])


def test_packing_by_month_preserves_valid_and_invalid_dates(spark):
    date_ints = [
        *range(20001190, 20001310),
        0,
        -1,
        -20000101,
        MAX_INT32,
        -MAX_INT32 - 1,
    ]
    observations_df = made_up.observations(
        spark, [("A", n, "PRCP", n % 7) for n in date_ints * 2]
    )
    months_df = packing.group_by_month(observations_df, "station").agg(
        packing.aggregate_per_day("sum(value)").alias("total")
    )
    days_df = packing.unpack(months_df, "total").dropna(subset="total")
    assert_rows_equal(
        days_df.select("date", "total"), [(n, n % 7 * 2) for n in date_ints]
    )


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.tokens,
            {"\ta  b\x0bc\r": ["a", "b", "c"], " ": [], "a\xa0b": ["a\xa0b"]},
        ),
        (text.spaced_fields, {"A   1   2 ": ["A", "1", "2"], "A    2": ["A", "", "2"]}),
        (text.after_first_token, {" AA  Two  Words\t": "Two  Words", "AA ": ""}),
        (
            text.integer,
            {"+007": 7, " 12": None, "12\n": None, "1.0": None, "2147483648": None},
        ),
        (
            text.plain_decimal,
            {"-1.50": -1.5, "1e3": None, "NaN": None, ".5": None, "١": None},
        ),
        (text.blank_as_zero, {"": 0.0, None: 0.0, "2.5": 2.5, "none": None}),
        (keys.country_code, {"AB123": "AB", "A": "A", "𝔸é1": "𝔸é"}),
    ],
)
def test_text_parsing(spark, function, cases):
    assert apply(spark, function, "string", cases) == list(cases.values())


def test_decimal_text_round_trips_exactly(spark):
    numbers = [0.0, 1e-4, 5e-324, -179.99999999999997, 1 / 3, 12.5]
    formatted = apply(spark, text.decimal_text, "double", numbers)
    assert formatted[-1] == "12.5000"
    assert apply(spark, text.plain_decimal, "string", formatted) == numbers


def test_station_year_hash_matches_md5_prefix(spark):
    hashes = apply(
        spark, lambda x: keys.hash_station_year(x, F.lit(2004)), "string", ["É€1"]
    )
    assert hashes == [int(hashlib.md5("0|É€1|2004".encode()).hexdigest()[:8], 16)]


def test_grid_cell_clamps_at_pole_and_wraps_at_antimeridian(spark):
    points_df = make_df(
        spark, "north double, east double", [(90, 180), (-90, -180), (-0.1, 2.5)]
    )
    cells_df = points_df.select(
        *geo.grid_cell(points_df.north, points_df.east).values()
    )
    assert_rows_equal(cells_df, [(71, 0), (0, 0), (35, 73)])


def test_distribution_functions(spark):
    probabilities = [1e-6, 0.1, 0.5, 0.975]
    quantiles = apply(spark, stats.normal_quantile, "double", probabilities)
    assert quantiles == pytest.approx([NormalDist().inv_cdf(p) for p in probabilities])

    amounts = [0.0, 1.0, 30.0, 500.0]
    cdf_values = apply(
        spark, lambda x: stats.gamma_cdf(x, F.lit(2.5), F.lit(20.0)), "double", amounts
    )
    assert cdf_values == pytest.approx(
        [brute_force.gamma_cdf(x / 20, 2.5) for x in amounts]
    )


@pytest.mark.parametrize("skew", [-0.2, 0.0, 0.3])
def test_logistic_cdf_reproduces_input_l_moments(spark, skew):
    def cdf(value):
        return stats.logistic_cdf(value, F.lit(5.0), F.lit(2.0), F.lit(skew))

    values = np.sinh(np.linspace(-9, 9, 4001))
    cdf_values = np.array(apply(spark, cdf, "double", values.tolist()))
    l_scale = np.trapezoid(cdf_values * (1 - cdf_values), values)
    l_skew = (
        np.trapezoid(cdf_values * (1 - cdf_values) * (2 * cdf_values - 1), values)
        / l_scale
    )
    mean = values[-1] - np.trapezoid(cdf_values, values)
    assert (mean, l_scale, l_skew) == pytest.approx((5, 2, skew), abs=1e-3)
