"""Tests for drought metrics, using pure-Python references and a synthetic drought."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby
from statistics import NormalDist, fmean

import pytest
from pyspark.sql import functions as F

from rainledger.operators import (
    daily,
    drought,
    evaporation,
    quality,
    regions,
    water_balance,
)
from rainledger.plans import drought as jobs
from tests import brute_force, made_up
from tests.compare import assert_rows_equal, fetch_expected_rows
from tests.made_up import make_df

START_DATE = date(2003, 11, 20)
MONTHLY_TOTAL_SCHEMA = "station string, month int, total bigint"
WATER_BALANCE_SCHEMA = (
    "station string, month int, mm int, rain_mm double, pet_mm double"
)
DROUGHT_YEAR = 2010


@pytest.fixture(scope="module")
def amounts():
    """Generate variable-length runs of dry, wet and missing days, not aligned to months."""
    rng = random.Random(5)
    lengths = [1, 1, 1, 2, 3, 14, 15, 16, 31, 70]
    runs = (
        [rng.choice([0, 9, 10, 25, None])] * rng.choice(lengths) for _ in range(500)
    )
    return [amount for run in runs for amount in run]


@pytest.fixture(scope="module")
def months(spark, amounts):
    return daily.build_station_months(
        made_up.observations(
            spark, made_up.make_precipitation_rows("A", START_DATE, amounts)
        )
    )


@pytest.fixture(scope="module")
def water():
    """Generate 20 years of monthly water balance rows, with one month missing.

    Station A has a seasonal cycle and one drought year. Station B has no precipitation.
    """
    rng, rows = random.Random(7), []
    for month in set(range(2000 * 12, 2020 * 12)) - {2004 * 12}:
        pet = 60 + 40 * math.cos(month * math.pi / 6)
        rain = rng.gammavariate(4, 18) * (0.05 if month // 12 == DROUGHT_YEAR else 1)
        rows += [
            ("A", month, month % 12 + 1, rain, pet),
            ("B", month, month % 12 + 1, 0, 90),
        ]
    return rows


def find_runs(values):
    """Yield (value, start date, end date, length, next value) for each run of equal values."""
    end = 0
    for value, run in groupby(values):
        start, end = end, end + len(list(run))
        date_range = START_DATE + timedelta(start), START_DATE + timedelta(end - 1)
        yield value, *date_range, end - start, [*values, None][end]


def to_standardised_index(probability):
    return max(
        -3.09, min(3.09, NormalDist().inv_cdf(max(1e-9, min(probability, 1 - 1e-9))))
    )


def three_month_sums(amounts):
    """Compute rolling three-month sums of amounts keyed by (station, month index).

    Results are keyed by (station, calendar month), then year. Incomplete windows are skipped.
    """
    groups = defaultdict(dict)
    for station, month in amounts:
        window = [amounts.get((station, month - lag)) for lag in (2, 1, 0)]
        if None not in window:
            groups[station, month % 12 + 1][month // 12] = sum(window)
    return groups


@pytest.mark.parametrize("min_days", [1, 15, 45])
def test_dry_spells(months, amounts, min_days):
    dry_flags = [None if amount is None else amount < 10 for amount in amounts]
    expected = [
        ("A", start_date, end_date, length, next_value is not None)
        for is_dry, start_date, end_date, length, next_value in find_runs(dry_flags)
        if is_dry and length >= min_days
    ]
    assert_rows_equal(drought.find_dry_spells(months, min_days), expected)


@pytest.mark.parametrize("length", [1, 2, 29, 30, 90, 400])
def test_driest_periods(spark, amounts, length):
    max_int32 = 2**31 - 1
    amounts_by_station = {
        "A": amounts,
        # Only February 2004 is missing.
        "B": [n % 7 for n in range(73)] + [None] * 29 + [n % 11 for n in range(900)],
        "C": [0] * 89,
        None: [max_int32] * 500,
    }
    rows = [
        row
        for station, days in amounts_by_station.items()
        for row in made_up.make_precipitation_rows(station, START_DATE, days)
    ]
    edge_case_rows = [*rows[::3], ("B", 20040210, "PRCP", None), ("B", None, "PRCP", 1)]
    periods = defaultdict(list)
    for station, days in amounts_by_station.items():
        for end in range(length, len(days) + 1):
            if None not in (window := days[end - length : end]):
                end_date = START_DATE + timedelta(end - 1)
                periods[station, end_date.year].append((sum(window), end_date))
    expected = [
        (
            *key,
            len(year_periods),
            fmean(total for total, _ in year_periods),
            *min(year_periods),
        )
        for key, year_periods in periods.items()
    ]
    months_df = daily.build_station_months(
        made_up.observations(spark, rows + edge_case_rows)
    )
    assert_rows_equal(drought.find_driest_periods(months_df, length), expected)
    assert (
        drought.find_driest_periods(months_df.where("month < 0"), length).collect()
        == []
    )


@pytest.mark.parametrize("min_days", [2, 15])
def test_constant_value_runs(months, amounts, min_days):
    expected = [
        ("A", start_date, end_date, length, amount)
        for amount, start_date, end_date, length, _ in find_runs(amounts)
        if amount and length >= min_days
    ]
    assert_rows_equal(quality.find_constant_value_runs(months, min_days), expected)


def test_spi_matches_reference(spark, odd_world):
    rows = fetch_expected_rows("month_totals", odd_world)
    totals = {(row["station"], row["month"]): row["total"] for row in rows}
    for month in range(2000 * 12, 2010 * 12):
        totals["constant", month] = 40
        totals["often rainless", month] = month // 12 % 4 * 30

    expected = []
    for (station, mm), sums in three_month_sums(totals).items():
        positive_totals = [total for total in sums.values() if total > 0]
        if len(positive_totals) < 6 or len(set(positive_totals)) == 1:
            continue
        skew = math.log(fmean(positive_totals)) - fmean(map(math.log, positive_totals))
        shape = (1 + math.sqrt(1 + 4 * skew / 3)) / (4 * skew)
        scale = fmean(positive_totals) / shape
        positive_fraction = len(positive_totals) / len(sums)
        for year, total in sums.items():
            probability = (
                1
                - positive_fraction
                + positive_fraction * brute_force.gamma_cdf(total / scale, shape)
            )
            expected.append(
                (
                    station,
                    year,
                    mm,
                    total,
                    shape,
                    scale,
                    to_standardised_index(probability),
                )
            )

    input_rows = [(*key, total) for key, total in totals.items()]
    actual_df = drought.compute_spi(make_df(spark, MONTHLY_TOTAL_SCHEMA, input_rows))
    assert any(row[3] == 0 for row in expected)
    assert_rows_equal(actual_df, expected)


def test_spei_matches_reference(spark, water):
    balances = {(station, month): rain - pet for station, month, _, rain, pet in water}
    expected = []
    for (station, mm), sums in three_month_sums(balances).items():
        sorted_sums = sorted(sums.values())
        l_scale = fmean(high - low for low, high in combinations(sorted_sums, 2)) / 2
        if l_scale == 0:
            continue
        shape = (
            -fmean(a - 2 * b + c for a, b, c in combinations(sorted_sums, 3))
            / 3
            / l_scale
        )
        scale = l_scale * math.sin(shape * math.pi) / (shape * math.pi)
        location = fmean(sorted_sums) - scale * (
            1 / shape - math.pi / math.sin(shape * math.pi)
        )
        for year, total in sums.items():
            odds_against = max(1 - shape * (total - location) / scale, 1e-9) ** (
                1 / shape
            )
            expected.append(
                (
                    station,
                    year,
                    mm,
                    total,
                    to_standardised_index(1 / (1 + odds_against)),
                )
            )
    assert_rows_equal(
        drought.compute_spei(make_df(spark, WATER_BALANCE_SCHEMA, water)), expected
    )
    assert fmean(row[-1] for row in expected if row[1] == DROUGHT_YEAR) < -1.5


def test_soil_moisture_index_detects_synthetic_drought(spark, water):
    actual_pdf = water_balance.drought_index(
        make_df(spark, WATER_BALANCE_SCHEMA, water), capacity_mm=150
    ).toPandas()
    assert len(actual_pdf) == len(water) and actual_pdf.notna().all(axis=None)
    assert actual_pdf.soil_mm.between(0, 150).all()

    station_pdf = actual_pdf[actual_pdf.station == "A"].sort_values(["yy", "mm"])
    assert station_pdf.groupby("yy").drought_index.min().idxmin() in (
        DROUGHT_YEAR,
        DROUGHT_YEAR + 1,
    )
    assert station_pdf.groupby("yy").z_index.mean().idxmin() == DROUGHT_YEAR
    assert station_pdf.drought_index.quantile([0.02, 0.98]).tolist() == pytest.approx(
        [-4, 4]
    )
    soil_change = station_pdf.soil_mm.diff().dropna()
    surplus = (station_pdf.rain_mm - station_pdf.pet_mm).iloc[1:]
    assert soil_change.between(
        surplus.clip(upper=0) - 1e-9, surplus.clip(lower=0) + 1e-9
    ).all()


def test_soil_moisture_depletes_top_layer_first_and_recharges(spark):
    rows = [
        ("A", n, n + 1, rain, 50.0) for n, rain in enumerate([40.0, 0.0, 70.0, 500.0])
    ]
    actual_df = water_balance.drought_index(
        make_df(spark, WATER_BALANCE_SCHEMA, rows), capacity_mm=125.4
    )
    # In the second month the top layer has 15.4 mm left, and the lower layer holds 100 / 125.4
    # of the total capacity.
    soil_after_drought = 100 - 34.6 * 100 / 125.4
    expected = [115.4, soil_after_drought, soil_after_drought + 20, 125.4]
    assert_rows_equal(actual_df.select("mm", "soil_mm"), enumerate(expected, 1))


def test_shorter_calibration_period_includes_more_stations(spark, sample_tables):
    input_dir = str(sample_tables / "sf0.01")
    strict_pdf, lenient_pdf = (
        jobs.soil_moisture_drought_index(spark, input_dir, min_years=n).toPandas()
        for n in (5, 2)
    )
    assert set(strict_pdf.station) < set(
        lenient_pdf.station
    ) and lenient_pdf.notna().all(axis=None)


def test_thornthwaite_pet_varies_with_temperature_and_day_length(spark):
    june = 2001 * 12 + 5
    cases = [(-5, 45), (20, 0), (20, 45), (20, 89), (20, -89), (30, 0)]
    weather_df = make_df(spark, "temp_c double, latitude double", cases)
    pet = evaporation.thornthwaite_pet(
        weather_df.temp_c, F.lit(100.0), weather_df.latitude, F.lit(june)
    )
    actual = [row[0] for row in weather_df.select(pet).collect()]
    assert actual == pytest.approx([0, 72.9, 93.6, 145.9, 0, 164.4], abs=0.2)


@pytest.mark.parametrize(
    "job", [jobs.soil_moisture_drought_index, jobs.precipitation_evaporation_index]
)
def test_indices_cover_stations_with_temperature_data_including_poles(
    spark, odd_world, job
):
    actual_pdf = job(spark, odd_world).toPandas()
    assert set(actual_pdf.station) == {"AA01", "É€08"}
    assert (
        actual_pdf.notna().all(axis=None)
        and not actual_pdf.duplicated(["station", "yy", "mm"]).any()
    )


def test_regions_merge_across_antimeridian_and_month_blocks(spark):
    rng = random.Random(11)
    cells = [
        row * 144 + column for row in (0, 1, 2, 71) for column in (0, 1, 2, 142, 143)
    ]
    dry_cells = {
        (month, cell) for month in range(700) for cell in cells if rng.random() < 0.25
    }
    dry_cells |= {
        (month, 5000 + offset) for month in range(700) for offset in (0, 2)
    } | {(699, 5001)}
    actual_df = regions.label_regions(
        make_df(spark, "month int, cell int", list(dry_cells))
    )
    assert_rows_equal(actual_df, brute_force.flood_fill_regions(dry_cells))
