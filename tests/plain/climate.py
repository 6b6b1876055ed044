"""Reference implementations of the per-station climate and drought metrics."""

import math
import statistics
from bisect import bisect_left
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, chain, combinations

from tests.plain.world import (
    group_by_key,
    drop_nulls,
    mean,
    parse_date,
    get_valid_daily_values,
    year_and_month,
)


def _sign(number):
    return (number > 0) - (number < 0)


def _rolling_sums(daily_prcp, length):
    """Return the sum of each window of ``length`` consecutive days without gaps, keyed by end date."""
    dates = list(daily_prcp)
    amounts = list(daily_prcp.values())
    return {
        last_day: sum(amounts[start : start + length])
        for start, (first_day, last_day) in enumerate(zip(dates, dates[length - 1 :]))
        if last_day - first_day == timedelta(length - 1)
    }


def monthly_climate_means(dataset):
    elements = ("TMIN", "TMAX", "PRCP")
    rows_by_station_month = group_by_key(
        ((row.station, day.year, day.month), row)
        for row in dataset.reports
        if row.element in elements and (day := parse_date(row.date))
    )
    for key, rows in rows_by_station_month.items():
        values = [
            drop_nulls(row.value for row in rows if row.element == name)
            for name in elements
        ]
        yield *key, *map(mean, values), *map(len, values)


def monthly_normals(dataset):
    baselines = {
        (station, month % 12 + 1): totals for station, month, _, totals in dataset.rated
    }
    for (station, mm), totals in baselines.items():
        normals = drop_nulls(
            mean(baselines.get((station, other_mm), [])) for other_mm in range(1, 13)
        )
        annual_share = (
            mean(totals) / sum(normals) if len(normals) == 12 and sum(normals) else None
        )
        stddev = statistics.stdev(totals)
        median = float(statistics.median(totals))
        yield station, mm, len(totals), mean(totals), stddev, median, annual_share


def annual_rain_indices(dataset):
    for station, yy, daily_prcp in dataset.years:
        amounts = list(daily_prcp.values())
        wet_amounts = [amount for amount in amounts if amount >= 10]
        stats = (
            len(amounts),
            sum(amounts),
            len(wet_amounts),
            sum(amount >= 100 for amount in wet_amounts),
        )
        max_5day_total = max(_rolling_sums(daily_prcp, 5).values(), default=None)
        yield station, yy, *stats, mean(wet_amounts), max(amounts), max_5day_total


def wet_day_percentiles(dataset):
    for station, daily_prcp in dataset.amounts.items():
        if wet := sorted(amount for amount in daily_prcp.values() if amount >= 10):
            percentiles = [
                wet[math.ceil(Fraction(p * len(wet), 100)) - 1] for p in (50, 95, 99)
            ]
            yield station, len(wet), *percentiles, sum(
                x for x in wet if x > percentiles[1]
            ) / sum(wet)


def rain_return_levels(dataset):
    for station, years in dataset.full_years.items():
        if len(maxima := [max(amounts) for amounts in years.values()]) >= 8:
            mean_max, stddev = mean(maxima), statistics.stdev(maxima)
            gumbel_terms = (
                0.5772156649 + math.log(math.log(t / (t - 1))) for t in (10, 50, 100)
            )
            return_levels = (
                mean_max - stddev * math.sqrt(6) / math.pi * term
                for term in gumbel_terms
            )
            yield station, len(maxima), mean_max, stddev, *return_levels


def station_trends(dataset):
    for station, years in dataset.full_years.items():
        if len(points := [(yy, mean(amounts)) for yy, amounts in years.items()]) >= 5:
            slopes = [
                (y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)
            ]
            ols_slope = statistics.linear_regression(*zip(*points)).slope
            yield station, len(points), ols_slope, statistics.median(slopes), sum(
                map(_sign, slopes)
            )


def station_break_points(dataset):
    for station, years in dataset.full_years.items():
        if (n := len(x := [mean(amounts) for amounts in years.values()])) >= 8:
            u = {
                t: abs(sum(_sign(b - a) for a in x[:t] for b in x[t:]))
                for t in range(1, n)
            }
            t = max(u, key=u.get)
            p_value = min(1.0, 2 * math.exp(-6 * u[t] ** 2 / (n**3 + n**2)))
            yield station, n, list(years)[t], u[t], mean(x[:t]), mean(x[t:]), p_value


def driest_wettest_stations(dataset):
    groups = group_by_key(
        ((station[:2], yy), (station, mean(amounts)))
        for station, years in dataset.full_years.items()
        for yy, amounts in years.items()
    )
    for key, rows in groups.items():
        for category, direction in (("driest", 1), ("wettest", -1)):
            ranking = sorted(rows, key=lambda row: (direction * row[1], row[0]))
            yield from (
                (*key, category, rank, *row) for rank, row in enumerate(ranking[:3], 1)
            )


def aridity_index(dataset):
    highs = get_valid_daily_values(dataset.reports, "TMAX")
    lows = get_valid_daily_values(dataset.reports, "TMIN")
    for station, yy, prcp in dataset.years:
        tmax, tmin = highs.get(station, {}), lows.get(station, {})
        if len(days := prcp.keys() & tmax.keys() & tmin.keys()) >= 330:
            total_prcp_mm = sum(prcp[day] for day in days) / 10
            mean_temp = mean((tmax[day] + tmin[day]) / 20 for day in days)
            aridity = total_prcp_mm / (mean_temp + 10) if mean_temp > -10 else None
            n_hot_dry_days = sum(tmax[day] >= 300 and prcp[day] < 10 for day in days)
            yield station, yy, len(
                days
            ), total_prcp_mm, mean_temp, aridity, n_hot_dry_days


def copied_station_months(dataset):
    groups = group_by_key(
        ((*month, tuple(amounts)), station)
        for station, months in dataset.months.items()
        for month, amounts in months.items()
        if sum(map(bool, amounts)) >= 3
    )
    for (yy, mm, amounts), ids in groups.items():
        if len(ids) > 1:
            yield from (
                (station, yy, mm, min(ids), len(ids), sum(amounts)) for station in ids
            )


def monthly_anomalies(dataset):
    for station, month, total, baseline in dataset.rated:
        normal = mean(baseline)
        rank = 1 + sum(other < total for other in baseline)
        percent_of_normal = 100 * total / normal if normal else None
        yield station, *year_and_month(month), total, normal, percent_of_normal, len(
            baseline
        ), rank


def driest_90_days(dataset):
    for station, prcp in dataset.amounts.items():
        by_year = group_by_key(
            (day.year, (total, day)) for day, total in _rolling_sums(prcp, 90).items()
        )
        for yy, windows in by_year.items():
            yield station, yy, len(windows), mean(total for total, _ in windows), *min(
                windows
            )


def drought_events(dataset):
    dry_months = [
        row for row in dataset.rated if 4 * row[2] * len(row[3]) < 3 * sum(row[3])
    ]
    runs = group_by_key(
        ((row[0], row[1] - index), row) for index, row in enumerate(dry_months)
    )
    for (station, _), run in runs.items():
        if (
            len(
                deficits := {
                    month: mean(baseline) - total for _, month, total, baseline in run
                }
            )
            >= 3
        ):
            period = (
                100 * yy + mm
                for yy, mm in map(year_and_month, (min(deficits), max(deficits)))
            )
            yield station, *period, len(deficits), sum(deficits.values())


def drought_recovery_odds(dataset):
    for station, totals in dataset.totals.items():
        windows = {
            month: [totals.get(month - lag) for lag in range(3)] for month in totals
        }
        rolling_sums = {
            month: sum(window)
            for month, window in windows.items()
            if None not in window
        }
        seasons = group_by_key(
            (month % 12, total) for month, total in rolling_sums.items()
        )
        normals = {
            mm: Fraction(sum(sums), len(sums))
            for mm, sums in seasons.items()
            if len(sums) >= 5
        }
        for month, total in rolling_sums.items():
            if total < normals.get(month % 12, 0) * Fraction(3, 4):
                deficit, next_season = normals[month % 12] - total, seasons.get(
                    (month + 3) % 12, []
                )
                outlook = None, None
                if len(next_season) >= 5:
                    required = deficit + normals[(month + 3) % 12]
                    outlook = float(required), sum(
                        x >= required for x in next_season
                    ) / len(next_season)
                yield station, *year_and_month(month), total, float(deficit), len(
                    next_season
                ), *outlook


def wet_only_station_years(dataset):
    for station, yy, daily_prcp in dataset.years:
        span_days = (max(daily_prcp) - min(daily_prcp)).days + 1
        total = sum(daily_prcp.values())
        if all(daily_prcp.values()) and 20 <= len(daily_prcp) <= 0.8 * span_days:
            yield station, yy, len(daily_prcp), span_days, total / len(
                daily_prcp
            ), total / span_days


def rain_persistence(dataset):
    for station, daily_prcp in dataset.amounts.items():
        transitions = group_by_key(
            ((day.month, daily_prcp[previous_day] >= 10), amount >= 10)
            for day, amount in daily_prcp.items()
            if (previous_day := day - timedelta(1)) in daily_prcp
        )
        for mm in {day.month for day in daily_prcp}:
            outcomes = [transitions.get((mm, was_wet), []) for was_wet in (False, True)]
            yield station, mm, *map(len, outcomes), *map(mean, outcomes)


def rainy_season_dates(dataset):
    for station, totals in dataset.totals.items():
        baselines = group_by_key((month % 12, total) for month, total in totals.items())
        driest_month = min(
            sorted(baselines), key=lambda month: mean(baselines[month]), default=None
        )
        for start in totals:
            months = [
                dataset.months[station].get(year_and_month(start + n))
                for n in range(12)
            ]
            if (
                start % 12 == driest_month
                and None not in months
                and any(map(any, months))
            ):
                cumsum, (yy, mm) = list(accumulate(chain(*months))), year_and_month(
                    start
                )
                onset, end = (
                    bisect_left(cumsum, Fraction(p * cumsum[-1], 100)) for p in (15, 85)
                )
                season_dates = (
                    date(yy, mm, 1) + timedelta(offset) for offset in (onset, end)
                )
                yield station, 100 * yy + mm, cumsum[-1], *season_dates, end - onset + 1
