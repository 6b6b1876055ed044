"""The input tables as Python rows, with derived datasets shared by the reference jobs."""

from __future__ import annotations

import re
from calendar import monthrange
from collections import defaultdict, namedtuple
from collections.abc import Iterable
from datetime import date
from functools import cached_property
from statistics import fmean

OBSERVATION_FIELDS = "station date element value mflag qflag sflag obstime"
Report = namedtuple("Report", OBSERVATION_FIELDS, defaults=[None] * 5)
Change = namedtuple(
    "Change",
    f"update_id issued_at change_type {OBSERVATION_FIELDS}",
    defaults=[None] * 5,
)
Entry = namedtuple("Entry", "line_id station latitude longitude")
Example = namedtuple("Example", "line_id station yy latitude longitude prcp")
Request = namedtuple(
    "Request", "request_id requested_at model_id yy latitude longitude"
)
WHITESPACE = " \t\n\v\f\r"


def group_by_key(pairs: Iterable[tuple]) -> dict:
    """Group values by key, preserving input order."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def drop_nulls(values: Iterable) -> list:
    return [value for value in values if value is not None]


def mean(values: Iterable) -> float | None:
    """Return the mean of the non-null values, or None if there are none."""
    return fmean(non_null) if (non_null := drop_nulls(values)) else None


def parse_date(date_int: int) -> date | None:
    try:
        day = date(date_int // 10_000, date_int // 100 % 100, date_int % 100)
    except ValueError:
        return None
    return day if 1700 <= day.year <= 2999 else None


def tokenize(line: str) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", line)


def is_valid_coordinate(latitude: float | None, longitude: float | None) -> bool:
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def parse_observation_line(line: str) -> tuple[Report, list[str]]:
    """Parse a raw CSV line and return the observation and the names of any invalid fields."""
    raw = Report(*[field or None for field in [*line.split(","), "", ""][:8]])
    day, value = (
        (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text or "") and -(2**31) <= int(text) < 2**31
            else None
        )
        for text in (raw.date, raw.value)
    )
    observation = raw._replace(date=day, value=value)
    required_fields = Report._fields[: 3 if raw.value is None else 4]
    return observation, [
        name for name in required_fields if getattr(observation, name) is None
    ]


def get_valid_daily_values(
    observations: Iterable[Report], element: str
) -> dict[str, dict[date, int]]:
    """Return valid values, deduplicated by station and calendar date and sorted by date."""
    is_depth = element in ("PRCP", "SNOW")
    aggregate = min if element == "TMIN" else max
    candidates = group_by_key(
        ((row.station, day), row.value)
        for row in observations
        if row.element == element
        and row.qflag is None
        and row.value not in (None, -9999)
        if (row.value >= 0 or not is_depth) and (day := parse_date(row.date))
    )
    series = group_by_key(
        (station, (day, aggregate(candidates[station, day])))
        for station, day in sorted(candidates)
    )
    return {station: dict(days) for station, days in series.items()}


class ReferenceDataset:
    def __init__(self, tables: dict[str, list[tuple]]):
        self.tables = tables
        self.reports = [Report(*row) for row in tables["observations"]]

    @cached_property
    def feed(self) -> list[Change]:
        """Deduplicated change records, sorted by issue time and update ID."""
        changes = {Change(*row) for row in self.tables["observation_updates"]}
        return sorted(changes, key=lambda change: (change.issued_at, change.update_id))

    @cached_property
    def changes_by_key(self) -> dict[tuple, list[Change]]:
        change_types = ("insert", "update", "delete")
        return group_by_key(
            (change[3:6], change)
            for change in self.feed
            if change.change_type in change_types
        )

    @cached_property
    def requests(self) -> list[Request]:
        return list(
            {row[0]: Request(*row) for row in self.tables["forecast_requests"]}.values()
        )

    @cached_property
    def entries(self) -> list[Entry]:
        parsed_entries = []
        for line_id, line in sorted(self.tables["station_lines"]):
            station, *coordinates = [*tokenize(line), "", "", ""][:3]
            if all(
                re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", token) for token in coordinates
            ):
                parsed_entries.append(Entry(line_id, station, *map(float, coordinates)))
        return [entry for entry in parsed_entries if is_valid_coordinate(*entry[2:])]

    @cached_property
    def positions(self) -> dict[str, tuple[float, float]]:
        return {entry.station: entry[2:] for entry in self.entries}

    def countries(self, station: str) -> list[str]:
        """Return the full name from every country entry matching the station's country code."""
        lines = (line.strip(WHITESPACE) for _, line in self.tables["country_lines"])
        entries = (re.split(f"[{WHITESPACE}]+", line, maxsplit=1) for line in lines)
        return [
            entry[1] for entry in entries if len(entry) == 2 and entry[0] == station[:2]
        ]

    @cached_property
    def means(self) -> dict[tuple[str, int], float | None]:
        """Mean precipitation by station and year, without quality filtering."""
        prcp_rows = (row for row in self.reports if row.element == "PRCP")
        station_years = group_by_key(
            ((row.station, row.date // 10_000), row.value) for row in prcp_rows
        )
        return {key: mean(values) for key, values in station_years.items()}

    @cached_property
    def known_means(self) -> list[tuple[str, int, float]]:
        return [(*key, value) for key, value in self.means.items() if value is not None]

    @cached_property
    def history(self) -> dict[str, dict[int, float | None]]:
        """The mean of the station means, by country and year."""
        means_by_country = group_by_key(
            (country, (yy, value))
            for (station, yy), value in self.means.items()
            for country in self.countries(station)
        )
        return {
            country: {
                yy: mean(values) for yy, values in group_by_key(yearly_means).items()
            }
            for country, yearly_means in means_by_country.items()
        }

    @cached_property
    def examples(self) -> list[Example]:
        return [
            Example(entry.line_id, station, yy, entry.latitude, entry.longitude, value)
            for station, yy, value in self.known_means
            for entry in self.entries
            if entry.station == station
        ]

    @cached_property
    def amounts(self) -> dict[str, dict[date, int]]:
        return get_valid_daily_values(self.reports, "PRCP")

    @cached_property
    def years(self) -> list[tuple[str, int, dict[date, int]]]:
        """Daily precipitation amounts grouped by station and year."""
        return [
            (station, yy, dict(daily_amounts))
            for station, days in self.amounts.items()
            for yy, daily_amounts in group_by_key(
                (item[0].year, item) for item in days.items()
            ).items()
        ]

    @cached_property
    def full_years(self) -> dict[str, dict[int, list[int]]]:
        years_by_station = group_by_key(
            (station, (yy, list(days.values())))
            for station, yy, days in self.years
            if len(days) >= 330
        )
        return {station: dict(years) for station, years in years_by_station.items()}

    @cached_property
    def months(self) -> dict[str, dict[tuple[int, int], list[int]]]:
        """Daily precipitation amounts grouped by station and month, for complete months only."""
        return {
            station: {
                month: daily_amounts
                for month, daily_amounts in group_by_key(
                    ((d.year, d.month), x) for d, x in days.items()
                ).items()
                if len(daily_amounts) == monthrange(*month)[1]
            }
            for station, days in self.amounts.items()
        }

    @cached_property
    def totals(self) -> dict[str, dict[int, int]]:
        """Totals for complete months, keyed by station and ``year * 12 + month - 1``."""
        return {
            station: {
                yy * 12 + mm - 1: sum(daily_amounts)
                for (yy, mm), daily_amounts in months.items()
            }
            for station, months in self.months.items()
        }

    @cached_property
    def rated(self) -> list[tuple[str, int, int, list[int]]]:
        """Rows of (station, month, total, baseline) with at least five baseline values.

        The baseline holds the station's totals for the same calendar month across all years.
        """
        return [
            (station, month, total, baseline)
            for station, totals in self.totals.items()
            for month, total in totals.items()
            if len(
                baseline := [
                    x
                    for other_month, x in totals.items()
                    if (other_month - month) % 12 == 0
                ]
            )
            >= 5
        ]


def year_and_month(month: int) -> tuple[int, int]:
    return month // 12, month % 12 + 1
