"""Reference implementations of the file ingestion, observation archive and change feed jobs."""

import math
from collections import Counter
from itertools import pairwise

from tests.plain.world import (
    group_by_key,
    drop_nulls,
    mean,
    parse_observation_line,
    parse_date,
    get_valid_daily_values,
    tokenize,
)


def _group_lines_by_file(dataset):
    return group_by_key(
        (name, line) for _, name, line in sorted(dataset.tables["observation_lines"])
    )


def observation_csv_ingest(dataset):
    for line_id, _, line in dataset.tables["observation_lines"]:
        observation, errors = parse_observation_line(line)
        if not errors:
            yield line_id, *observation, observation.date // 10_000


def delivery_file_audit(dataset):
    def classify(line):
        errors = parse_observation_line(line)[1]
        if "station" in errors or "element" in errors:
            return "no_key" if tokenize(line) else "blank"
        return errors[0] if errors else "readable"

    for file_name, lines in _group_lines_by_file(dataset).items():
        status_counts, valid = Counter(map(classify, lines)), [
            x for x in lines if classify(x) == "readable"
        ]
        counts = (
            status_counts[key]
            for key in ("blank", "no_key", "date", "value", "readable")
        )
        n_wrong_field_count = sum(line.count(",") != 7 for line in valid)
        yield file_name, len(lines), *counts, n_wrong_field_count, len(valid) - len(
            set(valid)
        )


def strict_delivery_load(dataset):
    for file_name, lines in _group_lines_by_file(dataset).items():
        errors = [
            (line_number, error)
            for line_number, line in enumerate(lines, 1)
            if tokenize(line)
            for error in (
                parse_observation_line(line)[1]
                if line.count(",") == 7
                else ["field_count"]
            )
        ]
        n_non_blank = sum(bool(tokenize(line)) for line in lines)
        yield (
            (file_name, False, 0, *errors[0])
            if errors
            else (file_name, True, n_non_blank, None, None)
        )


def observation_upsert(dataset):
    yield from (
        (*row, None) for row in dataset.reports if row[:3] not in dataset.changes_by_key
    )
    for *_, latest_change in dataset.changes_by_key.values():
        if latest_change.change_type != "delete":
            yield *latest_change[3:], latest_change.update_id


def archive_as_of(dataset):
    """Return the archive snapshot as of a timestamp after the last change in the feed."""
    return [row[:-1] for row in observation_upsert(dataset)]


def observation_version_history(dataset):
    for row in dataset.reports:
        changes = dataset.changes_by_key.get(row[:3])
        yield *row[:3], 0, None, None, (
            changes[0].issued_at if changes else None
        ), False, *row[3:]
    for key, changes in dataset.changes_by_key.items():
        validity_periods = pairwise([*(change.issued_at for change in changes), None])
        for version, (change, period) in enumerate(zip(changes, validity_periods), 1):
            is_deleted = change.change_type == "delete"
            payload = [None] * 5 if is_deleted else change[6:]
            yield *key, version, change.update_id, *period, is_deleted, *payload


def yearly_mean_refresh(dataset):
    prcp_rows = (row for row in observation_upsert(dataset) if row[2] == "PRCP")
    changed_keys = {
        (s, day // 10_000)
        for s, day, element in dataset.changes_by_key
        if element == "PRCP"
    }
    for key, values in group_by_key(
        ((row[0], row[1] // 10_000), row[3]) for row in prcp_rows
    ).items():
        yield *key, len(drop_nulls(values)), mean(values), key in changed_keys


def stream_observation_state(dataset):
    for key, (*_, latest_change) in dataset.changes_by_key.items():
        is_deleted = latest_change.change_type == "delete"
        payload = (
            (None, None) if is_deleted else (latest_change.value, latest_change.qflag)
        )
        yield *key, latest_change.update_id, is_deleted, *payload


def stream_feed_lateness(dataset):
    groups = group_by_key(
        ((row.issued_at.date(), row.station[:2]), row) for row in dataset.feed
    )
    for (issue_date, code), rows in groups.items():
        days = drop_nulls(
            parse_date(row.date) for row in rows if row.change_type == "insert"
        )
        lags = [(issue_date - day).days for day in days]
        n_deletes = sum(row.change_type == "delete" for row in rows)
        yield issue_date, code, len(rows), n_deletes, sum(x > 7 for x in lags), max(
            lags, default=None
        )


def stream_record_rain_alerts(dataset):
    for row in dataset.feed:
        daily_prcp = dataset.amounts.get(row.station, {})
        is_prcp_upsert = (
            row.change_type in ("insert", "update") and row.element == "PRCP"
        )
        if (
            is_prcp_upsert
            and row.qflag is None
            and row.value is not None
            and len(daily_prcp) >= 365
        ):
            wettest_day = max(daily_prcp, key=daily_prcp.get)
            if row.value > daily_prcp[wettest_day]:
                yield row.update_id, row.station, row.date, row.value, daily_prcp[
                    wettest_day
                ], wettest_day


def daily_weather_table(dataset):
    elements = [
        get_valid_daily_values(dataset.reports, name)
        for name in ("PRCP", "SNOW", "TMAX", "TMIN")
    ]
    for station, day in {
        (s, day) for by_station in elements for s in by_station for day in by_station[s]
    }:
        prcp, snow, tmax, tmin = (
            by_station.get(station, {}).get(day) for by_station in elements
        )
        prcp, tmax, tmin = (
            None if value is None else value / 10 for value in (prcp, tmax, tmin)
        )
        yield station, day, prcp, snow, tmax, tmin


def element_consistency_check(dataset):
    for row in daily_weather_table(dataset):
        prcp, snow, tmax, tmin = (
            math.nan if value is None else value for value in row[2:]
        )
        violations = {
            "low_above_high": tmin > tmax,
            "snow_without_precipitation": snow >= 10 and prcp == 0,
            "snow_on_a_warm_day": snow > 0 and tmin >= 7,
        }
        yield from (
            (*row, rule) for rule, is_violated in violations.items() if is_violated
        )


def station_inventory(dataset):
    for key, rows in group_by_key(
        ((row.station, row.element), row) for row in dataset.reports
    ).items():
        n_nulls = sum(row.value is None for row in rows)
        n_flagged = sum(row.qflag is not None for row in rows)
        n_invalid_dates = sum(parse_date(row.date) is None for row in rows)
        days = sorted(
            set(
                drop_nulls(
                    parse_date(row.date) for row in rows if row.value is not None
                )
            )
        )
        max_gap = max(
            ((next_day - day).days - 1 for day, next_day in pairwise(days)), default=0
        )
        coverage = (days[0], days[-1], max_gap) if days else (None, None, None)
        yield *key, len(rows), n_nulls, n_flagged, n_invalid_dates, len(days), *coverage


def supplier_rain_blend(dataset):
    parsed = (
        parse_observation_line(line)
        for _, _, line in dataset.tables["observation_lines"]
    )
    sources = dataset.amounts, get_valid_daily_values(
        [row for row, errors in parsed if not errors], "PRCP"
    )
    station_days = {
        (station, day)
        for source in sources
        for station in source
        for day in source[station]
    }
    pairs_by_station_year = group_by_key(
        ((station, day.year), [source.get(station, {}).get(day) for source in sources])
        for station, day in station_days
    )
    for key, pairs in pairs_by_station_year.items():
        archived, delivered = zip(*pairs)
        abs_diffs = [abs(a - b) for a, b in pairs if None not in (a, b)]
        counts = (
            delivered.count(None),
            archived.count(None),
            abs_diffs.count(0),
            sum(map(bool, abs_diffs)),
        )
        blended_mean = mean(drop_nulls(pair)[0] for pair in pairs)
        yield *key, *counts, max(abs_diffs, default=None), mean(archived), blended_mean
