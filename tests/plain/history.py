"""Reference implementations of the yearly aggregations by country and country code."""

from itertools import product

from tests.plain.world import group_by_key, drop_nulls, mean, tokenize, year_and_month


def country_history(dataset):
    groups = group_by_key(
        ((tokenize(country)[0], yy), value)
        for (station, yy), value in dataset.means.items()
        for country in dataset.countries(station)
    )
    return [(*key, mean(values)) for key, values in groups.items()]


def stream_country_history(dataset):
    for country, years in dataset.history.items():
        country_rows = [
            row for row in dataset.known_means if country in dataset.countries(row[0])
        ]
        for yy, value in years.items():
            yield country, yy, sum(row[1] == yy for row in country_rows), value


def history_year_coverage(dataset):
    n_distinct_years = len(set().union(*dataset.history.values()))
    for country, years in dataset.history.items():
        n_null_years = len(years) - len(drop_nulls(years.values()))
        yield country, len(years), min(years), max(
            years
        ), n_null_years, n_distinct_years


def country_year_change(dataset):
    for country, years in dataset.history.items():
        for yy, value in years.items():
            if value is not None:
                yoy_ratio = value / years[yy - 1] if years.get(yy - 1) else None
                rolling_mean = mean(years.get(yy - lag) for lag in range(5))
                n_drier = sum(
                    round(other, 6) < round(value, 6)
                    for other in drop_nulls(years.values())
                )
                yield country, yy, value, yoy_ratio, rolling_mean, 1 + n_drier


def country_anomaly_history(dataset):
    percentages = group_by_key(
        ((country, yy), (station, 100 * mean(amounts) / normal))
        for station, years in dataset.full_years.items()
        if len(years) >= 5 and (normal := mean(map(mean, years.values())))
        for (yy, amounts), country in product(years.items(), dataset.countries(station))
    )
    for key, rows in percentages.items():
        yield *key, len(dict(rows)), mean(percent for _, percent in rows)


def precipitation_rollup(dataset):
    groups = group_by_key(
        (key, (station, value))
        for station, yy, value in dataset.known_means
        for key in product([station[:2], "all"], [str(yy), "all"])
    )
    for key, rows in groups.items():
        yield *key, len(dict(rows)), len(rows), mean(value for _, value in rows)


def quality_screened_history(dataset):
    groups = group_by_key(
        ((station[:2], yy), (station, x)) for station, yy, x in dataset.known_means
    )
    for (code, yy), rows in groups.items():
        full_years = drop_nulls(
            dataset.full_years.get(station, {}).get(yy) for station, _ in rows
        )
        yield code, yy, len(rows), mean(x for _, x in rows), len(full_years), mean(
            map(mean, full_years)
        )


def country_drought_extent(dataset):
    dry_flags = group_by_key(
        (
            (country, *year_and_month(month)),
            4 * total * len(baseline) < 3 * sum(baseline),
        )
        for station, month, total, baseline in dataset.rated
        for country in set(dataset.countries(station))
    )
    return [
        (*key, len(flags), sum(flags), sum(flags) / len(flags))
        for key, flags in dry_flags.items()
    ]


def join_loss_audit(dataset):
    for station in {station for station, _ in dataset.means} | set(dataset.positions):
        n_years = sum(other == station for other, _ in dataset.means)
        n_catalogue_entries = sum(entry.station == station for entry in dataset.entries)
        match_counts = n_catalogue_entries, len(dataset.countries(station))
        yield station, n_years, *match_counts, n_years > 0 and 0 in match_counts, max(
            match_counts
        ) > 1
