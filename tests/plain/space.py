"""Reference implementations of the grid and neighbour jobs, using brute-force pairwise distances."""

import math
import statistics
from itertools import combinations

from tests import brute_force
from tests.plain.world import (
    group_by_key,
    is_valid_coordinate,
    drop_nulls,
    mean,
    year_and_month,
)


def get_grid_cell(latitude, longitude):
    return (
        min(71, math.floor((latitude + 90) / 2.5)),
        math.floor((longitude + 180) / 2.5) % 144,
    )


def _get_gauge_positions(dataset):
    return {
        station: pos
        for station, pos in dataset.positions.items()
        if station in dataset.amounts
    }


def _find_nearest_neighbours(dataset):
    """Map each station with coordinates and precipitation data to its five nearest neighbours' distances."""
    positions = _get_gauge_positions(dataset)
    neighbours = group_by_key(
        (row[0], row[2:]) for row in brute_force.neighbours(positions, 5, 100)
    )
    return {station: dict(neighbours.get(station, [])) for station in positions}


def _inverse_distance_weighted_mean(values_and_distances):
    if not values_and_distances:
        return None
    values, distances = zip(*values_and_distances)
    return statistics.fmean(values, [max(distance, 1) ** -2 for distance in distances])


def _rank_stations(dataset, stations):
    return sorted(
        stations, key=lambda station: (-len(dataset.amounts[station]), station)
    )


def grid_cell_history(dataset):
    cells = group_by_key(
        ((*get_grid_cell(*dataset.positions[station]), yy), value)
        for station, yy, value in dataset.known_means
        if station in dataset.positions
    )
    return [
        (*key, len(values), mean(values), min(values), max(values))
        for key, values in cells.items()
    ]


def global_area_weighted_mean(dataset):
    for yy, cells in group_by_key(
        (row[2], row) for row in grid_cell_history(dataset)
    ).items():
        grid_rows, _, _, counts, means, _, _ = zip(*cells)
        area_weights = [math.cos(math.radians(row * 2.5 - 88.75)) for row in grid_rows]
        weighted_means = statistics.fmean(means, counts), statistics.fmean(
            means, area_weights
        )
        yield yy, sum(counts), len(cells), *weighted_means


def site_rain_interpolation(dataset):
    for request_id, _, _, yy, *site_position in dataset.requests:
        if yy is not None and is_valid_coordinate(*site_position):
            means = {
                station: value
                for station, year, value in dataset.known_means
                if year == yy
            }
            positions = {
                station: pos
                for station, pos in dataset.positions.items()
                if station in means
            }
            nearest = brute_force.nearest(site_position, positions, 5, 200)
            estimate = _inverse_distance_weighted_mean(
                [(means[station], dist) for _, station, dist in nearest]
            )
            yield request_id, len(nearest), nearest[0][1] if nearest else None, estimate


def neighbour_rain_check(dataset):
    for station, neighbours in _find_nearest_neighbours(dataset).items():
        for day, amount in dataset.amounts[station].items():
            if amount >= 500:
                nearby_prcp = drop_nulls(
                    dataset.amounts[neighbour].get(day) for neighbour in neighbours
                )
                result = (
                    (max(nearby_prcp), amount > 5 * max(nearby_prcp))
                    if nearby_prcp
                    else (None, None)
                )
                yield station, day, amount, len(nearby_prcp), *result


def monthly_gap_fill(dataset):
    for station, neighbours in _find_nearest_neighbours(dataset).items():
        totals = dataset.totals[station]
        for month in set(range(min(totals, default=0), max(totals, default=0))) - set(
            totals
        ):
            samples = [
                (dataset.totals[neighbour].get(month), dist)
                for neighbour, dist in neighbours.items()
            ]
            samples = [sample for sample in samples if sample[0] is not None]
            yield station, *year_and_month(month), len(
                samples
            ), _inverse_distance_weighted_mean(samples)


def neighbour_correlation(dataset):
    for station, neighbours in _find_nearest_neighbours(dataset).items():
        for neighbour, dist in neighbours.items():
            station_prcp, neighbour_prcp = (
                dataset.totals[station],
                dataset.totals[neighbour],
            )
            if len(months := station_prcp.keys() & neighbour_prcp.keys()) >= 12:
                series = [
                    [totals[month] for month in months]
                    for totals in (station_prcp, neighbour_prcp)
                ]
                has_variance = all(len(set(values)) > 1 for values in series)
                correlation = statistics.correlation(*series) if has_variance else None
                yield station, neighbour, dist, len(months), correlation


def reference_network_selection(dataset):
    positions = _get_gauge_positions(dataset)
    selected = {}
    for station in _rank_stations(dataset, positions):
        if not brute_force.nearest(positions[station], selected, 1, 100):
            selected[station] = positions[station]
    for station, pos in positions.items():
        [(_, representative, dist)] = brute_force.nearest(pos, selected, 1, 100)
        yield station, len(
            dataset.amounts[station]
        ), station in selected, representative, dist


def duplicate_gauge_merge(dataset):
    positions = _get_gauge_positions(dataset)
    clusters = {station: {station} for station in dataset.amounts}
    for a, b in combinations(positions, 2):
        if brute_force.haversine_km(positions[a], positions[b]) <= 5:
            prcp_a, prcp_b = dataset.amounts[a], dataset.amounts[b]
            pairs = [
                (prcp_a[day], prcp_b[day]) for day in prcp_a.keys() & prcp_b.keys()
            ]
            matches = [
                amount_a == amount_b
                for amount_a, amount_b in pairs
                if amount_a or amount_b
            ]
            if len(matches) >= 20 and 5 * sum(matches) >= 4 * len(matches):
                merged_cluster = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    for station, cluster in clusters.items():
        ranking = _rank_stations(dataset, cluster)
        merged_prcp = {}
        for member in reversed(ranking):
            merged_prcp |= dataset.amounts[member]
        merged_stats = len(merged_prcp), sum(merged_prcp.values())
        yield station, len(dataset.amounts[station]), ranking[0], len(
            cluster
        ), *merged_stats
