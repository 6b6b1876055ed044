"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

from __future__ import annotations

import math
from itertools import count, product


def gamma_cdf(value: float, shape: float) -> float:
    """Compute the gamma CDF with scale 1 using its power series."""
    if value == 0:
        return 0.0
    total = 0.0
    for power in count(shape):
        term = math.exp(power * math.log(value) - value - math.lgamma(power + 1))
        total += term
        if power > value and term < 1e-15:
            return min(total, 1.0)


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance between two (latitude, longitude) points."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def nearest(
    origin: tuple[float, float], locations: dict, k: int, radius_km: float
) -> list[tuple]:
    """Return (rank, station, distance) rows for the ``k`` nearest stations within the radius."""
    distances = {
        station: haversine_km(origin, coords) for station, coords in locations.items()
    }
    in_radius = [station for station in distances if distances[station] <= radius_km]
    in_radius.sort(key=lambda station: (round(distances[station], 9), station))
    return [
        (rank, station, distances[station])
        for rank, station in enumerate(in_radius[:k], 1)
    ]


def neighbours(
    locations: dict[str, tuple[float, float]], k: int, radius_km: float
) -> list[tuple]:
    """Return (station, rank, neighbour, distance) rows for each station's nearest neighbours."""
    rows = []
    for station, origin in locations.items():
        others = {
            other: coords for other, coords in locations.items() if other != station
        }
        rows += [
            (station, *neighbour) for neighbour in nearest(origin, others, k, radius_km)
        ]
    return rows


def flood_fill_regions(cell_months: set[tuple[int, int]]) -> list[tuple]:
    """Return (month, cell, label) rows by flood-filling each region from its first cell-month."""
    labels = {}
    for start in sorted(cell_months):
        stack = [start]
        while stack:
            month, cell = current = stack.pop()
            if current in labels or current not in cell_months:
                continue
            labels[current] = start[0] * 72 * 144 + start[1]
            row, column = divmod(cell, 144)
            stack += [(month - 1, cell), (month + 1, cell)]
            for row_offset, column_offset in product((-1, 0, 1), repeat=2):
                stack.append(
                    (month, (row + row_offset) * 144 + (column + column_offset) % 144)
                )
    return [(*cell_month, label) for cell_month, label in labels.items()]
