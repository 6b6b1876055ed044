"""Spatial thinning to an evenly spaced network of the stations with the longest records.

The result matches a sequential greedy selection that takes stations in rank order, skipping any
too close to one already selected. It is computed as a parallel maximal independent set: each
iteration selects stations with no higher-ranked undecided station nearby, then removes them and
their neighbours from the undecided set (Blelloch, Fineman and Shun, SPAA 2012).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.operators import nearest
from rainledger.operators.stations import priority_sort_key
from rainledger.sources.storage import materialise


def thin_stations(stations: DataFrame, spacing_km: float) -> DataFrame:
    """Select stations (with coordinates and ``n_days``) by rank, at least ``spacing_km`` apart.

    Any two points in a cube of half the spacing are too close, so only its top-ranked station is a
    candidate. The Earth's surface bounds the candidates per iteration, regardless of density.
    """
    if spacing_km <= 0:
        raise ValueError("The spacing must be positive")
    axes = geo.to_cartesian(F.col("latitude"), F.col("longitude")).values()
    cube_keys = [F.floor(axis / (spacing_km / 2)) for axis in axes]
    undecided = materialise(stations.withColumn("rank", priority_sort_key()))
    selected = [undecided.limit(0)]
    while not undecided.isEmpty():
        top_ranked = F.min_by(F.struct(*undecided.columns), "rank").alias("best")
        candidates = undecided.groupBy(*cube_keys).agg(top_ranked).select("best.*")
        nearby_pairs = nearest.within(candidates, undecided, spacing_km, label="rank")
        outranked = (
            nearby_pairs.filter(F.col("b") < F.col("a")).select("a.station").distinct()
        )
        selected.append(materialise(candidates.join(outranked, "station", "left_anti")))
        covered = (
            nearest.within(selected[-1], undecided, spacing_km)
            .select("b")
            .toDF("station")
        )
        undecided = materialise(undecided.join(covered, "station", "left_anti"))
    return reduce(DataFrame.unionByName, selected).drop("rank")


def assign_representatives(
    stations: DataFrame, selected: DataFrame, spacing_km: float
) -> DataFrame:
    """Map each station to its nearest selected station. A ``selected`` station maps to itself."""
    sites = stations.withColumn("site", F.struct("station", "n_days"))
    matches = nearest.nearest(sites, selected.drop("n_days"), 1, spacing_km)
    return matches.select(
        "site.*",
        (F.col("station") == F.col("site.station")).alias("selected"),
        F.col("station").alias("representative"),
        "distance_km",
    )
