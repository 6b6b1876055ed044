"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.lookups import lookup_join
from rainledger.sources.storage import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (columns ``a`` and ``b``) to its component's ``root``.

    Each iteration merges every node into its lowest-hash neighbour, which may be the node itself.
    The hash is reseeded each iteration, so even a long chain shrinks by a constant expected factor.
    Neighbours are aggregated without building adjacency lists, and each iteration is materialised
    to shared storage.
    """
    edges = materialise(edges.select("a", "b"))
    mappings = []
    while not edges.isEmpty():
        mappings.append(
            materialise(_find_min_hash_neighbours(edges, seed=len(mappings)))
        )
        edges = materialise(_contract_edges(edges, mappings[-1]))

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, roots.toDF("root", "later"), "root", "left")
        roots = joined.select("node", F.coalesce("later", "root").alias("root"))
        roots = materialise(roots)
    return roots


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("root"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("end")
    )
    return candidates.groupBy("node").agg(
        F.min_by("end.root", "end.rank").alias("root")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = lookup_join(
        lookup_join(edges, mapping.toDF("a", "new_a"), "a"),
        mapping.toDF("b", "new_b"),
        "b",
    )
    without_self_loops = relabelled.filter(F.col("new_a") != F.col("new_b"))
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return without_self_loops.select(*endpoints).distinct()
