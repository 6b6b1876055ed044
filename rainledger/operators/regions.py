"""Connected-component labelling of grid cells in space and time.

Regions are merged within 25-month blocks, then across the boundaries of 25 such blocks, and so on.
Three passes cover the full date range, regardless of a region's duration or shape. No task handles
more edges than 25 months of the fixed grid can have, regardless of the number of stations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.geo import GRID_CELLS, GRID_COLUMNS
from rainledger.sources.storage import materialise

BLOCKS_PER_PASS = 25

# (row, column) offsets to four of a cell's eight neighbours; the rest are covered by symmetry.
FORWARD_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def label_regions(cell_months: DataFrame) -> DataFrame:
    """Add a ``region`` label to distinct rows of ``month`` index and ``cell`` (row * 144 + column).

    Cell-months connect if they share a month and an edge or corner, even across the date line, or
    are the same cell in consecutive months. The label is the smallest ``month * 10368 + cell``.
    """
    month = F.col("month")
    initial_label = month.cast("bigint") * GRID_CELLS + F.col("cell")
    labelled = materialise(cell_months.withColumn("region", initial_label))
    first_month, last_month = labelled.agg(F.min(month), F.max(month)).first()
    if first_month is None:
        return labelled

    block_months = BLOCKS_PER_PASS
    links = _build_spatial_edges(labelled).unionByName(_build_temporal_edges(labelled))
    labelled = _merge_within_blocks(labelled, links, first_month, block_months)
    while block_months <= last_month - first_month:
        block_months *= BLOCKS_PER_PASS
        labelled = materialise(labelled)
        labelled = _merge_within_blocks(
            labelled, _build_temporal_edges(labelled), first_month, block_months
        )
    return labelled


def _build_spatial_edges(labelled: DataFrame) -> DataFrame:
    cell = F.col("cell")

    def offset_cell(row_offset: int, col_offset: int) -> Column:
        row_start = cell - cell % GRID_COLUMNS + row_offset * GRID_COLUMNS
        return row_start + F.pmod(cell + col_offset, F.lit(GRID_COLUMNS))

    adjacent_cells = labelled.select(
        "month",
        F.col("month").alias("other_month"),
        F.col("region").alias("other"),
        F.explode(
            F.array(*(offset_cell(*offsets) for offsets in FORWARD_NEIGHBOUR_OFFSETS))
        ).alias("cell"),
    )
    return labelled.join(adjacent_cells, ["month", "cell"]).drop("cell")


def _build_temporal_edges(labelled: DataFrame) -> DataFrame:
    time_window = Window.partitionBy("cell").orderBy("month")
    return labelled.select(
        "month",
        "region",
        F.lag("month").over(time_window).alias("other_month"),
        F.lag("region").over(time_window).alias("other"),
    ).where(
        (F.col("other_month") == F.col("month") - 1)
        & (F.col("other") != F.col("region"))
    )


def _merge_within_blocks(
    labelled: DataFrame, links: DataFrame, first_month: int, block_months: int
) -> DataFrame:
    def block_index(month_col: str) -> Column:
        return F.floor((F.col(month_col) - first_month) / block_months)

    label_mapping = (
        links.where(block_index("month") == block_index("other_month"))
        .select(block_index("month").alias("block"), "region", "other")
        .groupBy("block")
        .applyInPandas(_find_min_connected_labels, "region bigint, smallest bigint")
    )
    relabelled = labelled.join(label_mapping, "region", "left")
    return relabelled.select(
        "month", "cell", F.coalesce("smallest", "region").alias("region")
    )


def _find_min_connected_labels(links: pd.DataFrame) -> pd.DataFrame:
    """Map each label in a block's edges to the smallest label in its connected component."""
    labels, edges = np.unique(
        links[["region", "other"]].to_numpy(), return_inverse=True
    )
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(labels))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return pd.DataFrame({"region": labels, "smallest": labels[parent]})
