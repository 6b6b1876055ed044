"""A nonlinear model of yearly precipitation: additive effects on nested grids.

Log precipitation is modelled in three stages, each fitted to the residuals of the previous ones:
a climate effect, a regional year effect and a local correction. Each effect starts from the global
mean and is refined over successively finer cells, with each cell shrunk towards its parent
according to its sample size. Resolution therefore adapts to station density, from climate zones
down to single gauges, which a fixed-size tree ensemble cannot do. The model is a table of counts
and sums per cell, so fitting is deterministic and takes three aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.sources.storage import materialise

FEATURES = ["yy", "latitude", "longitude"]
STAGES = ["climate", "year", "local"]
CELL_DEGREES = [720.0, 40.0, 20.0, 10.0, 5.0, 2.5, 0.5, 0.02]
CELL_KEY = ["stage", "level", "cell_year", "cell_row", "cell_col"]

# Cells of 2.5 degrees or more are hot join keys, but there are under 15,000 per stage and year.
COARSE_LEVELS = CELL_DEGREES.index(2.5) + 1
MAX_BROADCAST_CELLS = 3_000_000

# Shrinkage strength: the parent cell's estimate is weighted as this many examples.
PARENT_WEIGHT = 1.0


def fit(examples: DataFrame) -> DataFrame:
    """Fit ``avg_prcp``; return the example count and residual sum per stage and non-empty cell."""
    sites = examples.groupBy(*FEATURES).agg(
        F.count("*").alias("weight"), F.avg(F.log1p("avg_prcp")).alias("residual")
    )
    weight = F.col("weight")
    residual = F.col("residual")
    tables = []
    for stage in STAGES:
        sites = materialise(sites)
        sums = F.sum(weight).alias("n"), F.sum(weight * residual).alias("total")
        tables.append(
            materialise(_assign_cells(sites, [stage]).groupBy(*CELL_KEY).agg(*sums))
        )
        effects = _compute_stage_effects(sites, tables[-1], [stage])
        sites = effects.select(
            *FEATURES, weight, (residual - F.col("effect")).alias("residual")
        )
    return reduce(DataFrame.unionByName, tables)


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``prediction`` for each row's year and location. Return no rows for an empty model."""
    predictions = (
        _compute_stage_effects(df.select(*FEATURES).distinct(), model, STAGES)
        .dropna(subset="effect")
        .groupBy(*FEATURES)
        .agg(F.greatest(F.expm1(F.sum("effect")), F.lit(0.0)).alias("prediction"))
    )
    return df.join(predictions, FEATURES)


def _assign_cells(sites: DataFrame, stages: list[str]) -> DataFrame:
    degrees = F.col("degrees")
    return (
        sites.withColumn("stage", F.explode(F.lit(stages)))
        .select("*", F.posexplode(F.lit(CELL_DEGREES)).alias("level", "degrees"))
        .withColumn(
            "cell_year", F.when(F.col("stage") == "year", F.col("yy")).otherwise(0)
        )
        .withColumn("cell_row", F.floor((F.col("latitude") + 90) / degrees))
        .withColumn("cell_col", F.floor((F.col("longitude") + 180) / degrees))
    )


def _join_cell_sums(site_cells: DataFrame, model: DataFrame) -> DataFrame:
    """Left-join each cell's ``n`` and ``total`` from the model.

    Coarse cells are broadcast, up to ``MAX_BROADCAST_CELLS``, to avoid a skewed shuffle.
    """
    is_coarse = F.col("level") < COARSE_LEVELS
    coarse = model.filter(is_coarse)
    fine = model.filter(~is_coarse)
    if coarse.count() <= MAX_BROADCAST_CELLS:
        coarse = F.broadcast(coarse)
    coarse_joined = site_cells.filter(is_coarse).join(coarse, CELL_KEY, "left")
    return coarse_joined.unionByName(
        site_cells.filter(~is_coarse).join(fine, CELL_KEY, "left")
    )


def _compute_stage_effects(
    sites: DataFrame, model: DataFrame, stages: list[str]
) -> DataFrame:
    """Compute the ``effect`` per distinct site and stage; null if no model cell matches."""

    def shrink_to_parent(parent_effect: Column, cell: Column) -> Column:
        parent_weight = F.when(cell.level > 0, PARENT_WEIGHT).otherwise(0.0)
        return (cell.total + parent_weight * parent_effect) / (cell.n + parent_weight)

    cell_stats = F.when(F.col("n").isNotNull(), F.struct("level", "n", "total"))
    effect = F.aggregate(
        F.sort_array(F.collect_list(cell_stats)), F.lit(0.0), shrink_to_parent
    )
    return (
        _join_cell_sums(_assign_cells(sites, stages), model)
        .groupBy(*sites.columns, "stage")
        .agg(F.when(F.count("n") > 0, effect).alias("effect"))
    )
