"""Empirical orthogonal function (EOF) analysis of gridded monthly precipitation anomalies."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates, geo
from rainledger.operators import monthly
from rainledger.operators.grid import assign_grid_cells
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.storage import materialise

CELL_KEY = ["grid_row", "grid_col"]
TEMPORAL_MODES_SCHEMA = (
    "mode int, month int, weight double, singular_value double, explained double"
)
MIN_SINGULAR_VALUE = 1.0


def compute_leading_patterns(
    totals: DataFrame, positions: DataFrame, n_modes: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return each EOF ``mode``'s ``loading`` per cell and its ``strength`` per month.

    Summing loading times strength over the modes gives the best approximation of that rank to the
    cell anomalies. Anomalies are scaled by the square root of cell area, so variances are
    area-weighted. Each mode's loadings have unit norm, and the largest in magnitude is positive.
    """
    anomalies = materialise(_compute_cell_anomalies(totals, positions))
    temporal_modes = create_local_dataframe(
        totals.sparkSession,
        TEMPORAL_MODES_SCHEMA,
        _compute_temporal_modes(anomalies, n_modes),
    )
    loading = F.sum(F.col("anomaly") * F.col("weight") / F.col("singular_value")).alias(
        "loading"
    )
    loadings = (
        anomalies.join(temporal_modes, "month")
        .groupBy("mode", *CELL_KEY, "explained")
        .agg(loading)
    )

    sign = F.signum(
        F.max_by("loading", F.abs("loading")).over(Window.partitionBy("mode"))
    )
    signed_loadings = materialise(loadings.withColumn("sign", sign))
    oriented_loading = (F.col("sign") * F.col("loading")).alias("loading")
    strength = (F.col("sign") * F.col("weight") * F.col("singular_value")).alias(
        "strength"
    )
    strengths = temporal_modes.join(
        signed_loadings.select("mode", "sign").distinct(), "mode"
    )
    return (
        signed_loadings.select("mode", *CELL_KEY, oriented_loading, "explained"),
        strengths.select("mode", *dates.year_month_columns(F.col("month")), strength),
    )


def _compute_cell_anomalies(totals: DataFrame, positions: DataFrame) -> DataFrame:
    area = F.cos(F.radians(geo.row_latitude(F.col("grid_row"))))
    anomaly = (F.avg(F.col("total") - F.col("normal")) * F.sqrt(area)).alias("anomaly")
    gridded_totals = assign_grid_cells(monthly.compare_to_normals(totals), positions)
    return gridded_totals.groupBy(*CELL_KEY, "month").agg(anomaly)


def _compute_temporal_modes(anomalies: DataFrame, n_modes: int) -> list[dict]:
    """Compute the unit temporal singular vectors, collecting only a few values per month."""
    summary = anomalies.agg(
        F.sort_array(F.collect_set("month")), F.sum(F.pow("anomaly", 2))
    )
    months, sum_of_squares = summary.first()
    if (sum_of_squares or 0) < MIN_SINGULAR_VALUE**2:
        return []
    cells = (
        anomalies.select(*CELL_KEY)
        .distinct()
        .withColumn("month", F.explode(F.lit(months)))
    )
    filled = cells.join(anomalies, [*CELL_KEY, "month"], "left").fillna(
        {"anomaly": 0.0}
    )
    series = F.sort_array(F.collect_list(F.struct("month", "anomaly")))["anomaly"]
    rows = (
        filled.groupBy(*CELL_KEY)
        .agg(array_to_vector(series).alias("series"))
        .select("series")
    )
    # Materialise the matrix because the solver scans it on every iteration.
    matrix = RowMatrix(
        materialise(MLUtils.convertVectorColumnsFromML(rows)), numCols=len(months)
    )
    svd = matrix.computeSVD(min(n_modes, len(months)))
    return [
        {
            "mode": mode,
            "month": month,
            "weight": weight,
            "singular_value": value,
            "explained": value**2 / sum_of_squares,
        }
        for mode, (value, vector) in enumerate(
            zip(svd.s.toArray(), svd.V.toArray().T), 1
        )
        if value >= MIN_SINGULAR_VALUE
        for month, weight in zip(months, vector)
    ]
