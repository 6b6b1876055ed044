"""Feature preparation for regressing yearly mean precipitation on year, latitude and longitude."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from typing import Any

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.keys import HASH_RANGE, hash_station_year
from rainledger.operators import yearly
from rainledger.operators.stations import attach_coordinates

# Maps model variables to column names: the three features in order, then the label.
VARIABLES = {
    "year": "yy",
    "latitude": "latitude",
    "longitude": "longitude",
    "prcp": "avg_prcp",
}
FEATURES = ("year", "latitude", "longitude")
LABEL = "prcp"


@dataclass(frozen=True)
class TrainingPreset:
    """Preprocessing and training settings.

    Labels are rounded to ``digits``, if given. Every variable is min-max scaled to ``[0, span]``,
    using fixed bounds for the year and the observed minimum and maximum for the others.
    """

    digits: int | None
    span: float
    min_year: int
    max_year: int
    train_share: float
    penalty: float
    intercept: bool


# The country forecast uses ridge regression; the staged jobs use ordinary least squares.
RIDGE_PRESET = TrainingPreset(
    digits=None,
    span=3,
    min_year=1990,
    max_year=2050,
    train_share=0.8,
    penalty=10,
    intercept=True,
)
OLS_PRESET = TrainingPreset(
    digits=0,
    span=1,
    min_year=1950,
    max_year=2050,
    train_share=0.6,
    penalty=0,
    intercept=False,
)


@dataclass(frozen=True)
class MinMaxScaling:
    """Scales each variable to ``span * (x - min) / (max - min)``, or to 0 if its bounds are equal.

    Values are not clamped. Fields are either scalars or, for per-row scaling, columns.
    """

    span: float | Column
    min_prcp: float | Column
    max_prcp: float | Column
    min_year: float | Column
    max_year: float | Column
    min_latitude: float | Column
    max_latitude: float | Column
    min_longitude: float | Column
    max_longitude: float | Column

    @classmethod
    def from_fields(cls, source: Any) -> MinMaxScaling:
        """Create an instance from the matching fields of a Row, dict or DataFrame."""
        return cls(
            **{field.name: source[field.name] for field in dataclasses.fields(cls)}
        )

    def fields(self) -> dict[str, float | Column]:
        """Return the fields as a dict."""
        return dict(vars(self))

    def low(self, variable: str) -> float | Column:
        """Return a variable's lower bound."""
        return getattr(self, f"min_{variable}")

    def width(self, variable: str) -> float | Column:
        """Return a variable's range, ``max - min``."""
        return getattr(self, f"max_{variable}") - self.low(variable)

    def rate(self, variable: str) -> Column:
        """Return a variable's scale factor, in scaled units per original unit."""
        return self._per_width(F.lit(self.span), variable)

    def scale(self, variable: str) -> Column:
        """Return a variable's column in scaled units."""
        offset = F.col(VARIABLES[variable]) - self.low(variable)
        return self._per_width(offset * self.span, variable)

    def unscale_step(self, delta: Column) -> Column:
        """Convert a score difference to precipitation units; null if the span is 0."""
        return F.try_divide(delta, F.lit(self.span)) * self.width(LABEL)

    def unscale(self, score: Column) -> Column:
        """Convert a score to precipitation units; null if the span is 0."""
        return self.unscale_step(score) + self.min_prcp

    def _per_width(self, value: Column, variable: str) -> Column:
        return F.coalesce(F.try_divide(value, F.lit(self.width(variable))), value * 0.0)


def build_training_table(
    observations: DataFrame, stations: DataFrame, digits: int | None = None
) -> DataFrame:
    """Join yearly means, including nulls, to every catalogue entry for their station."""
    located_means = attach_coordinates(
        yearly.compute_yearly_means(observations, digits), stations
    )
    return located_means.select("avg_prcp", "station", "yy", "latitude", "longitude")


def examples(
    observations: DataFrame, stations: DataFrame, preset: TrainingPreset = RIDGE_PRESET
) -> DataFrame:
    """Build the preset's training table and drop unlabelled rows."""
    return yearly.known_means(
        build_training_table(observations, stations, preset.digits)
    )


def build_scoring_table(stations: DataFrame, year: int) -> DataFrame:
    """Add the forecast year to every station entry, including those with no observations."""
    return stations.withColumn("yy", F.lit(year))


def bounds(*variables: str) -> list[Column]:
    """Return ``min_<variable>`` and ``max_<variable>`` aggregate expressions for each variable."""
    return [
        agg_func(VARIABLES[variable]).alias(f"{prefix}_{variable}")
        for variable in variables
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]


def build_scaling_table(df: DataFrame, preset: TrainingPreset) -> DataFrame:
    """Return one row of :class:`MinMaxScaling` fields; observed bounds are null for empty input."""
    fixed_params = {
        "span": preset.span,
        "min_year": preset.min_year,
        "max_year": preset.max_year,
    }
    observed_bounds = df.agg(*bounds(LABEL, "latitude", "longitude"))
    return observed_bounds.withColumns(
        {name: F.lit(float(value)) for name, value in fixed_params.items()}
    )


def split(
    df: DataFrame, train_share: float, seed: int = 0, method: str = "hash"
) -> DataFrame:
    """Add an ``is_train`` flag that is true for approximately ``train_share`` of the rows.

    The default split hashes station and year, so it is independent of other rows and partitioning.
    ``method="random"`` samples per row and is only reproducible with identical partitions.
    """
    if method == "random":
        return df.withColumn("is_train", F.rand(seed) < train_share)
    if method != "hash":
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    hash_value = hash_station_year(F.col("station"), F.col("yy"), seed)
    return df.withColumn("is_train", hash_value / HASH_RANGE < train_share)


def scale_examples(df: DataFrame, scaling: MinMaxScaling) -> DataFrame:
    """Add the scaled ``label``, ``x_year``, ``x_latitude`` and ``x_longitude`` columns."""
    features = {f"x_{feature}": scaling.scale(feature) for feature in FEATURES}
    return df.withColumns({"label": scaling.scale(LABEL)} | features)


def assemble_features(scaled_df: DataFrame) -> DataFrame:
    """Add the ``features`` vector required by Spark ML estimators."""
    columns = [f"x_{feature}" for feature in FEATURES]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(scaled_df)
