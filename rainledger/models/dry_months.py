"""Early warning model for the probability that a station's next month will be dry.

Dry and wet spells last for months and span regions, so a logistic regression is trained on lagged
precipitation anomalies at station and country level. Normals and weights are fitted on the years
before the first forecast, and all rolling windows exclude the current month, so no data from the
target month or later can leak into its prediction.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import dates
from rainledger.operators import monthly
from rainledger.operators.countries import with_country_code
from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.storage import materialise

PREDICTIONS_SCHEMA = (
    "station string, yy int, mm int, is_dry boolean, probability double"
)
STATION_LOOKBACKS = (1, 3, 6, 12)
COUNTRY_LOOKBACKS = (1, 3)

# Smoothing term (5 mm) added to totals and normals so that arid months do not give extreme ratios.
DAMPING = 50


def dry_month_probabilities(totals: DataFrame, first_year: int = 2009) -> DataFrame:
    """Return ``is_dry`` and its predicted ``probability`` per labelled month from ``first_year``."""
    is_train = F.col("month") < first_year * 12
    labelled_months = materialise(
        with_country_code(monthly.compare_to_normals(totals, baseline=is_train))
    )
    if labelled_months.isEmpty():
        return create_local_dataframe(totals.sparkSession, PREDICTIONS_SCHEMA)
    examples = materialise(_with_features(labelled_months))
    examples = examples.withColumn("features", array_to_vector("features"))

    train_df = examples.filter(is_train).withColumn(
        "label", F.col("is_dry").cast("double")
    )
    model = LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(train_df)
    return model.transform(examples.filter(~is_train)).select(
        "station",
        *dates.year_month_columns(F.col("month")),
        "is_dry",
        vector_to_array("probability")[1].alias("probability"),
    )


def _with_features(labelled_months: DataFrame) -> DataFrame:
    """Add the ``features`` array. An empty lookback window defaults to a zero anomaly."""

    def rolling_anomalies(partition_key: str, lookbacks: tuple[int, ...]) -> Column:
        window = Window.partitionBy(partition_key).orderBy("month")
        means = (
            F.avg("wetness").over(window.rangeBetween(-months, -1))
            for months in lookbacks
        )
        return F.array(*(F.coalesce(mean, F.lit(0.0)) for mean in means))

    anomaly = F.log((F.col("total") + DAMPING) / (F.col("normal") + DAMPING))
    monthly_anomalies = labelled_months.withColumn("wetness", anomaly)
    country_features = (
        monthly_anomalies.groupBy("code", "month")
        .agg(F.avg("wetness").alias("wetness"))
        .select(
            "code",
            "month",
            rolling_anomalies("code", COUNTRY_LOOKBACKS).alias("around"),
        )
    )
    features = F.concat("own", "around", F.array(F.log1p("normal")))
    return (
        monthly_anomalies.withColumn(
            "own", rolling_anomalies("station", STATION_LOOKBACKS)
        )
        .join(country_features, ["code", "month"])
        .select("station", "month", "is_dry", features.alias("features"))
    )
