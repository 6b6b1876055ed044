"""Cluster stations into climate regimes by their seasonal precipitation profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.sources.frames import create_local_dataframe
from rainledger.sources.storage import materialise

REGIMES_SCHEMA = "station string, peak_month int, cluster int, distance double"


def compute_seasonal_profiles(normals: DataFrame) -> DataFrame:
    """Return each station's monthly shares of annual precipitation and its first peak month.

    Only stations with all twelve normals and nonzero precipitation are included.
    """
    monthly_shares = F.sort_array(F.collect_list(F.struct("mm", "share_of_year")))
    peak_month = F.array_position("profile", F.array_max("profile"))
    return (
        normals.filter(F.col("share_of_year").isNotNull())
        .groupBy("station")
        .agg(monthly_shares["share_of_year"].alias("profile"))
        .withColumn("peak_month", peak_month.cast("int"))
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the profiles with k-means and compute each one's ``distance`` to its centroid."""
    profiles = materialise(profiles)
    if profiles.isEmpty():
        return create_local_dataframe(profiles.sparkSession, REGIMES_SCHEMA)
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # Spark's block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        predictionCol="cluster", k=n_clusters, seed=seed, maxIter=50, solver="row"
    )
    clustered = k_means.fit(vectors).transform(vectors)

    mean_profile = F.array(*(F.avg(F.col("profile")[month]) for month in range(12)))
    centroids = clustered.groupBy("cluster").agg(mean_profile.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is one row per cluster, regardless of input size.
    with_centroids = clustered.join(F.broadcast(centroids), "cluster")
    return with_centroids.select(
        "station", "peak_month", "cluster", distance.alias("distance")
    )
