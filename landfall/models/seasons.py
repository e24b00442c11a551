"""K-means clustering of ports by seasonal arrival pattern."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import scratch
from landfall.plans.arrivals import count_arrivals, read_reports
from landfall.sources.readers import Sources


def build_seasonal_profiles(reports: DataFrame, min_arrivals: int) -> DataFrame:
    """Build a `profile` of monthly arrival shares (Jan-Dec) for ports that meet `min_arrivals`."""
    valid_reports = reports.filter("port_code IS NOT NULL AND month BETWEEN 1 AND 12")
    shares_sql = ", ".join(
        f"sum(if(month = {m}, arrivals, 0)) / sum(arrivals)" for m in range(1, 13)
    )
    profiles = (
        count_arrivals(valid_reports, "port_code", "month")
        .groupBy("port_code")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.expr(f"array({shares_sql}) AS profile"),
        )
    )
    return profiles.filter(F.col("arrivals") >= min_arrivals)


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a zero-based k-means `cluster`. No cluster is empty, given enough distinct profiles."""
    profiles = scratch.checkpoint(profiles)
    clusters = min(clusters, profiles.select("profile").distinct().count())
    if clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    model = KMeans(k=clusters, seed=0, tol=0.0, maxIter=300).fit(features_df)
    return refine_clusters(profiles, np.resize(model.clusterCenters(), (clusters, 12)))


def refine_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Run k-means from the given centroids until it converges with no empty clusters.

    An empty cluster is reseeded with the profile farthest from its assigned centroid. Like every
    update, this lowers the sum of squares, so the loop terminates given enough distinct profiles.
    """
    mean_profile = F.array(
        *(F.avg(F.col("profile")[month]) for month in range(centroids.shape[1]))
    )
    while True:
        distances = F.array(*map(_squared_distance, centroids.tolist()))
        nearest = F.array_position(distances, F.array_min(distances)).cast("int") - 1
        assigned = profiles.withColumn("cluster", nearest)
        cluster_means = dict(assigned.groupBy("cluster").agg(mean_profile).collect())
        if empty_clusters := set(range(len(centroids))) - set(cluster_means):
            farthest = profiles.orderBy(
                F.array_min(distances).desc(), "profile"
            ).first()
            centroids = centroids.copy()
            centroids[min(empty_clusters)] = farthest.profile
        elif np.allclose(
            centroids,
            new_centroids := np.array(
                [cluster_means[i] for i in sorted(cluster_means)]
            ),
            0,
            1e-12,
        ):
            return assigned
        else:
            centroids = new_centroids


def _squared_distance(centre: list[float]) -> Column:
    return F.expr(
        " + ".join(f"pow(profile[{i}] - {x!r}D, 2)" for i, x in enumerate(centre))
    )


def cluster_ports_by_season(
    spark: SparkSession, sources: Sources, clusters: int = 4, min_arrivals: int = 24
) -> DataFrame:
    """Cluster ports with similar seasonal arrival patterns."""
    return cluster_profiles(
        build_seasonal_profiles(read_reports(spark, sources), min_arrivals), clusters
    )
