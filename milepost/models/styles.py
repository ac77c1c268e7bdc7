"""Cluster vehicles into driving styles by speed and lane usage."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.models.learning import to_feature_vector
from milepost.schema import ENTRY_LANE, EXIT_LANE
from milepost.sources import storage

DRIVING_FEATURES = ("mean_speed", "lane1_share", "lane3_share")


def compute_driving_features(positions: DataFrame, min_reports: int = 10) -> DataFrame:
    """Compute each vehicle's mean speed and lane usage while moving in the travel lanes.

    Vehicles with fewer than ``min_reports`` qualifying reports are excluded.
    """
    lane = F.col("lane")
    return (
        positions.filter(
            (lane > ENTRY_LANE) & (lane < EXIT_LANE) & (F.col("speed") > 0)
        )
        .groupBy("vid")
        .agg(
            F.count("*").alias("n_reports"),
            F.avg("speed").alias("mean_speed"),
            F.avg((lane == 1).cast("int")).alias("lane1_share"),
            F.avg((lane == 3).cast("int")).alias("lane3_share"),
        )
        .filter(F.col("n_reports") >= min_reports)
        .drop("n_reports")
    )


def assign_profiles(vehicles: DataFrame, n_profiles: int = 3) -> DataFrame:
    """Add a ``profile`` using k-means on standardized ``DRIVING_FEATURES``; 0 is the slowest."""
    vehicles = storage.materialize(vehicles, "driving-habits")
    feature_stats = vehicles.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in DRIVING_FEATURES]
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(DRIVING_FEATURES, feature_stats)
        if stddev
    ]
    if not z_scores:
        return vehicles.withColumn("profile", F.lit(0))

    vectorized = vehicles.select("*", to_feature_vector(z_scores))
    k_means = KMeans(
        k=n_profiles, predictionCol="cluster", seed=0, maxIter=100, tol=0.005
    )
    clustered = k_means.fit(vectorized).transform(vectorized)
    cluster_speeds = (
        clustered.groupBy("cluster").agg(F.avg("mean_speed").alias("speed")).collect()
    )
    clusters_by_speed = [
        row.cluster for row in sorted(cluster_speeds, key=lambda row: row.speed)
    ]
    profile = F.array_position(F.lit(clusters_by_speed), F.col("cluster")) - 1
    return clustered.select(*vehicles.columns, profile.cast("int").alias("profile"))
