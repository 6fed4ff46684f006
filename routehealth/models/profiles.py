"""Clustering and anomaly detection on cable modem signal profiles."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.models import UNBOUNDED_MAX_ITER
from routehealth.operators.modems import (
    RX,
    SNR,
    TX,
    get_latest_polls,
    deduplicate_polls,
)
from routehealth.scratch import materialize_with_metrics

PROFILE_COLUMNS = (SNR, TX, RX, "cm_icfr", "pre_eq_tap_9", "pre_eq_tap_10")


def cluster_profiles(
    valid_polls: DataFrame, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster modems with k-means on the standardised profile of their latest poll.

    Modems with an incomplete profile are dropped. ``distance`` is the Euclidean distance to
    the cluster centroid.
    """
    modems, stats = materialize_with_metrics(
        get_latest_polls(valid_polls, PROFILE_COLUMNS).dropna(),
        means=F.array(*map(F.avg, PROFILE_COLUMNS)),
        spreads=F.array(*map(F.stddev_pop, PROFILE_COLUMNS)),
    )
    standardised = modems.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(
                PROFILE_COLUMNS, stats["means"], stats["spreads"]
            )
        }
    )
    clustered = _assign_clusters(standardised, clusters, seed)
    # One row per cluster, so this is small enough to broadcast.
    centroids = clustered.groupBy("cluster").agg(
        F.array(*map(F.avg, PROFILE_COLUMNS)).alias("centre")
    )
    offsets = [
        F.col(name) - F.get("centre", index)
        for index, name in enumerate(PROFILE_COLUMNS)
    ]
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "equip_addr", "cluster", F.sqrt(_squared_norm(offsets)).alias("distance")
    )


def score_anomalies(valid_polls: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Score each complete poll by its squared Mahalanobis distance from the fleet mean.

    ``ridge`` is added to the diagonal of the covariance matrix, which keeps it invertible
    when a feature is constant.
    """
    covariances = [F.covar_pop(x, y) for x in PROFILE_COLUMNS for y in PROFILE_COLUMNS]
    complete_polls, stats = materialize_with_metrics(
        deduplicate_polls(valid_polls, PROFILE_COLUMNS).dropna(),
        polls=F.count("*"),
        means=F.array(*map(F.avg, PROFILE_COLUMNS)),
        covariances=F.array(*covariances),
    )
    if not stats["polls"]:
        return complete_polls.selectExpr("equip_addr", "polled_at", "0d as score")
    num_features = len(PROFILE_COLUMNS)
    covariance_matrix = np.reshape(
        list(stats["covariances"]), (num_features, num_features)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance_matrix)
    whitening_matrix = (eigenvectors / np.sqrt(eigenvalues.clip(min=0) + ridge)).T
    centred = [
        F.col(name) - mean for name, mean in zip(PROFILE_COLUMNS, stats["means"])
    ]
    whitened = [
        sum(offset * weight for offset, weight in zip(centred, weights))
        for weights in whitening_matrix.tolist()
    ]
    return complete_polls.select(
        "equip_addr", "polled_at", _squared_norm(whitened).alias("score")
    )


def _assign_clusters(points: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add a ``cluster`` column.

    With at most ``clusters`` distinct profiles, k-means is skipped and each gets its own cluster.
    """
    profile = F.array(*PROFILE_COLUMNS)
    distinct_profiles = [
        row[0] for row in points.select(profile).distinct().take(clusters + 1)
    ]
    if len(distinct_profiles) <= clusters:
        position = F.array_position(
            F.lit(sorted(distinct_profiles)).cast("array<array<double>>"), profile
        )
        return points.withColumn("cluster", position.cast("int") - 1)
    features_df = points.withColumn("features", array_to_vector(profile))
    kmeans = KMeans(
        k=clusters, seed=seed, initSteps=clusters, maxIter=UNBOUNDED_MAX_ITER
    )
    return (
        kmeans.setSolver("row")
        .setPredictionCol("cluster")
        .fit(features_df)
        .transform(features_df)
    )


def _squared_norm(vector: list[Column]) -> Column:
    return sum(F.pow(component, 2) for component in vector)
