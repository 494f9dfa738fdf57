"""Cluster issues by the time spent in each work class.

K-means is implemented with aggregations only, and all randomness comes from content hashes. The clusters therefore
do not depend on how the data is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.analytics.durations import WORK_CLASSES, compute_flow_efficiency
from sojourn.helpdesk import Helpdesk
from sojourn.runtime import materialize

PROFILE = tuple(f"{name}_log" for name in WORK_CLASSES)

Centroid = tuple[float, ...]


def _distances(centroids: list[Centroid]) -> Column:
    """Build an array column of Euclidean distances from a profile to each centroid."""
    squares = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(PROFILE, centroid)
        )
        for centroid in centroids
    )
    return F.expr(
        f"CAST(array({', '.join(f'sqrt({square})' for square in squares)}) AS ARRAY<DOUBLE>)"
    )


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: list[Centroid]
) -> DataFrame:
    nearest = F.expr("int(array_position(distances, array_min(distances)) - 1)")
    return profiles.withColumn("distances", _distances(centroids)).withColumn(
        "cluster_id", nearest
    )


def _cluster_means(
    profiles: DataFrame, centroids: list[Centroid]
) -> dict[int, Centroid]:
    """Return the mean profile of each non-empty cluster. Decimal sums keep the result independent of row order."""
    means = (
        F.avg(F.col(name).cast("decimal(18, 15)")).cast("double") for name in PROFILE
    )
    return {
        row[0]: tuple(row[1:])
        for row in _assign_nearest_centroid(profiles, centroids)
        .groupBy("cluster_id")
        .agg(*means)
        .collect()
    }


def _find_farthest_profile(
    profiles: DataFrame, centroids: list[Centroid]
) -> Centroid | None:
    """Return the profile farthest from its centroid, among clusters with more than one distinct profile."""
    profile = F.struct(*PROFILE)
    cluster_stats = (
        _assign_nearest_centroid(profiles, centroids)
        .groupBy("cluster_id")
        .agg(
            F.max(F.struct(F.array_min("distances"), *PROFILE)).alias("farthest"),
            (F.min(profile) < F.max(profile)).alias("mixed"),
        )
    )
    farthest = cluster_stats.filter("mixed").agg(F.max("farthest")).first()[0]
    return farthest and tuple(farthest[1:])


def assign_to_centroids(
    profiles: DataFrame, centroids: list[Centroid], clusters: int
) -> DataFrame:
    """Assign each materialized profile to its nearest centroid and add its distance from that cluster's mean.

    K-means can finish with too few centroids or with empty clusters. Empty clusters are dropped, and the farthest
    profile becomes a new centroid until there are ``clusters`` centroids or every distinct profile has its own.
    """
    while True:
        means = _cluster_means(profiles, centroids)
        centroids = [centroids[cluster_id] for cluster_id in sorted(means)]
        new_centroid = (
            _find_farthest_profile(profiles, centroids)
            if len(centroids) < clusters
            else None
        )
        if new_centroid is None:
            break
        centroids.append(new_centroid)

    distance = F.get(
        _distances([means[cluster_id] for cluster_id in sorted(means)]),
        F.col("cluster_id"),
    )
    return _assign_nearest_centroid(profiles, centroids).select(
        *profiles.columns, "cluster_id", distance.alias("distance")
    )


def _init_centroids(profiles: DataFrame, clusters: int, seed: int) -> list[Centroid]:
    """Sample initial centroids with k-means++, weighting profiles by squared distance to the nearest centroid."""
    centroids: list[Centroid] = []
    while len(centroids) < clusters:
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64("issue_key", F.lit(seed), F.lit(len(centroids))), 12
            )
            + 0.5
        ) / 2**52
        weighted = profiles.withColumn(
            "weight", F.array_min(_distances(centroids)) ** 2 if centroids else F.lit(1)
        )
        sampling_key = F.struct(-F.log(uniform) / F.col("weight"), *PROFILE)
        sampled = weighted.filter("weight > 0").agg(F.min(sampling_key)).first()[0]
        if sampled is None:
            break
        centroids.append(tuple(sampled[1:]))
    return centroids


def cluster_profiles(
    efficiency: DataFrame, clusters: int, seed: int = 0, tolerance: float = 5e-3
) -> DataFrame:
    """Run k-means on log-transformed hours per work class until no centroid moves by more than ``tolerance``."""
    log_hours = (
        F.log1p(F.col(f"{name}_seconds") / 3600).alias(f"{name}_log")
        for name in WORK_CLASSES
    )
    profiles = materialize(efficiency.select("issue_key", *log_hours))

    centroids, has_moved = _init_centroids(profiles, clusters, seed), True
    while has_moved:
        means = _cluster_means(profiles, centroids)
        has_moved = any(
            math.dist(centroids[cluster_id], mean) > tolerance
            for cluster_id, mean in means.items()
        )
        centroids = sorted(means.values())
    return assign_to_centroids(profiles, centroids, clusters)


def cluster_issue_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster issues by time per work class to reveal patterns such as long queue times or waiting for replies."""
    helpdesk = Helpdesk(spark, data_dir)
    return cluster_profiles(
        compute_flow_efficiency(helpdesk.stays(), helpdesk.classes), clusters, seed
    )
