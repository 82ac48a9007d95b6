"""Nearest neighbours, k-means and PCA on audio features. Orphaned attribute rows are included."""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.operators.neighbours import find_nearest_neighbours
from cratebook.schema import PERCENTAGES, SOUND_FEATURES

# Splitting each of these three features at its mean gives the eight initial k-means clusters.
STYLE_AXES = ("danceability", "acousticness", "instrumentalness")


def similar_tracks(catalog: Catalog, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours of each track that has all seven audio percentages."""
    points = catalog.musical_attributes.dropna(subset=list(PERCENTAGES))
    return find_nearest_neighbours(points, "track_id", PERCENTAGES, k)


def _squared_distances(centroids: dict[int, list[float]]) -> Column:
    """Return an array of squared distances to each centroid, with null for empty clusters."""

    def build_distance_sql(centroid: list[float] | None) -> str:
        diffs = [
            f"({name} - ({coord!r}D))"
            for name, coord in zip(PERCENTAGES, centroid or [])
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs) or "double(NULL)"

    distances = (
        build_distance_sql(centroids.get(i)) for i in range(2 ** len(STYLE_AXES))
    )
    return F.expr(f"array({', '.join(distances)})")


def sound_clusters(catalog: Catalog, max_misplaced: float = 0.02) -> DataFrame:
    """Cluster tracks into eight styles with k-means, returning ``track_id, cluster_no, distance``.

    Lloyd's algorithm is initialised from the ``STYLE_AXES`` split rather than random centroids, so
    the result is deterministic and never worse than that split. It stops once the fraction of
    tracks that are closer to another cluster's centroid is at most ``max_misplaced``.
    """
    points = catalog.musical_attributes.select("track_id", *PERCENTAGES).dropna()
    means = points.agg(*map(F.avg, STYLE_AXES)).first()
    above_mean = [
        (F.col(name) > F.lit(mean)).cast("int") for name, mean in zip(STYLE_AXES, means)
    ]
    assigned = points.withColumn(
        "cluster_no", above_mean[0] * 4 + above_mean[1] * 2 + above_mean[2]
    )
    centroid = F.array(*map(F.avg, PERCENTAGES)).alias("centre")
    centroids = dict(assigned.groupBy("cluster_no").agg(centroid).collect())

    nearest = (F.array_position("squares", F.array_min("squares")) - 1).cast("int")
    assigned_sq_distance = F.col("squares")[F.col("cluster_no")]
    while True:
        sq_distances = _squared_distances(centroids)
        with_distances = assigned.withColumn("squares", sq_distances)
        clusters = (
            with_distances.groupBy(nearest.alias("nearest"))
            .agg(
                centroid,
                F.count("*").alias("tracks"),
                F.count_if(assigned_sq_distance > F.array_min("squares")).alias(
                    "arrived"
                ),
            )
            .collect()
        )
        if sum(c.arrived for c in clusters) <= max_misplaced * sum(
            c.tracks for c in clusters
        ):
            return with_distances.select(
                "track_id", "cluster_no", F.sqrt(assigned_sq_distance).alias("distance")
            )
        assigned = points.withColumn("squares", sq_distances).withColumn(
            "cluster_no", nearest
        )
        centroids = {cluster.nearest: cluster.centre for cluster in clusters}


def sound_map(catalog: Catalog, axes: int = 2) -> DataFrame:
    """Run PCA on standardised tempo and audio percentages, returning ``track_id, axis_1, ...``.

    Each component's largest-magnitude loading is made positive, so that signs are deterministic.
    """
    points = catalog.musical_attributes.select("track_id", *SOUND_FEATURES).dropna()
    upper_triangle = np.triu_indices(len(SOUND_FEATURES))
    means, covariances = points.agg(
        F.array(*map(F.avg, SOUND_FEATURES)),
        F.array(
            *(
                F.covar_samp(SOUND_FEATURES[i], SOUND_FEATURES[j])
                for i, j in zip(*upper_triangle)
            )
        ),
    ).first()

    covariance = np.zeros((len(SOUND_FEATURES),) * 2)
    covariance[upper_triangle] = [value or 0.0 for value in covariances]
    stddev = np.sqrt(covariance.diagonal())
    scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    components = np.linalg.eigh(
        covariance * np.outer(scale, scale), "U"
    ).eigenvectors.T[::-1]

    centred = [F.col(name) - (mean or 0.0) for name, mean in zip(SOUND_FEATURES, means)]

    def project_onto(component: np.ndarray) -> Column:
        weights = component * np.sign(component[np.abs(component).argmax()]) * scale
        return reduce(
            add, (value * weight for value, weight in zip(centred, weights.tolist()))
        )

    return points.select(
        "track_id",
        *(project_onto(components[i]).alias(f"axis_{i + 1}") for i in range(axes)),
    )
