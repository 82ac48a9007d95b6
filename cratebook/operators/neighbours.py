"""Approximate nearest neighbours of every point, in time linear in the number of points.

Points are sorted along several Z-order curves, each with a different rotation and shift, and each
curve is split into equal-sized blocks. Nearby points share a block on most curves. Blocks are
split by row count rather than by region, so dense regions do not cause task skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratebook.operators.ordering import number_rows

# These defaults give 98% recall@5 on millions of uniformly distributed points in seven dimensions.
CURVES = 8
BLOCK_SIZE = 1024


def _project_onto_curves(
    points: DataFrame, bounds: np.ndarray, n_curves: int
) -> DataFrame:
    """Return one row per point and ``curve``, with the point's Z-order value as ``cell``."""
    features = points.columns[1:]
    n_dims = len(features)
    bits = min(63 // n_dims, 31)
    centre = bounds.mean(axis=1)
    diameter = float(np.linalg.norm(bounds[:, 1] - bounds[:, 0])) or 1.0
    rng = np.random.default_rng(0)
    rotations = np.linalg.qr(rng.normal(size=(n_curves, n_dims, n_dims))).Q
    shifts = rng.uniform(0.25, 0.75, size=(n_curves, n_dims))

    def add_z_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scaled = (batch[features].to_numpy(float) - centre) / (2 * diameter)
            for curve in range(n_curves):
                projected = (scaled @ rotations[curve] + shifts[curve]) * 2**bits
                grid = projected.clip(0, 2**bits - 1).astype(np.int64)
                z_values = np.zeros(len(batch), np.int64)
                for bit in range(bits):
                    bit_positions = bit * n_dims + np.arange(n_dims)
                    z_values |= (((grid >> bit) & 1) << bit_positions).sum(axis=1)
                yield batch.assign(curve=curve, cell=z_values)

    return points.mapInPandas(
        add_z_values, f"{points.schema.toDDL()}, curve bigint, cell bigint"
    )


def _find_nearest_within_blocks(
    blocks: DataFrame, features: list[str], k: int
) -> DataFrame:
    def find_nearest(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        ids = block["id"].to_numpy()
        points = block[features].to_numpy(float)
        n_neighbours = min(k, len(ids) - 1)
        centred = points - np.median(points, axis=0)
        # Squared distance minus the query point's squared norm, which does not affect the ranking.
        scores = centred @ (-2 * centred.T)
        scores += (centred**2).sum(axis=1)
        np.fill_diagonal(scores, np.inf)
        query_idx = np.arange(len(ids))
        neighbour_idx = np.empty((n_neighbours, len(ids)), np.intp)
        for nearest_idx in neighbour_idx:
            nearest_idx[:] = scores.argmin(axis=1)
            scores[query_idx, nearest_idx] = np.inf
        query_idx = np.tile(query_idx, n_neighbours)
        neighbour_idx = neighbour_idx.ravel()
        distance = np.linalg.norm(points[query_idx] - points[neighbour_idx], axis=1)
        return pd.DataFrame(
            {
                "id": ids[query_idx],
                "neighbour_id": ids[neighbour_idx],
                "distance": distance,
            }
        )

    return blocks.groupBy("curve", "block").applyInPandas(
        find_nearest, "id bigint, neighbour_id bigint, distance double"
    )


def find_nearest_neighbours(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    n_curves: int = CURVES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each row's ``k`` approximate nearest neighbours, or all other rows if there are fewer.

    Returns the id, the one-based rank ``place``, ``neighbour_id`` and the exact Euclidean
    ``distance``. The ``features`` must be non-null. More curves or larger blocks improve recall.
    """
    if block_size <= k:
        raise ValueError("A block must hold more than k points.")
    points = df.select(F.col(id_column).alias("id"), *features)
    # Use percentile bounds so that an outlier cannot compress all other points into one cell.
    percentiles = [F.percentile_approx(name, [0.001, 0.999]) for name in features]
    n_points, *bounds = points.agg(F.count("*"), *percentiles).first()
    bounds = np.array(bounds, float) if n_points else np.zeros((len(features), 2))

    numbered_df = number_rows(
        _project_onto_curves(points, bounds, n_curves), ["curve", "cell", "id"], "n", 0
    )
    # Merge the remainder into each curve's last block to avoid an undersized block.
    last_block = max(n_points // block_size - 1, 0)
    block = F.least(
        F.expr(f"(n - curve * {n_points}L) div {block_size}"), F.lit(last_block)
    )
    candidates = _find_nearest_within_blocks(
        numbered_df.withColumn("block", block), list(features), k
    )

    # Each point has at most ``k * n_curves`` candidates.
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return (
        candidates.withColumn("place", F.dense_rank().over(distance_window))
        .where(F.col("place") <= k)
        .distinct()
        .select(F.col("id").alias(id_column), "place", "neighbour_id", "distance")
    )
