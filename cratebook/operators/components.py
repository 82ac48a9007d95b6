"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize, materialize_measured, scratch_scope

# Arrow batches buffered per task: one million edges at Spark's default batch size.
BATCHES_AT_ONCE = 100


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    distinct_df = (
        edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    materialized_df, metrics = materialize_measured(distinct_df, edges=F.count("*"))
    return materialized_df, metrics["edges"]


def find_min_connected_nodes(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return each node's minimum reachable node, given a (2, n) array of zero-based endpoints."""
    leader = np.arange(n_nodes)
    while (leader[edges[0]] != leader[edges[1]]).any():
        np.minimum.at(leader, leader[edges].max(axis=0), leader[edges].min(axis=0))
        while (leader != leader[leader]).any():
            leader = leader[leader]
    return leader


def _propose_partition_leaders(drawn: DataFrame) -> DataFrame:
    """Propose as each node's leader the lowest-hash node reachable through task-local edges."""

    def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_AT_ONCE):
            endpoints, hashes = np.split(
                np.concatenate(pa.Table.from_batches(chunk).columns), 2
            )
            # The hash is a permutation of the 64-bit integers, so it uniquely identifies a node.
            hashes, first_idx, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            leader = find_min_connected_nodes(len(hashes), inverse.reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[leader], "lot": hashes[leader]}
            )

    return drawn.mapInArrow(propose_leaders, "node bigint, leader bigint, lot bigint")


def _propose_neighbour_leaders(drawn: DataFrame) -> DataFrame:
    """Propose each edge's lower-hash endpoint as the leader of both endpoints."""
    return drawn.selectExpr(
        "explode(array(node, other)) AS node",
        "if(node_lot < other_lot, node, other) AS leader",
        "least(node_lot, other_lot) AS lot",
    )


def _elect_leaders(edges: DataFrame, seed: int, follow_chains: bool) -> DataFrame:
    """Select the candidate leader with the lowest seeded hash (``lot``) for each node."""
    hashes = (
        F.xxhash64(F.lit(str(seed)), name).alias(f"{name}_lot")
        for name in edges.columns
    )
    candidates = (
        _propose_partition_leaders if follow_chains else _propose_neighbour_leaders
    )(edges.select("*", *hashes))
    return candidates.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))


def _replace_with_leaders(
    rows: DataFrame, column: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    leader_lookup = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("target")
    )
    joined_df = lookup_join(rows, leader_lookup, column, "left")
    return joined_df.withColumn(column, F.coalesce("target", column)).drop("target")


def connected_components(edges: DataFrame, follow_chains: bool = True) -> DataFrame:
    """Label each node in the ``node, other`` edge list with the minimum id in its ``component``.

    Each iteration contracts nodes into randomly chosen leaders, shrinking any graph by a constant
    factor, so even a long path converges in a logarithmic number of iterations. Nodes with only
    self-loops are excluded. With ``follow_chains``, tasks also contract paths in their local
    edges, which saves iterations; without it, no Python runs on the executors.
    """
    with scratch_scope(edges.sparkSession) as keep:
        edges, n_edges = _distinct_edges(edges)
        contractions = []
        while n_edges or not contractions:
            leaders = materialize(
                _elect_leaders(edges, len(contractions), follow_chains)
            )
            contractions.append(leaders)
            contracted_df = _replace_with_leaders(
                _replace_with_leaders(edges, "node", leaders), "other", leaders
            )
            edges, n_edges = _distinct_edges(contracted_df)

        roots = contractions.pop()
        while contractions:
            roots = materialize(
                _replace_with_leaders(contractions.pop(), "leader", roots)
            )
        component_ids = roots.groupBy("leader").agg(F.min("node").alias("component"))
        return keep(
            lookup_join(roots, component_ids, "leader").select("node", "component")
        )
