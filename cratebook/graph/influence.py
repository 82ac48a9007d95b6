"""Weighted PageRank of artists, computed on the artist-track graph without generating pairs."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.graph.teams import Network
from cratebook.operators.layout import laid_out
from cratebook.workspace import materialize_measured, scratch_scope

DAMPING = 0.85


def _chebyshev_weights() -> Iterator[float]:
    """Yield Chebyshev acceleration weights, which need a third of the steps of power iteration."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - DAMPING**2 * weight / 4)
        yield weight


def _propagate_scores(
    scores: DataFrame, lookup_by_artist: Callable, lookup_by_track: Callable
) -> DataFrame:
    """Run one PageRank iteration on the ``guess`` column and add the result as ``influence``.

    Each artist contributes equally to each of their tracks, then receives those tracks' totals
    minus their own contributions.
    """
    contributions = scores.select(
        "artist_id", (F.col("guess") / F.col("strength")).alias("offer")
    )
    track_totals = (
        lookup_by_artist(contributions)
        .groupBy("track_id")
        .agg(F.sum("offer").alias("pool"))
    )
    artist_totals = (
        lookup_by_track(track_totals)
        .groupBy("artist_id")
        .agg(F.sum("pool").alias("pools"), F.count("*").alias("tracks"))
    )
    received = F.col("pools") - F.col("tracks") * F.col("guess") / F.col("strength")
    return artist_totals.join(scores, "artist_id").withColumn(
        "influence", (1 - DAMPING) + DAMPING * received
    )


def _iterate_until_converged(
    scores: DataFrame, tolerance: float, *lookups: Callable
) -> DataFrame:
    for weight in _chebyshev_weights():
        scores, metrics = materialize_measured(
            _propagate_scores(scores, *lookups),
            moved=F.max(F.abs(F.col("influence") - F.col("guess"))),
        )
        if (metrics["moved"] or 0.0) <= tolerance * (1 - DAMPING):
            return scores.select("artist_id", "strength", "influence")
        next_estimate = F.col("earlier") + weight * (
            F.col("influence") - F.col("earlier")
        )
        scores = scores.select(
            "artist_id",
            "strength",
            next_estimate.alias("guess"),
            F.col("guess").alias("earlier"),
        )


def artist_influence(catalog: Catalog, tolerance: float = 0.009) -> DataFrame:
    """Return the ``strength`` and PageRank ``influence`` of each artist with a collaborator.

    Scores have a mean of 1, and edges are weighted by the number of shared tracks. Iteration stops
    when no score changes by more than ``tolerance * (1 - DAMPING)``, which guarantees that every
    score is within the relative ``tolerance`` of the exact solution.
    """
    with scratch_scope(catalog.spark) as keep:
        network = Network.of(catalog)
        scores, metrics = materialize_measured(
            network.strengths(), mean=F.avg("strength")
        )
        initial_score = (1 - DAMPING) + DAMPING * F.col("strength") / (
            metrics["mean"] or 1.0
        )
        scores = scores.withColumns({"guess": initial_score, "earlier": initial_score})
        edges = network.seats.drop("team_size")
        with laid_out(edges, "artist_id") as lookup_by_artist, laid_out(
            edges, "track_id"
        ) as lookup_by_track:
            return keep(
                _iterate_until_converged(
                    scores, tolerance, lookup_by_artist, lookup_by_track
                )
            )
