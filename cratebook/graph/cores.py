"""K-core decomposition by iterated h-indices (Montresor, De Pellegrini and Miorandi, 2013).

All joins within an iteration are shuffle joins. Broadcasts would send the artists' bounds through
the driver on every iteration, and larger networks need more iterations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.graph.teams import Network
from cratebook.operators.joins import lookup_join, with_shuffle_hint, empty_dataframe
from cratebook.operators.layout import laid_out
from cratebook.workspace import materialize, materialize_measured, scratch_scope

_EdgeLookup = Callable[[DataFrame], DataFrame]


def _compute_h_indices(
    active: DataFrame, bounds: DataFrame, lookup_edges: _EdgeLookup, network: Network
) -> DataFrame:
    """For each active artist, find the largest ``h`` such that h neighbours have a bound >= h.

    Neighbours in adjacent clans are aggregated into one histogram of bounds, excluding the
    artist's own, instead of being enumerated.
    """
    histograms = bounds.groupBy(F.col("clan").alias("other_clan"), "bound").count()
    adjacent_counts = lookup_join(
        network.alliances, with_shuffle_hint(histograms), "other_clan"
    )
    adjacent_counts = adjacent_counts.groupBy("clan", "bound").agg(
        F.sum("count").alias("partners")
    )
    clan_members = active.filter(F.isnotnull("clan"))
    clan_counts = lookup_join(
        clan_members.drop("bound"), with_shuffle_hint(adjacent_counts), "clan"
    )
    self_correction = clan_members.withColumn("partners", F.lit(-1))
    edge_counts = lookup_join(
        lookup_edges(active.select("artist_id")),
        with_shuffle_hint(
            bounds.select(F.col("artist_id").alias("other_artist_id"), "bound")
        ),
        "other_artist_id",
    ).withColumn("partners", F.lit(1))

    # Each window partition has only one row per distinct bound among an artist's neighbours.
    by_bound_desc = Window.partitionBy("artist_id").orderBy(F.desc("bound"))
    return (
        empty_dataframe(
            [edge_counts, clan_counts, self_correction]
            if network.has_clans
            else [edge_counts]
        )
        .groupBy("artist_id", "bound")
        .agg(F.sum("partners").alias("partners"))
        .withColumn("h", F.least("bound", F.sum("partners").over(by_bound_desc)))
        .groupBy("artist_id")
        .agg(F.max("h").alias("h"))
    )


def _find_affected_artists(
    bounds: DataFrame, lookup_edges: _EdgeLookup, network: Network
) -> DataFrame:
    """Return artists with a neighbour whose bound was just ``lowered`` below their own."""
    lowered = bounds.filter("lowered")
    edge_minimums = (
        lookup_edges(lowered.select("artist_id", "bound"))
        .groupBy("other_artist_id")
        .min("bound")
    )
    clan_bounds = lowered.groupBy(F.col("clan").alias("other_clan")).agg(
        F.min("bound").alias("bound")
    )
    adjacent_bounds = lookup_join(
        network.alliances, with_shuffle_hint(clan_bounds), "other_clan"
    )
    adjacent_minimums = adjacent_bounds.groupBy("clan").min("bound")
    joined = bounds.join(
        with_shuffle_hint(edge_minimums.toDF("artist_id", "of_tie")),
        "artist_id",
        "left",
    )
    joined = lookup_join(
        joined,
        with_shuffle_hint(adjacent_minimums.toDF("clan", "of_ally")),
        "clan",
        "left",
    )
    return joined.filter("least(of_tie, of_ally) < bound")


def collaboration_core(catalog: Catalog) -> DataFrame:
    """Return every artist's number of ``collaborators`` and ``core_number``.

    The core number is the largest k for which the artist is in a subgraph of minimum degree k.
    The number of collaborators is an upper bound, which is lowered until it is exact. Each
    iteration recomputes only the artists affected by the previous one.
    """
    with scratch_scope(catalog.spark) as keep:
        network = Network.of(catalog)
        edges = materialize(network.ties().select("artist_id", "other_artist_id"))
        members = network.members(edges).select(
            "artist_id", "clan", "team_size", "collaborators"
        )
        active = bounds = materialize(
            members.withColumn("bound", F.col("collaborators"))
        )
        with laid_out(edges, "artist_id") as lookup_edges:
            while True:
                # A team of m artists forms an (m - 1)-core, so a bound below m is final.
                h_indices = _compute_h_indices(
                    active.filter("bound >= team_size"), bounds, lookup_edges, network
                )
                updated = bounds.join(
                    with_shuffle_hint(h_indices), "artist_id", "left"
                ).withColumns(
                    {
                        "lowered": F.col("h") < F.col("bound"),
                        "bound": F.least("bound", "h"),
                    }
                )
                bounds, metrics = materialize_measured(
                    updated.drop("h"), n=F.count_if("lowered")
                )
                if not metrics["n"]:
                    break
                active = _find_affected_artists(bounds, lookup_edges, network)
        return keep(
            catalog.artist.join(with_shuffle_hint(bounds), "artist_id", "left")
            .select("artist_id", "collaborators", F.col("bound").alias("core_number"))
            .fillna(0)
        )
