"""Connected components and shortest-path distances in the collaboration network."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.graph.teams import Network, collaborator_counts
from cratebook.operators.components import connected_components
from cratebook.operators.joins import lookup_join, empty_dataframe
from cratebook.operators.layout import laid_out
from cratebook.workspace import materialize, materialize_measured, scratch_scope


def label_groups(artists: DataFrame, members: DataFrame, prefix: str) -> DataFrame:
    """Label every artist with ``<prefix>_id``, the lowest id in their group, and ``<prefix>_size``.

    ``members`` maps ``artist_id`` to ``group``. Artists missing from it form singleton groups.
    """
    groups = members.groupBy("group").agg(
        F.min("artist_id").alias("lowest"), F.count("*").alias("n")
    )
    return artists.join(
        lookup_join(members, groups, "group"), "artist_id", "left"
    ).select(
        "artist_id",
        F.coalesce("lowest", "artist_id").alias(f"{prefix}_id"),
        F.coalesce("n", F.lit(1)).alias(f"{prefix}_size"),
    )


def collaboration_components(catalog: Catalog) -> DataFrame:
    """Return every artist with the id and size of their connected component."""
    artist_credits = Network.of(catalog).seats
    # Linking each artist to one team member gives the same connectivity as linking all pairs.
    representatives = artist_credits.groupBy("track_id").agg(
        F.min("artist_id").alias("other")
    )
    edges = lookup_join(artist_credits, representatives, "track_id").withColumnRenamed(
        "artist_id", "node"
    )
    members = connected_components(edges).toDF("artist_id", "group")
    return label_groups(catalog.artist, members, "component")


def _find_most_connected_artist(artists: DataFrame, network: Network) -> DataFrame:
    counts = artists.join(collaborator_counts(network), "artist_id", "left")
    return counts.orderBy(F.desc_nulls_last("collaborators"), "artist_id").limit(1)


def _expand_frontier(
    levels: list[DataFrame], lookup_by_artist: Callable, lookup_by_track: Callable
) -> DataFrame:
    """Return the next BFS level. Already visited neighbours can only be in the last two levels."""
    tracks = lookup_by_artist(levels[-1].select("artist_id")).groupBy("track_id")
    return (
        lookup_by_track(tracks.agg(F.min("artist_id").alias("via_artist_id")))
        .groupBy("artist_id")
        .agg(
            F.lit(len(levels)).alias("hops"),
            F.min("via_artist_id").alias("via_artist_id"),
        )
        .join(empty_dataframe(levels[-2:]), "artist_id", "left_anti")
    )


def collaboration_distance(catalog: Catalog, source_id: int | None = None) -> DataFrame:
    """Return every artist's distance in ``hops`` from a source artist, by breadth-first search.

    The source defaults to the artist with the most collaborators. ``via_artist_id`` is the lowest
    id among the neighbours one hop closer. Both columns are null for unreachable artists.
    """
    with scratch_scope(catalog.spark) as keep:
        network = Network.of(catalog)
        if source_id is None:
            source = _find_most_connected_artist(catalog.artist, network)
        else:
            source = catalog.artist.filter(F.col("artist_id") == source_id)
        null_predecessor = F.lit(None).cast("bigint").alias("via_artist_id")
        levels = [
            materialize(
                source.select("artist_id", F.lit(0).alias("hops"), null_predecessor)
            )
        ]
        edges = network.seats.drop("team_size")
        with laid_out(edges, "artist_id") as lookup_by_artist, laid_out(
            edges, "track_id"
        ) as lookup_by_track:
            while True:
                reached = _expand_frontier(levels, lookup_by_artist, lookup_by_track)
                frontier, metrics = materialize_measured(reached, n=F.count("*"))
                if not metrics["n"]:
                    break
                levels.append(frontier)
        all_artists = catalog.artist.select("artist_id")
        return keep(all_artists.join(empty_dataframe(levels), "artist_id", "left"))
