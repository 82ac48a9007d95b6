"""Collaboration history for each pair of artists who share a track."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.functions.exact import total
from cratebook.graph.teams import Network, with_teammates
from cratebook.operators.joins import lookup_join


def collaboration_pairs(catalog: Catalog) -> DataFrame:
    """Return each artist pair's shared track count, streams, and first and last release dates.

    The result has one row per collaborating pair, so it grows quadratically with team size.
    """
    artist_credits = Network.of(catalog).seats
    tracks = catalog.track.join(catalog.streaming_metrics, "track_id", "left")
    enriched = lookup_join(
        artist_credits, tracks.select("track_id", "release_date", "streams"), "track_id"
    )
    return (
        with_teammates(enriched, artist_credits, ascending=True)
        .groupBy("artist_id", "other_artist_id")
        .agg(
            F.count("*").alias("shared_tracks"),
            total("streams").alias("shared_streams"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
        )
    )
