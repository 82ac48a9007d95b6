"""Catalog joins and column expressions shared by reports and analytics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.functions.text import fold, concat_sorted_names
from cratebook.operators.joins import lookup_join, empty_dataframe
from cratebook.schema import ATTRIBUTES, CHART_COUNTS, METRICS, TRACK


def release_year() -> Column:
    return F.year("release_date").alias("release_year")


def is_charted() -> Column:
    """Return whether any chart count is above 0, treating nulls as 0."""
    return F.greatest(*CHART_COUNTS, F.lit(0)) > 0


def concat_artists_by_name() -> Column:
    """Concatenate each group's ``artist_name`` values, sorted ignoring case and accents."""
    return concat_sorted_names(F.col("artist_name"), order=fold("artist_name")).alias(
        "artists"
    )


def concat_artists_by_id() -> Column:
    """Concatenate each group's ``artist_name`` values in ``artist_id`` (insertion) order."""
    return concat_sorted_names(F.col("artist_name"), order=F.col("artist_id")).alias(
        "artists"
    )


def count_linked_artists() -> Column:
    """Count the artists in each group."""
    return F.count("artist_id").alias("linked_artists")


def get_tracks_with_metrics(catalog: Catalog) -> DataFrame:
    """Inner join tracks with their streaming metrics."""
    return catalog.track.join(catalog.streaming_metrics, "track_id")


def join_artist_links(catalog: Catalog, tracks: DataFrame) -> DataFrame:
    """Join ``tracks`` to every linked ``artist_id``, including ids missing from ``artist``.

    Callers aggregate by id first and join ``artist`` last, once there is one row per artist.
    """
    return lookup_join(catalog.artist_track, tracks, "track_id")


def get_links_with_artist_names(catalog: Catalog) -> DataFrame:
    """Add the artist name to each link, dropping links with no matching artist."""
    return lookup_join(catalog.artist_track, catalog.artist, "artist_id")


def compute_team_sizes(links: DataFrame) -> DataFrame:
    """Count the artist links per linked track as ``team_size``."""
    return links.groupBy("track_id").agg(F.count("*").alias("team_size"))


def track_sheet(catalog: Catalog, artists: Column | None = None) -> DataFrame:
    """Return one denormalised row per track, with nulls for missing artists, metrics or attributes.

    ``artists`` is the aggregate expression applied to a track's artists and defaults to their
    sorted names. If it is a count, a track without artists gets 0.
    """
    track_artists = get_links_with_artist_names(catalog).groupBy("track_id")
    track_artists = track_artists.agg(
        concat_artists_by_name() if artists is None else artists
    )
    return (
        catalog.track.join(track_artists, "track_id", "left")
        .fillna(0, track_artists.columns[1:])
        .join(catalog.streaming_metrics, "track_id", "left")
        .join(catalog.musical_attributes, "track_id", "left")
        .select(*TRACK.columns, *track_artists.columns[1:], *METRICS, *ATTRIBUTES)
    )


def union_catalog_tables(catalog: Catalog) -> DataFrame:
    """Union the five tables, adding ``table_name`` and filling missing columns with nulls."""
    union_df = empty_dataframe(
        df.withColumn("table_name", F.lit(name))
        for name, df in catalog.tables().items()
    )
    key_cols = ["table_name", "artist_id", "track_id"]
    return union_df.select(
        *key_cols, *(name for name in union_df.columns if name not in key_cols)
    )
