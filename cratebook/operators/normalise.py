"""Deduplicate cleaned rows to one row per title and one per artist.

The result is equivalent to loading rows sequentially in ``src_row`` order. Values are wrapped in
structs with their source position as the first field, so ``min`` selects the first and ``max`` the
last. Partial aggregation before the shuffle handles skewed titles and names. Summaries can be
merged in any order, which lets the streaming jobs reuse them.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.functions.text import fold
from cratebook.operators.cleaning import clean_tracks, conform_columns, split_artists
from cratebook.operators.rejects import (
    attributes_refusal,
    is_loadable,
    metrics_refusal,
    too_long,
)
from cratebook.schema import MUSICAL_ATTRIBUTES, STREAMING_METRICS, TRACK, Table

# The only column in each table that later rows overwrite. All others keep their first value.
OVERWRITE_COLUMNS = {STREAMING_METRICS: "streams", MUSICAL_ATTRIBUTES: "bpm"}
MEASURE_TABLES = tuple(OVERWRITE_COLUMNS)
_REJECT_RULES = {
    STREAMING_METRICS: metrics_refusal,
    MUSICAL_ATTRIBUTES: attributes_refusal,
}


def title_key() -> Column:
    """Return a track's natural key: its case- and accent-folded title, regardless of artist."""
    return fold("track_name").alias("title_key")


def artist_key() -> Column:
    """Return an artist's natural key: the case- and accent-folded name."""
    return fold("artist_name").alias("artist_key")


def clean_and_key_rows(df: DataFrame) -> DataFrame:
    """Clean raw rows and add the ``title_key`` required by the summary functions."""
    return clean_tracks(conform_columns(df)).withColumn("title_key", title_key())


def _preserved_columns(table: Table) -> list[str]:
    return [name for name in table.value_columns if name != OVERWRITE_COLUMNS[table]]


def summarise_titles(
    cleaned_df: DataFrame, measures: Iterable[Table] = MEASURE_TABLES
) -> DataFrame:
    """Aggregate loadable rows by ``title_key`` for ``track`` and the ``measures`` tables.

    ``first_<table>`` holds the preserved values from the table's first valid row, and
    ``last_<table>`` the overwrite value from its last. Both are null if it has no valid rows.
    """
    return merge_title_summaries(to_title_summaries(cleaned_df, measures))


def to_title_summaries(
    cleaned_df: DataFrame, measures: Iterable[Table] = MEASURE_TABLES
) -> DataFrame:
    """Convert each loadable row to a title summary that can be merged with others."""
    summary_columns = {"first_track": F.struct("src_row", *TRACK.value_columns)}
    for table in measures:
        is_valid = _REJECT_RULES[table]().isNull()
        for prefix, columns in (
            ("first", _preserved_columns(table)),
            ("last", [OVERWRITE_COLUMNS[table]]),
        ):
            summary_columns[f"{prefix}_{table.name}"] = F.when(
                is_valid, F.struct("src_row", *columns)
            )
    loadable_df = cleaned_df.filter(is_loadable()).withColumns(summary_columns)
    return loadable_df.select("title_key", *summary_columns)


def merge_title_summaries(titles: DataFrame) -> DataFrame:
    """Merge summaries by title, taking the max of ``last_*`` columns and the min of all others."""
    return titles.groupBy("title_key").agg(
        *(
            (F.max(name) if name.startswith("last_") else F.min(name)).alias(name)
            for name in titles.columns
            if name != "title_key"
        )
    )


def build_track_rows(titles: DataFrame) -> DataFrame:
    """Build ``track`` rows from title summaries with an assigned ``track_id``."""
    return titles.select(
        "track_id",
        "first_track.track_name",
        F.col("first_track.artist_count").cast("int").alias("artist_count"),
        "first_track.release_date",
    )


def build_measure_rows(titles: DataFrame, table: Table) -> DataFrame:
    """Build metrics or attributes rows from title summaries with an assigned ``track_id``."""
    first = F.col(f"first_{table.name}")
    last = F.col(f"last_{table.name}")
    values = [
        (last if name == OVERWRITE_COLUMNS[table] else first)[name].alias(name)
        for name in table.value_columns
    ]
    return titles.filter(first.isNotNull()).select("track_id", *values)


def summarise_credits(cleaned_df: DataFrame) -> DataFrame:
    """Return ``artist_key, artist_name, title_key, first_seen`` for each credit.

    Duplicates are left to the downstream aggregation by spelling or link, which saves a shuffle.
    Artists from rejected rows are still stored but not linked: their ``title_key`` is null.
    """
    keyed_df = cleaned_df.select(
        "src_row",
        "artist_names",
        F.when(is_loadable(), F.col("title_key")).alias("title_key"),
    )
    first_seen = F.struct("src_row", "pos").alias("first_seen")
    return (
        split_artists(keyed_df)
        .filter(~too_long("artist_name"))
        .select(artist_key(), "artist_name", "title_key", first_seen)
    )


def aggregate_spellings(credits: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``artist_key, artist_name, first_seen`` and any ``aggregates`` per exact spelling."""
    first_seen = F.min("first_seen").alias("first_seen")
    return (
        credits.groupBy("artist_name")
        .agg(first_seen, *aggregates)
        .select(artist_key(), "*")
    )


def deduplicate_artists(spellings: DataFrame) -> DataFrame:
    """Return one row per artist: ``artist_key, artist_name, first_seen``.

    A spelling overwrites the stored name only on its first occurrence, so the spelling with the
    latest ``first_seen`` is kept.
    """
    return spellings.groupBy("artist_key").agg(
        F.max_by("artist_name", "first_seen").alias("artist_name"),
        F.min("first_seen").alias("first_seen"),
    )
