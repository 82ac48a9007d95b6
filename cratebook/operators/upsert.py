"""Compute the inserts and updates needed to merge cleaned rows into a catalog."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.operators import normalise
from cratebook.operators.changes import Change, insert, upsert
from cratebook.operators.joins import prune_stored_rows, with_shuffle_hint
from cratebook.operators.keys import (
    KnownIds,
    assign_artist_ids,
    assign_track_ids,
    known_artists,
    get_stored_title_ids,
    with_ids,
)
from cratebook.schema import ARTIST, ARTIST_TRACK, TRACK, Table
from cratebook.workspace import run_concurrently


@dataclass(frozen=True)
class IncomingBatch:
    """The title summaries, artists and links of a load, with their catalog ids resolved."""

    titles: DataFrame
    artists: DataFrame
    links: DataFrame

    def new_tracks(self) -> DataFrame:
        return normalise.build_track_rows(self.titles.filter("is_new"))


def resolve_incoming_artists(credits: DataFrame, known_ids: KnownIds) -> DataFrame:
    """Deduplicate the artists in a credit summary and assign existing or new ids."""
    return assign_artist_ids(
        normalise.deduplicate_artists(normalise.aggregate_spellings(credits)), known_ids
    )


def build_links(credits: DataFrame, artists: DataFrame, titles: DataFrame) -> DataFrame:
    """Build one artist-track link per credit. Songs with the same title map to one track."""
    return with_ids(credits, artists, titles).select(ARTIST_TRACK.columns)


def resolve_batch_ids(
    cleaned_df: DataFrame,
    artist_ids: KnownIds,
    title_ids: KnownIds,
    measures: Iterable[Table] = normalise.MEASURE_TABLES,
) -> IncomingBatch:
    """Normalise the materialized output of ``clean_and_key_rows`` and resolve its catalog ids."""

    def resolve_titles() -> DataFrame:
        summaries = normalise.summarise_titles(cleaned_df, measures)
        return assign_track_ids(summaries, title_ids.among(cleaned_df))

    def resolve_credits_and_artists() -> tuple[DataFrame, DataFrame]:
        credits = normalise.summarise_credits(cleaned_df)
        return credits, resolve_incoming_artists(credits, artist_ids.among(credits))

    titles, (credits, artists) = run_concurrently(
        cleaned_df.sparkSession, resolve_titles, resolve_credits_and_artists
    )
    return IncomingBatch(titles, artists, build_links(credits, artists, titles))


def _upsert_outcome(is_new: Column, before: Column, after: Column) -> Column:
    matched_outcome = F.when(before.eqNullSafe(after), "unchanged").otherwise("updated")
    return F.when(is_new, "inserted").otherwise(matched_outcome).alias("outcome")


def filter_changed_rows(df: DataFrame) -> DataFrame:
    """Keep the inserted and updated rows and drop the ``outcome`` column."""
    return df.filter(F.col("outcome") != "unchanged").drop("outcome")


def _merge_artists(artists: DataFrame, stored_df: DataFrame, how: str) -> DataFrame:
    before = F.col("stored_name")
    after = F.coalesce("artist_name", "stored_name")
    joined_df = artists.join(
        stored_df.withColumnRenamed("artist_name", "stored_name"), "artist_id", how
    )
    outcome = _upsert_outcome(F.col("is_new"), before, after)
    return joined_df.select("artist_id", after.alias("artist_name"), outcome)


def upsert_artist(cleaned_df: DataFrame, artist_df: DataFrame) -> DataFrame:
    """Return the full ``artist`` table after the upsert, with an ``outcome`` for each row.

    Existing artists keep their id and are updated to the incoming spelling.
    """
    artists = resolve_incoming_artists(
        normalise.summarise_credits(cleaned_df), known_artists(artist_df)
    )
    return _merge_artists(artists, artist_df, "full")


def build_artist_changes(artists: DataFrame, catalog: Catalog) -> Change:
    """Build an upsert for the resolved artists that are new or whose spelling changed."""
    stored_df = with_shuffle_hint(
        prune_stored_rows(catalog.artist, artists, "artist_id")
    )
    merged_df = _merge_artists(artists, stored_df, "left")
    return upsert(ARTIST.name, filter_changed_rows(merged_df), ARTIST.primary_key)


def _merge_measures(
    incoming_df: DataFrame, stored_df: DataFrame, table: Table, how: str
) -> DataFrame:
    """Merge measure rows, preserving stored values (even nulls) except in the overwrite column."""
    overwrite_column = normalise.OVERWRITE_COLUMNS[table]
    is_new = F.col("old.track_id").isNull()
    values = {
        name: F.when(is_new, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}"))
        for name in table.columns
    }
    values[overwrite_column] = F.coalesce(
        f"new.{overwrite_column}", f"old.{overwrite_column}"
    )
    join_condition = F.col("new.track_id") == F.col("old.track_id")
    return (
        incoming_df.alias("new")
        .join(stored_df.alias("old"), join_condition, how)
        .select(
            *(value.alias(name) for name, value in values.items()),
            _upsert_outcome(
                is_new, F.col(f"old.{overwrite_column}"), values[overwrite_column]
            ),
        )
    )


def get_measures_for_known_titles(
    cleaned_df: DataFrame, catalog: Catalog, table: Table
) -> DataFrame:
    """Return the incoming metrics or attributes rows, skipping titles not in the catalog."""
    titles = normalise.summarise_titles(cleaned_df, [table])
    matched_df = titles.join(get_stored_title_ids(catalog.track), "title_key")
    return normalise.build_measure_rows(matched_df, table)


def upsert_measures(cleaned_df: DataFrame, catalog: Catalog, table: Table) -> DataFrame:
    """Upsert rows for existing titles and return the full table with an ``outcome`` per row."""
    incoming_df = get_measures_for_known_titles(cleaned_df, catalog, table)
    return _merge_measures(incoming_df, catalog.tables()[table.name], table, "full")


def build_measure_changes(
    incoming_df: DataFrame, catalog: Catalog, table: Table
) -> Change:
    """Build an upsert for the incoming metrics or attributes rows that are new or changed."""
    stored_df = with_shuffle_hint(
        prune_stored_rows(catalog.tables()[table.name], incoming_df, "track_id")
    )
    merged_df = _merge_measures(incoming_df, stored_df, table, "left")
    return upsert(table.name, filter_changed_rows(merged_df), table.primary_key)


def build_link_inserts(batch: IncomingBatch, catalog: Catalog) -> Change:
    """Build an insert for the incoming links that are not yet in the catalog."""
    stored_df = with_shuffle_hint(
        prune_stored_rows(catalog.artist_track, batch.titles, "track_id")
    )
    new_links = batch.links.distinct().join(
        stored_df, ARTIST_TRACK.columns, "left_anti"
    )
    return insert(ARTIST_TRACK.name, new_links)


def merge_into_catalog(batch: IncomingBatch, catalog: Catalog) -> Catalog:
    """Return the full catalog with the batch merged in. The input catalog must have no orphans.

    An existing title keeps its id, spelling, artist count and date, and any new links are added.
    """

    def merge_measure_table(table: Table) -> DataFrame:
        df = normalise.build_measure_rows(batch.titles, table)
        return _merge_measures(df, catalog.tables()[table.name], table, "full").drop(
            "outcome"
        )

    return Catalog(
        artist=_merge_artists(batch.artists, catalog.artist, "full").drop("outcome"),
        track=catalog.track.unionByName(batch.new_tracks()),
        artist_track=catalog.artist_track.unionByName(batch.links).distinct(),
        **{
            table.name: merge_measure_table(table) for table in normalise.MEASURE_TABLES
        },
    )


def build_load_changes(batch: IncomingBatch, catalog: Catalog) -> list[Change]:
    """Build the diff between the catalog and the result of ``merge_into_catalog``."""
    return [
        build_artist_changes(batch.artists, catalog),
        insert(TRACK.name, batch.new_tracks()),
        build_link_inserts(batch, catalog),
        *(
            build_measure_changes(
                normalise.build_measure_rows(batch.titles, table), catalog, table
            )
            for table in normalise.MEASURE_TABLES
        ),
    ]
