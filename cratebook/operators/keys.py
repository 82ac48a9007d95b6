"""Look up surrogate keys for existing artists and titles, and assign keys to new ones."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.operators.joins import lookup_join, prune_stored_rows, with_shuffle_hint
from cratebook.operators.normalise import artist_key, title_key
from cratebook.operators.ordering import number_rows
from cratebook.workspace import materialize


class KnownIds(NamedTuple):
    """A lookup from normalised natural key to surrogate id, and the highest id in use, if any."""

    ids: DataFrame
    highest: int | None

    def among(self, batch: DataFrame) -> "KnownIds":
        """Prune the lookup for a join to the batch's summaries. Unmatched keys may remain."""
        return self._replace(
            ids=with_shuffle_hint(
                prune_stored_rows(self.ids, batch, self.ids.columns[0])
            )
        )

    def highest_with(self, new_df: DataFrame) -> int | None:
        """Return the highest id after assigning ids to the rows in ``new_df``."""
        n_new = new_df.count()
        return (self.highest or 0) + n_new if n_new else self.highest


def get_stored_title_ids(track: DataFrame) -> DataFrame:
    """Return ``title_key, track_id``, using the oldest (lowest) id for duplicate titles."""
    return track.groupBy(title_key()).agg(F.min("track_id").alias("track_id"))


def get_stored_artist_ids(artist: DataFrame) -> DataFrame:
    """Return ``artist_key, artist_id``, using the oldest (lowest) id for duplicate names."""
    return artist.groupBy(artist_key()).agg(F.min("artist_id").alias("artist_id"))


def known_titles(track: DataFrame) -> KnownIds:
    return KnownIds(
        get_stored_title_ids(track), track.agg(F.max("track_id")).first()[0]
    )


def known_artists(artist: DataFrame) -> KnownIds:
    return KnownIds(
        get_stored_artist_ids(artist), artist.agg(F.max("artist_id")).first()[0]
    )


def assign_surrogate_keys(
    entities: DataFrame, known: KnownIds, order: Column
) -> DataFrame:
    """Add each entity's id and ``is_new``. New ids continue from the highest id, in ``order``.

    Only new entities are sorted, and gaps in the stored ids are never filled. The result is
    materialized, so the ids are stable across reads.
    """
    key, id_column = known.ids.columns
    if known.highest is None:
        return number_rows(entities, [order], id_column).withColumn(
            "is_new", F.lit(True)
        )
    joined_df = materialize(
        entities.join(known.ids, key, "left").withColumn("is_new", F.isnull(id_column))
    )
    new_df = number_rows(
        joined_df.filter("is_new"), [order], id_column, known.highest + 1
    )
    return joined_df.filter("NOT is_new").unionByName(new_df)


def assign_track_ids(titles: DataFrame, known: KnownIds) -> DataFrame:
    """Add ``track_id`` and ``is_new`` to title summaries, numbering new titles in source order."""
    return assign_surrogate_keys(titles, known, F.col("first_track.src_row"))


def assign_artist_ids(artists: DataFrame, known: KnownIds) -> DataFrame:
    """Add ``artist_id`` and ``is_new``, numbering new artists in order of first appearance."""
    return assign_surrogate_keys(artists, known, F.col("first_seen"))


def with_ids(credits: DataFrame, artists: DataFrame, titles: DataFrame) -> DataFrame:
    """Look up ``artist_id`` and ``track_id`` by natural key, dropping credits missing either."""
    credits = lookup_join(credits, titles.select("title_key", "track_id"), "title_key")
    return lookup_join(credits, artists.select("artist_key", "artist_id"), "artist_key")


def resolve_keys(credits: DataFrame, artist: DataFrame, track: DataFrame) -> DataFrame:
    """Resolve ``artist_name`` and ``track_name`` to stored ids, dropping unmatched credits."""
    keyed_df = credits.select("*", artist_key(), title_key())
    resolved_df = with_ids(
        keyed_df, get_stored_artist_ids(artist), get_stored_title_ids(track)
    )
    return resolved_df.drop("artist_key", "title_key")
