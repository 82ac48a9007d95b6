"""Incrementally update a catalog from a stream of raw track rows.

Rows are ordered by ``src_row``, not by arrival time. Two state tables therefore track the source
row of each stored value, so that a late-arriving row with higher precedence can overwrite it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratebook.operators import normalise
from cratebook.operators.changes import Change, upsert
from cratebook.operators.joins import prune_stored_rows
from cratebook.operators.keys import assign_artist_ids, assign_track_ids
from cratebook.operators.rejects import find_load_rejects, record_rejects
from cratebook.operators.upsert import (
    IncomingBatch,
    build_artist_changes,
    build_links,
    build_link_inserts,
)
from cratebook.schema import TRACK
from cratebook.sources.id_index import IdIndex
from cratebook.sources.store import TableStore
from cratebook.streaming.runner import for_each_new_batch
from cratebook.workspace import run_concurrently, materialize

TITLES = "title_summaries"
SPELLINGS = "spellings"


def union_with_stored(
    incoming: DataFrame, store: TableStore, table: str, key: str
) -> DataFrame:
    """Union incoming rows with a state table's rows, flagging the latter with ``is_stored``.

    The stored rows include all matches on ``key``, and possibly other keys and superseded versions.
    Superseded versions are discarded when the rows are aggregated.
    """
    stored = prune_stored_rows(store.read_versions(table, incoming), incoming, key)
    return incoming.withColumn("is_stored", F.lit(False)).unionByName(
        stored.withColumn("is_stored", F.lit(True))
    )


def merge_stored_titles(cleaned: DataFrame, store: TableStore) -> DataFrame:
    """Merge the title summaries of ``cleaned`` with their stored summaries in a single shuffle."""
    history = union_with_stored(
        normalise.to_title_summaries(cleaned), store, TITLES, "title_key"
    )
    return (
        normalise.merge_title_summaries(history)
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def merge_stored_spellings(
    credits: DataFrame, store: TableStore
) -> tuple[DataFrame, Change]:
    """Return all spellings for at least the artists in ``credits``, and an upsert of the changes."""
    history = union_with_stored(
        credits.drop("title_key"), store, SPELLINGS, "artist_key"
    )
    is_stored = F.min_by("is_stored", "first_seen").alias("is_stored")
    spellings = materialize(normalise.aggregate_spellings(history, is_stored))
    changed = spellings.filter("NOT is_stored").drop("is_stored")
    return spellings.drop("is_stored"), upsert(SPELLINGS, changed, ["artist_name"])


def _commit_batch(batch: DataFrame, store: TableStore, progress: dict) -> None:
    cleaned = materialize(normalise.clean_and_key_rows(batch))
    catalog = store.catalog_or_empty()
    index = IdIndex(store)

    def resolve_titles() -> DataFrame:
        return assign_track_ids(
            merge_stored_titles(cleaned, store), index.titles.among(cleaned)
        )

    def resolve_artists() -> tuple[DataFrame, Change, DataFrame]:
        credits = normalise.summarise_credits(cleaned)
        spellings, spellings_upsert = merge_stored_spellings(credits, store)
        artists = assign_artist_ids(
            normalise.deduplicate_artists(spellings), index.artists.among(spellings)
        )
        return credits, spellings_upsert, artists

    titles, (credits, spellings_upsert, artists) = run_concurrently(
        store.spark, resolve_titles, resolve_artists
    )
    index_changes, index_progress = index.extended(artists, titles)
    changes = [
        build_artist_changes(artists, catalog),
        upsert(TRACK.name, normalise.build_track_rows(titles), TRACK.primary_key),
        build_link_inserts(
            IncomingBatch(titles, artists, build_links(credits, artists, titles)),
            catalog,
        ),
        *(
            upsert(
                table.name,
                normalise.build_measure_rows(titles, table),
                table.primary_key,
            )
            for table in normalise.MEASURE_TABLES
        ),
        record_rejects(find_load_rejects(cleaned)),
        upsert(TITLES, titles.drop("track_id", "is_new"), ["title_key"]),
        spellings_upsert,
    ]
    store.commit(changes + index_changes, progress | index_progress)


def stream_catalog_load(
    rows: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally load ``rows`` into the five catalog tables and ``rejects`` in ``folder``.

    The result matches a single batch load of all rows, except that ids depend on arrival order.
    An id never changes once assigned.
    """
    store = TableStore(rows.sparkSession, folder)
    if store.table_names() and TITLES not in store:
        raise ValueError(
            f"The catalog in {folder} doesn't record which rows its values came from."
        )
    return for_each_new_batch(rows, folder, _commit_batch, interval)
