"""Incrementally update each artist's total plays from a stream of raw track rows.

Play counts are cumulative, so a newer row replaces its track's count. Each batch applies only the
deltas to the totals, which avoids re-aggregating all of an artist's tracks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratebook.functions.exact import to_bigint_checked, to_wide_decimal
from cratebook.operators import normalise
from cratebook.operators.changes import Change, insert, upsert
from cratebook.operators.joins import (
    lookup_join,
    prune_stored_rows,
    with_shuffle_hint,
    empty_dataframe,
)
from cratebook.schema import ATTRIBUTES, STREAMING_METRICS
from cratebook.sources.store import TableStore
from cratebook.streaming.catalog_load import merge_stored_spellings, union_with_stored
from cratebook.streaming.runner import commit_batches
from cratebook.workspace import run_concurrently, materialize

PLAYS = "plays"
LINKS = "links"
TOTALS = "totals"


def _get_latest_plays(cleaned_df: DataFrame, store: TableStore) -> DataFrame:
    """Return the latest play count for each title in the batch that has one.

    ``is_newer`` is true if the count comes from this batch. ``replaces`` holds the previously
    stored count, if any.
    """
    titles_df = normalise.summarise_titles(cleaned_df, [STREAMING_METRICS])
    incoming_df = titles_df.select(
        "title_key", F.col("last_streaming_metrics").alias("arrived")
    )
    versions_df = store.read_versions(
        PLAYS, incoming_df.select("title_key", "arrived.*")
    )
    stored_df = prune_stored_rows(versions_df, cleaned_df, "title_key").groupBy(
        "title_key"
    )
    stored_df = stored_df.agg(F.max(F.struct("src_row", "streams")).alias("stored"))
    is_later = F.col("arrived.src_row") > F.col("stored.src_row")
    is_newer = F.coalesce(is_later, F.isnull("stored"))
    return materialize(
        incoming_df.join(with_shuffle_hint(stored_df), "title_key", "left")
        .withColumns({"is_newer": is_newer, "replaces": F.col("stored.streams")})
        .withColumn(
            "latest", F.when(is_newer, F.col("arrived")).otherwise(F.col("stored"))
        )
        .filter(F.isnotnull("latest"))
        .select("title_key", "latest.*", "is_newer", "replaces")
    )


def _get_link_and_spelling_updates(
    cleaned_df: DataFrame, store: TableStore
) -> tuple[DataFrame, tuple[DataFrame, Change]]:
    """Return the batch's new links and the ``merge_stored_spellings`` result for its artists."""
    credits_df = normalise.summarise_credits(cleaned_df)
    links_df = credits_df.select("artist_key", "title_key").dropna()
    grouped_links = union_with_stored(links_df, store, LINKS, "title_key").groupBy(
        links_df.columns
    )
    new_links_df = grouped_links.agg(F.bool_or("is_stored").alias("is_stored")).filter(
        "NOT is_stored"
    )
    return run_concurrently(
        store.spark,
        lambda: materialize(new_links_df.drop("is_stored")),
        lambda: merge_stored_spellings(credits_df, store),
    )


def _compute_link_deltas(
    new_links_df: DataFrame, plays_df: DataFrame, store: TableStore
) -> DataFrame:
    """Return the artist ``tracks`` and ``streams`` deltas for each link of the batch's titles."""
    stored_df = prune_stored_rows(
        store.read_like(LINKS, new_links_df), plays_df, "title_key"
    )
    links_df = stored_df.withColumn("is_stored", F.lit(True)).unionByName(
        new_links_df.withColumn("is_stored", F.lit(False))
    )
    previous_streams = F.when(F.col("is_stored"), F.col("replaces"))
    return (
        lookup_join(links_df, with_shuffle_hint(plays_df), "title_key")
        .filter("is_newer OR NOT is_stored")
        .select(
            "artist_key",
            previous_streams.isNull().cast("int").alias("tracks"),
            (to_wide_decimal("streams") - F.zeroifnull(previous_streams)).alias(
                "streams"
            ),
        )
    )


def _build_total_changes(batch: DataFrame, store: TableStore) -> list[Change]:
    cleaned_df = materialize(normalise.clean_and_key_rows(batch).drop(*ATTRIBUTES))
    plays_df, (new_links_df, (spellings_df, spelling_change)) = run_concurrently(
        store.spark,
        lambda: _get_latest_plays(cleaned_df, store),
        lambda: _get_link_and_spelling_updates(cleaned_df, store),
    )
    deltas_df = materialize(
        empty_dataframe(
            [
                _compute_link_deltas(new_links_df, plays_df, store),
                normalise.deduplicate_artists(spellings_df),
            ]
        )
        .groupBy("artist_key")
        .agg(
            F.max("artist_name").alias("artist_name"),
            F.sum("tracks").alias("tracks"),
            F.sum("streams").alias("total_streams"),
        )
    )
    stored_df = with_shuffle_hint(
        prune_stored_rows(store.read_like(TOTALS, deltas_df), deltas_df, "artist_key")
    )
    totals_df = (
        deltas_df.alias("new")
        .join(stored_df.alias("old"), "artist_key", "left")
        .select(
            "artist_key",
            F.coalesce("new.artist_name", "old.artist_name").alias("artist_name"),
            *(
                (F.zeroifnull(f"old.{name}") + F.zeroifnull(f"new.{name}")).alias(name)
                for name in ("tracks", "total_streams")
            ),
        )
    )
    return [
        upsert(TOTALS, totals_df, ["artist_key"]),
        upsert(
            PLAYS,
            plays_df.filter("is_newer").drop("is_newer", "replaces"),
            ["title_key"],
        ),
        insert(LINKS, new_links_df),
        spelling_change,
    ]


def stream_artist_totals(
    rows: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that keeps the totals in ``folder`` equal to a full load of all rows so far."""
    return commit_batches(rows, folder, _build_total_changes, interval)


def read_artist_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``artist_name, tracks, total_streams`` for artists that have a track with metrics."""
    totals_df = TableStore(spark, folder).read(TOTALS).filter(F.col("tracks") > 0)
    return totals_df.withColumn(
        "total_streams", to_bigint_checked(F.col("total_streams"))
    ).drop("artist_key")
