"""Apply a stream of deletion requests to a stored copy of a catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratebook.catalog import Catalog
from cratebook.functions.exact import to_bigint_checked, to_wide_decimal
from cratebook.operators.changes import Change, delete, upsert
from cratebook.operators.deletion import cascade_delete, get_requested_ids
from cratebook.operators.views import get_tracks_with_metrics, join_artist_links
from cratebook.sources.store import TableStore, write_catalog
from cratebook.streaming.runner import commit_batches
from cratebook.workspace import materialize

TOTALS = "totals"
_SUM_COLUMNS = ("tracks", "played_tracks", "total_streams")


def _aggregate_by_artist(catalog: Catalog, tracks: DataFrame) -> DataFrame:
    aggs = (
        F.count("*"),
        F.count("streams"),
        F.sum(to_wide_decimal(F.zeroifnull("streams"))),
    )
    return (
        join_artist_links(catalog, tracks)
        .groupBy("artist_id")
        .agg(*aggs)
        .toDF("artist_id", *_SUM_COLUMNS)
    )


def _build_removal_changes(batch: DataFrame, store: TableStore) -> list[Change]:
    """Build the cascading deletes and artist total updates for a batch of requests.

    Only tracks that are still stored are subtracted from the totals, so requests are idempotent.
    """
    requests = materialize(batch)
    catalog = store.catalog()
    removed_tracks = get_tracks_with_metrics(catalog).join(
        get_requested_ids(requests, "track_id"), "track_id"
    )
    decrements = _aggregate_by_artist(catalog, removed_tracks).select(
        "artist_id", F.struct(*_SUM_COLUMNS).alias("lost")
    )
    updated_totals = (
        store.read(TOTALS)
        .join(decrements, "artist_id")
        .withColumns(
            {name: F.col(name) - F.col(f"lost.{name}") for name in _SUM_COLUMNS}
        )
        .withColumn("removed_tracks", F.col("removed_tracks") + F.col("lost.tracks"))
        .drop("lost")
    )
    return [
        *cascade_delete(requests),
        upsert(TOTALS, updated_totals, ["artist_id"]),
        delete(TOTALS, get_requested_ids(requests, "artist_id")),
    ]


def stream_removals(
    requests: DataFrame, folder: str, catalog: Catalog, interval: str | None = None
) -> StreamingQuery:
    """Delete the requested artists and tracks in ``folder``, and update the per-artist totals.

    The first run copies ``catalog`` into the folder; later runs resume from that copy.
    """
    if TOTALS not in TableStore(catalog.spark, folder):
        sums = _aggregate_by_artist(catalog, get_tracks_with_metrics(catalog))
        totals = catalog.artist.join(sums, "artist_id", "left").fillna(0)
        totals = totals.withColumn("removed_tracks", F.lit(0).cast("bigint"))
        write_catalog(catalog, folder, {TOTALS: totals})
    return commit_batches(requests, folder, _build_removal_changes, interval)


def read_remaining_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``tracks``, ``total_streams`` and ``removed_tracks`` for each remaining artist.

    Only tracks with metrics are counted.
    """
    total_streams = F.when(
        F.col("played_tracks") > 0, to_bigint_checked(F.col("total_streams"))
    )
    totals = TableStore(spark, folder).read(TOTALS)
    return totals.withColumn("total_streams", total_streams).drop("played_tracks")
