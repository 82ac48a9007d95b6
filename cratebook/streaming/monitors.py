"""Streaming aggregations that monitor the incoming raw track rows.

Each micro-batch upserts only the groups that it changed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratebook.operators.changes import Change, upsert
from cratebook.operators.cleaning import (
    clean_fields,
    has_required_keys,
    extract_raw_credits,
)
from cratebook.operators.joins import filter_by_batch_keys
from cratebook.operators.normalise import artist_key, title_key
from cratebook.operators.rejects import is_loadable, get_loadable_rows, too_long
from cratebook.sources.store import TableStore
from cratebook.streaming.runner import commit_batches
from cratebook.workspace import materialize

DAILY_QUALITY = "daily_quality"
NEW_ARTISTS = "new_artists"
WEEKLY_GAINS = "weekly_gains"


def stream_daily_quality(
    rows: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_quality``: dropped, rejected, loadable and zero-play rows per snapshot day."""
    loadable = has_required_keys() & is_loadable()
    daily_counts = (
        clean_fields(rows.filter(F.isnotnull("snapshot_at")))
        .groupBy(F.col("snapshot_at").cast("date").alias("snapshot_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~has_required_keys()).alias("n_dropped"),
            F.count_if(has_required_keys() & ~is_loadable()).alias("n_refused"),
            F.count_if(loadable).alias("n_loadable"),
            F.count_if(loadable & (F.col("streams") == 0)).alias("n_zero_streams"),
        )
    )

    def build_changes(changed_days: DataFrame, _: TableStore) -> list[Change]:
        return [upsert(DAILY_QUALITY, changed_days, ["snapshot_day"])]

    return commit_batches(daily_counts, folder, build_changes, interval)


def stream_new_artists(
    rows: DataFrame, folder: str, artist: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``new_artists``: first-seen time and credit count of each name not in ``artist``.

    The output table is the only state, so known artists add nothing to it. Their names are
    normalised once at query start rather than in every micro-batch.
    """
    known_keys = materialize(artist.select(artist_key()))

    def aggregate_credits(df: DataFrame) -> DataFrame:
        first_credit = F.min(F.struct("first_src_row", "pos", "artist_name"))
        return df.groupBy("artist_key").agg(
            first_credit["artist_name"].alias("artist_name"),
            first_credit["first_src_row"].alias("first_src_row"),
            F.sum("credits").alias("credits"),
            F.min("first_seen_at").alias("first_seen_at"),
        )

    # Filter out known artists after aggregating, when a hot key is one row and can't skew the join.
    def build_changes(batch: DataFrame, store: TableStore) -> list[Change]:
        incoming = materialize(aggregate_credits(batch))
        unmatched = incoming.join(
            filter_by_batch_keys(known_keys, incoming, "artist_key"),
            "artist_key",
            "left_anti",
        )
        stored = filter_by_batch_keys(
            store.read_like(NEW_ARTISTS, incoming), incoming, "artist_key"
        )
        combined = unmatched.unionByName(stored).withColumn("pos", F.lit(0))
        return [upsert(NEW_ARTISTS, aggregate_credits(combined), ["artist_key"])]

    credits = (
        extract_raw_credits(rows)
        .filter(~too_long("artist_name"))
        .withColumnsRenamed(
            {"src_row": "first_src_row", "snapshot_at": "first_seen_at"}
        )
        .withColumn("credits", F.lit(1))
        .select(
            artist_key(),
            "artist_name",
            "first_src_row",
            "pos",
            "credits",
            "first_seen_at",
        )
    )
    return commit_batches(credits, folder, build_changes, interval)


def _build_weekly_changes(changed_weeks: DataFrame, store: TableStore) -> list[Change]:
    """Build the upsert for new and updated weeks, and for later weeks whose gain they affect."""
    key_columns = ["title_key", "week_start"]
    incoming = materialize(changed_weeks.withColumn("gain", F.lit(None).cast("bigint")))
    stored = store.read_like(WEEKLY_GAINS, incoming).join(
        incoming, "title_key", "left_semi"
    )
    merged = upsert(
        WEEKLY_GAINS, incoming.withColumn("arrived", F.lit(True)), key_columns
    ).apply_to(stored.withColumn("arrived", F.lit(False)))
    # Window partitions stay small: each track has only one row per week.
    track_window = Window.partitionBy("title_key").orderBy("week_start")
    previous_closing = F.lag("closing_streams").over(track_window)
    updates = (
        merged.withColumn("new_gain", F.col("closing_streams") - previous_closing)
        .filter(F.col("arrived") | ~F.col("gain").eqNullSafe(F.col("new_gain")))
        .withColumn("gain", F.col("new_gain"))
    )
    return [upsert(WEEKLY_GAINS, updates.select(incoming.columns), key_columns)]


def stream_weekly_gains(
    rows: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_gains``: each track's closing play count and gain per week.

    Weeks start on Monday and are based on event time (``snapshot_at``), so a late-arriving row
    updates the week it belongs to.
    """
    day = F.col("snapshot_at").cast("date")
    latest_snapshot = F.max(F.struct("snapshot_at", "src_row", "track_name", "streams"))
    weekly_snapshots = (
        get_loadable_rows(rows.filter(F.isnotnull("snapshot_at")))
        .filter(F.col("streams") > 0)
        .groupBy(title_key(), F.date_sub(day, F.weekday(day)).alias("week_start"))
        .agg(latest_snapshot.alias("closing"))
        .select(
            "title_key",
            "closing.track_name",
            "week_start",
            F.col("closing.src_row").alias("closing_src_row"),
            F.col("closing.streams").alias("closing_streams"),
        )
    )
    return commit_batches(weekly_snapshots, folder, _build_weekly_changes, interval)
