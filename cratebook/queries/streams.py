"""Streaming jobs, backfilled from the stored tables.

Rows arrive out of order in several batches, and each batch restarts the job from its checkpoint.
The SQL queries define each job's expected output after all rows have been processed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cratebook.operators.views import count_linked_artists, track_sheet
from cratebook.queries.cleaning import CLEAN_TRACKS_SQL
from cratebook.queries.files import CSV_TRACK_ROWS_SQL
from cratebook.queries.loading import (
    COUNTED_TRACKS_SQL,
    LOAD_STAGES_SQL,
    NEW_CATALOG_SQL,
    STORED_NAMES_SQL,
)
from cratebook.queries.reports import ARTIST_TOTALS_SQL
from cratebook.schema import RAW_FIELDS
from cratebook.sources.csv_archive import unpack
from cratebook.sources.store import TableStore, open_catalog
from cratebook.sources.tables import read_catalog, read_table
from cratebook.streaming import (
    artist_totals,
    catalog_load,
    csv_folder,
    monitors,
    removals,
    resends,
)
from cratebook.streaming.backfill import backfill, split_into_batches
from cratebook.workspace import new_folder_path


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[..., StreamingQuery],
    *job_args,
) -> str:
    """Backfill a job from a table whose first column is unique, and return the output directory."""
    source_rows = read_table(spark, data_dir, table_name)
    output_dir = new_folder_path(spark, job.__name__)
    input_dir = new_folder_path(spark, "inbox")
    backfill(
        source_rows,
        source_rows.columns[0],
        input_dir,
        lambda stream: job(stream, output_dir, *job_args),
    )
    return output_dir


def stream_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive in a directory, and return the cleaned rows."""
    input_dir = new_folder_path(spark, "inbox")
    output_dir = new_folder_path(spark, "stream_csv_folder")
    for file_batch in split_into_batches(
        read_table(spark, data_dir, "track_csv"), "file_name"
    ):
        unpack(file_batch, input_dir)
        csv_folder.stream_csv_folder(spark, input_dir, output_dir).awaitTermination()
    return csv_folder.read_cleaned_rows(spark, output_dir)


CLEANED_CSV_ROWS_SQL = f"""
WITH {CSV_TRACK_ROWS_SQL}
SELECT * EXCLUDE (src_row)
FROM (SELECT src_row, file_name, record_no FROM track_rows)
JOIN ({CLEAN_TRACKS_SQL}) USING (src_row)
"""


def stream_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the raw rows into a catalog, and return one denormalised row per track."""
    output_dir = _run_backfill(
        spark, data_dir, "track_rows", catalog_load.stream_catalog_load
    )
    return track_sheet(open_catalog(spark, output_dir), count_linked_artists())


# Exclude ``track_id`` because it depends on arrival order.
LOADED_TRACK_VALUES_SQL = f"""
WITH {NEW_CATALOG_SQL} SELECT * EXCLUDE (track_id) FROM ({COUNTED_TRACKS_SQL})
"""


def stream_artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's total plays, updated incrementally as new counts replace old ones."""
    output_dir = _run_backfill(
        spark, data_dir, "track_rows", artist_totals.stream_artist_totals
    )
    return artist_totals.read_artist_totals(spark, output_dir)


LOADED_ARTIST_TOTALS_SQL = f"""
WITH {NEW_CATALOG_SQL}
SELECT artist_name, tracks, total_streams::BIGINT AS total_streams FROM ({ARTIST_TOTALS_SQL})
"""


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, rejected and zero-play rows per snapshot day."""
    output_dir = _run_backfill(
        spark, data_dir, "track_rows", monitors.stream_daily_quality
    )
    return TableStore(spark, output_dir).read(monitors.DAILY_QUALITY)


DAILY_QUALITY_SQL = f"""
WITH {LOAD_STAGES_SQL}
SELECT snapshot_at::DATE AS snapshot_day, count(*) AS n_rows,
       count(*) FILTER (checked.src_row IS NULL) AS n_dropped,
       count(checked.track_refusal) AS n_refused, count(loadable.src_row) AS n_loadable,
       count(*) FILTER (loadable.streams = 0) AS n_zero_streams
FROM track_rows LEFT JOIN checked USING (src_row) LEFT JOIN loadable USING (src_row)
WHERE snapshot_at IS NOT NULL GROUP BY ALL
"""


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of raw rows so that redelivered rows are emitted only once."""
    output_dir = _run_backfill(
        spark, data_dir, "track_rows", resends.stream_drop_resent
    )
    return spark.read.parquet(output_dir)


# Exclude ``src_row`` because it comes from whichever duplicate arrives first.
DISTINCT_ROW_VALUES_SQL = (
    f"SELECT DISTINCT snapshot_at, {', '.join(RAW_FIELDS)} FROM track_rows"
)


def stream_new_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credited artists that are not yet in the catalog."""
    artist = read_table(spark, data_dir, "artist")
    output_dir = _run_backfill(
        spark, data_dir, "track_rows", monitors.stream_new_artists, artist
    )
    return TableStore(spark, output_dir).read(monitors.NEW_ARTISTS).drop("artist_key")


NEW_ARTISTS_SQL = f"""
WITH {LOAD_STAGES_SQL}
SELECT first(artist_name ORDER BY src_row, pos) AS artist_name, min(src_row) AS first_src_row,
       count(*) AS credits, min(snapshot_at) AS first_seen_at
FROM credits JOIN track_rows USING (src_row) ANTI JOIN {STORED_NAMES_SQL} USING (artist_key)
WHERE length(artist_name) <= 255 GROUP BY artist_key
"""


def stream_weekly_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's week-over-week change in play count."""
    output_dir = _run_backfill(
        spark, data_dir, "track_rows", monitors.stream_weekly_gains
    )
    return TableStore(spark, output_dir).read(monitors.WEEKLY_GAINS).drop("title_key")


WEEKLY_GAINS_SQL = f"""
WITH {LOAD_STAGES_SQL},
closing AS (
    SELECT *, date_trunc('week', snapshot_at)::DATE AS week_start
    FROM loadable JOIN (SELECT src_row, snapshot_at FROM track_rows) USING (src_row)
    WHERE snapshot_at IS NOT NULL AND streams > 0
    QUALIFY row_number() OVER (PARTITION BY title_key, week_start
                               ORDER BY snapshot_at DESC, src_row DESC) = 1
)
SELECT track_name, week_start, src_row AS closing_src_row, streams AS closing_streams,
       streams - lag(streams) OVER (PARTITION BY title_key ORDER BY week_start) AS gain
FROM closing
"""


def stream_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deletion requests as they arrive, and return each remaining artist's totals."""
    catalog = read_catalog(spark, data_dir)
    output_dir = _run_backfill(
        spark, data_dir, "removals", removals.stream_removals, catalog
    )
    return removals.read_remaining_totals(spark, output_dir)


REMAINING_TOTALS_SQL = """
WITH links AS (
    SELECT artist_id, streams,
           EXISTS (FROM removals WHERE removals.track_id = track.track_id) AS removed
    FROM artist_track JOIN track USING (track_id) JOIN streaming_metrics USING (track_id)
)
SELECT artist_id, artist_name, count(*) FILTER (NOT removed) AS tracks,
       (sum(streams) FILTER (NOT removed))::BIGINT AS total_streams,
       count(*) FILTER (removed) AS removed_tracks
FROM artist ANTI JOIN removals USING (artist_id) LEFT JOIN links USING (artist_id) GROUP BY ALL
"""
