"""Data quality checks for data loss, key collisions and bad values when loading ``track_rows``."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.analytics import identity, quality
from cratebook.queries.cleaning import digits_sql, missing_sql
from cratebook.queries.loading import (
    LOAD_STAGES_SQL,
    STORED_NAMES_SQL,
    STORED_TITLES_SQL,
)
from cratebook.schema import METRICS, NUMERIC_FIELDS
from cratebook.sources.tables import read_catalog, read_table, read_track_rows


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, valid and invalid values per numeric field and delivery."""
    return quality.raw_field_profile(read_track_rows(spark, data_dir))


RAW_FIELD_PROFILE_SQL = f"""
WITH cells AS (
    SELECT delivery_no, field_name, {missing_sql("cell")} AS absent,
           {digits_sql("cell")} AS digits, TRY_CAST(digits AS BIGINT) AS number
    FROM track_rows UNPIVOT INCLUDE NULLS (cell FOR field_name IN ({", ".join(NUMERIC_FIELDS)}))
)
SELECT delivery_no, field_name, count(*) FILTER (absent) AS n_missing, count(number) AS n_valid,
       count(digits) FILTER (number IS NULL) AS n_oversized,
       count(*) FILTER (digits IS NULL AND NOT absent) AS n_unparsable,
       min(number) AS min_value, max(number) AS max_value
FROM cells GROUP BY ALL
"""


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored metrics that differ from the last delivered values."""
    raw_rows = read_track_rows(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return quality.reconcile_metrics(raw_rows, catalog)


RECONCILE_METRICS_SQL = f"""
WITH {LOAD_STAGES_SQL},
delivered AS (
    FROM loadable JOIN {STORED_TITLES_SQL} USING (title_key)
    WHERE streaming_metrics_refusal IS NULL
    QUALIFY src_row = max(src_row) OVER (PARTITION BY track_id)
)
FROM (
    SELECT track_id, unnest({list(METRICS)}) AS metric,
           unnest([{", ".join(f"streaming_metrics.{name}" for name in METRICS)}]) AS stored_value,
           unnest([{", ".join(f"delivered.{name}" for name in METRICS)}]) AS delivered_value,
           src_row
    FROM delivered JOIN streaming_metrics USING (track_id)
) WHERE stored_value IS DISTINCT FROM delivered_value
"""


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose play count would be overwritten by a stale, late-arriving row."""
    return quality.stale_overwrites(read_track_rows(spark, data_dir))


STALE_OVERWRITES_SQL = f"""
WITH {LOAD_STAGES_SQL},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY title_key ORDER BY src_row DESC) AS from_last,
           row_number() OVER (PARTITION BY title_key
                              ORDER BY snapshot_at DESC NULLS LAST, src_row DESC) AS from_newest
    FROM loadable JOIN (SELECT src_row, snapshot_at FROM track_rows) USING (src_row)
    WHERE streaming_metrics_refusal IS NULL
)
SELECT kept.src_row AS last_src_row, kept.track_name, kept.streams AS last_streams,
       newest.src_row AS newest_src_row, newest.streams AS newest_streams
FROM placed kept JOIN placed newest USING (title_key)
WHERE kept.from_last = 1 AND newest.from_newest = 1 AND kept.snapshot_at < newest.snapshot_at
"""


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title collisions that would merge songs by different lead artists."""
    return identity.title_collisions(read_track_rows(spark, data_dir))


TITLE_COLLISIONS_SQL = f"""
WITH {LOAD_STAGES_SQL}
SELECT min(src_row) AS first_src_row, arg_min(track_name, src_row) AS track_name,
       count(DISTINCT src_row) AS n_rows,
       count(DISTINCT artist_key) FILTER (pos = 0) AS lead_artists,
       count(DISTINCT artist_key) AS pooled_artists
FROM loadable JOIN credits USING (src_row) GROUP BY title_key HAVING lead_artists > 1
"""


def artist_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants that share an artist key, with the name a load would store."""
    return identity.artist_spellings(read_track_rows(spark, data_dir))


ARTIST_SPELLINGS_SQL = f"""
WITH {LOAD_STAGES_SQL}
SELECT spellings.artist_name AS spelling, new_artists.artist_name AS stored_name, credits,
       first_seen[1] AS first_src_row
FROM spellings JOIN new_artists USING (artist_key)
QUALIFY count(*) OVER (PARTITION BY artist_key) > 1
"""


def misspelled_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched raw artist names at edit distance 1 from a stored artist name."""
    raw_rows = read_track_rows(spark, data_dir)
    artist = read_table(spark, data_dir, "artist")
    return identity.misspelled_artists(raw_rows, artist)


# DuckDB's Levenshtein distance counts bytes, so it is only used to prefilter candidate pairs.
MISSPELLED_ARTISTS_SQL = f"""
WITH {LOAD_STAGES_SQL},
strangers AS (
    SELECT artist_key AS a, count(*) AS credits
    FROM credits ANTI JOIN {STORED_NAMES_SQL} USING (artist_key)
    WHERE length(artist_key) BETWEEN 1 AND 255 GROUP BY ALL
),
near AS MATERIALIZED (
    FROM strangers JOIN (SELECT *, lower(strip_accents(artist_name)) AS b FROM artist)
    ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
)
SELECT a AS folded_name, artist_id, artist_name, credits FROM near
WHERE list_bool_or(list_transform(range(1, length(a) + 2), lambda i:
    a[:i - 1] = b[:i - 1] AND (a[i + 1:] IN (b[i:], b[i + 1:]) OR a[i:] = b[i + 1:])))
"""


def split_shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loadable row to a song, disambiguating songs that share a title."""
    return identity.split_shared_titles(read_track_rows(spark, data_dir))
