"""Jobs that load ``track_rows`` into individual catalog tables or a full catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.operators import diff, keys, normalise, rejects, upsert
from cratebook.operators.cleaning import extract_raw_credits
from cratebook.operators.views import concat_artists_by_id, track_sheet
from cratebook.plans.load import load_rows
from cratebook.queries.cleaning import CLEAN_TRACKS_SQL, SPLIT_ARTISTS_SQL
from cratebook.schema import (
    ARTIST,
    ATTRIBUTES,
    METRICS,
    MUSICAL_ATTRIBUTES,
    SOUND_FEATURES,
    STREAMING_METRICS,
    TABLES,
    Table,
)
from cratebook.sources.filesystem import write_table
from cratebook.sources.tables import (
    read_with_inferred_schema,
    read_catalog,
    read_validated_catalog,
    read_table,
    read_track_rows,
)
from cratebook.workspace import materialize, new_folder_path

# Staging CTEs shared by the SQL queries over raw rows.
LOAD_STAGES_SQL = f"""
cleaned AS (SELECT *, lower(strip_accents(track_name)) AS title_key FROM ({CLEAN_TRACKS_SQL})),
checked AS (
    SELECT *,
           CASE WHEN length(track_name) > 255 THEN 'too_long'
                WHEN TRY_CAST(artist_count AS INT) IS NULL THEN 'out_of_range'
                WHEN bad_date THEN 'bad_date' END AS track_refusal,
           CASE WHEN {" OR ".join(f"{name} IS NULL" for name in METRICS)}
                THEN 'out_of_range' END AS streaming_metrics_refusal,
           CASE WHEN length(musical_key) > 50 OR length(musical_mode) > 50 THEN 'too_long'
                WHEN {" OR ".join(f"{name} IS NULL" for name in SOUND_FEATURES)}
                THEN 'out_of_range' END AS musical_attributes_refusal
    FROM cleaned
),
loadable AS (FROM checked WHERE track_refusal IS NULL),
credits AS (SELECT *, lower(strip_accents(artist_name)) AS artist_key FROM ({SPLIT_ARTISTS_SQL})),
spellings AS (
    SELECT artist_key, artist_name, min([src_row, pos]) AS first_seen, count(*) AS credits
    FROM credits WHERE length(artist_name) <= 255 GROUP BY ALL
),
new_artists AS (
    SELECT row_number() OVER (ORDER BY min(first_seen)) AS artist_id,
           last(artist_name ORDER BY first_seen) AS artist_name, artist_key
    FROM spellings GROUP BY artist_key
),
new_tracks AS (
    SELECT row_number() OVER (ORDER BY src_row) AS track_id, track_name,
           artist_count::INT AS artist_count, release_date, title_key, src_row
    FROM (FROM loadable QUALIFY src_row = min(src_row) OVER (PARTITION BY title_key))
),
new_links AS (
    SELECT DISTINCT artist_key, title_key FROM credits JOIN loadable USING (src_row)
    WHERE length(artist_name) <= 255
)
"""

STORED_TITLES_SQL = """
(SELECT lower(strip_accents(track_name)) AS title_key, min(track_id) AS track_id
 FROM track GROUP BY ALL)
"""

STORED_NAMES_SQL = """
(SELECT lower(strip_accents(artist_name)) AS artist_key, min(artist_id) AS artist_id
 FROM artist GROUP BY ALL)
"""


def _incoming_sql(table: Table, title_lookup: str) -> str:
    """Build SQL for each track's first valid row, taking the overwrite column from its last."""
    overwrite_column = normalise.OVERWRITE_COLUMNS[table]
    return f"""
    SELECT {", ".join(table.columns)} FROM (
        SELECT * REPLACE (arg_max({overwrite_column}, src_row) OVER same_track AS {overwrite_column})
        FROM loadable JOIN (SELECT title_key, track_id FROM {title_lookup}) USING (title_key)
        WHERE {table.name}_refusal IS NULL
        WINDOW same_track AS (PARTITION BY track_id)
        QUALIFY src_row = min(src_row) OVER same_track
    )"""


def _upserted_sql(table: Table, target_relation: str, title_lookup: str) -> str:
    overwrite_column = normalise.OVERWRITE_COLUMNS[table]
    return f"""
    WITH incoming AS ({_incoming_sql(table, title_lookup)})
    SELECT old.* REPLACE (coalesce(incoming.{overwrite_column}, old.{overwrite_column}) AS {overwrite_column}),
           if(coalesce(incoming.{overwrite_column}, old.{overwrite_column})
              IS DISTINCT FROM old.{overwrite_column}, 'updated', 'unchanged') AS outcome
    FROM {target_relation} old LEFT JOIN incoming USING (track_id)
    UNION ALL
    SELECT *, 'inserted' FROM incoming ANTI JOIN {target_relation} USING (track_id)
    """


def _read_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise.clean_and_key_rows(read_track_rows(spark, data_dir))


def _empty_known_ids(spark: SparkSession) -> tuple[keys.KnownIds, keys.KnownIds]:
    """Return the artist and title ID lookups for an empty catalog."""
    empty_catalog = Catalog.empty(spark)
    return keys.known_artists(empty_catalog.artist), keys.known_titles(
        empty_catalog.track
    )


def _run_load(
    spark: SparkSession, data_dir: str, base_catalog: Catalog | None = None
) -> Catalog:
    raw_rows = read_with_inferred_schema(spark, f"{data_dir}/track_rows.parquet")
    return load_rows(
        raw_rows, new_folder_path(spark, "catalog"), base_catalog
    ).catalog()


def _write_upserted(df: DataFrame, table: Table) -> DataFrame:
    """Write the table's schema columns to Parquet, and return the rows including ``outcome``."""
    df = materialize(df)
    df.select(table.columns).write.parquet(new_folder_path(df.sparkSession, table.name))
    return df


def build_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``artist`` table for a new catalog."""
    credits = normalise.summarise_credits(_read_cleaned_rows(spark, data_dir))
    artist_ids, _ = _empty_known_ids(spark)
    return upsert.resolve_incoming_artists(credits, artist_ids).select(ARTIST.columns)


BUILD_ARTIST_SQL = (
    f"WITH {LOAD_STAGES_SQL} SELECT artist_id, artist_name FROM new_artists"
)


def build_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``track`` table for a new catalog."""
    titles = normalise.summarise_titles(
        _read_cleaned_rows(spark, data_dir), measures=[]
    )
    _, title_ids = _empty_known_ids(spark)
    return normalise.build_track_rows(keys.assign_track_ids(titles, title_ids))


BUILD_TRACK_SQL = f"""
WITH {LOAD_STAGES_SQL} SELECT track_id, track_name, artist_count, release_date FROM new_tracks
"""


def build_artist_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``artist_track`` table for a new catalog."""
    cleaned_rows = materialize(
        _read_cleaned_rows(spark, data_dir).drop(*METRICS, *ATTRIBUTES)
    )
    return upsert.resolve_batch_ids(
        cleaned_rows, *_empty_known_ids(spark), measures=[]
    ).links.distinct()


_NEW_LINK_IDS_SQL = """
SELECT artist_id, track_id
FROM new_links JOIN new_artists USING (artist_key) JOIN new_tracks USING (title_key)
"""

BUILD_ARTIST_TRACK_SQL = f"WITH {LOAD_STAGES_SQL} {_NEW_LINK_IDS_SQL}"


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve raw credits to existing artist and track IDs, dropping unmatched credits."""
    catalog = read_catalog(spark, data_dir)
    credits = extract_raw_credits(read_track_rows(spark, data_dir))
    resolved_credits = keys.resolve_keys(credits, catalog.artist, catalog.track)
    return resolved_credits.select("src_row", "pos", "artist_id", "track_id")


RESOLVE_KEYS_SQL = f"""
WITH {LOAD_STAGES_SQL}
SELECT src_row, pos, artist_id, track_id FROM credits JOIN cleaned USING (src_row)
JOIN {STORED_NAMES_SQL} USING (artist_key) JOIN {STORED_TITLES_SQL} USING (title_key)
"""


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys a load assigns to titles not yet in the catalog."""
    titles = normalise.summarise_titles(
        _read_cleaned_rows(spark, data_dir), measures=[]
    )
    title_ids = keys.known_titles(read_table(spark, data_dir, "track"))
    new_tracks = keys.assign_track_ids(titles, title_ids).filter("is_new")
    first_src_row = F.col("first_track.src_row").alias("first_src_row")
    return new_tracks.select("track_id", "first_track.track_name", first_src_row)


_ADDED_TRACKS_SQL = f"""
SELECT * REPLACE ((SELECT coalesce(max(track_id), 0) FROM track)
                  + row_number() OVER (ORDER BY src_row) AS track_id)
FROM new_tracks ANTI JOIN {STORED_TITLES_SQL} USING (title_key)
"""

SURROGATE_KEYS_SQL = f"""
WITH {LOAD_STAGES_SQL}
SELECT track_id, track_name, src_row AS first_src_row FROM ({_ADDED_TRACKS_SQL})
"""


def upsert_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of ``artist`` with raw credits upserted, and return each row's outcome."""
    cleaned_rows = _read_cleaned_rows(spark, data_dir)
    artist = read_table(spark, data_dir, "artist")
    return _write_upserted(upsert.upsert_artist(cleaned_rows, artist), ARTIST)


_UPSERTED_ARTISTS_SQL = f"""
SELECT artist_id, coalesce(spelling, artist_name) AS artist_name,
       if(spelling <> artist.artist_name, 'updated', 'unchanged') AS outcome, artist_key
FROM artist LEFT JOIN (
    SELECT known.artist_id, artist_name AS spelling, artist_key
    FROM new_artists JOIN {STORED_NAMES_SQL} known USING (artist_key)
) USING (artist_id)
UNION ALL
SELECT (SELECT coalesce(max(artist_id), 0) FROM artist) + row_number() OVER (ORDER BY artist_id),
       artist_name, 'inserted', artist_key
FROM new_artists ANTI JOIN {STORED_NAMES_SQL} USING (artist_key)
"""

UPSERT_ARTIST_SQL = f"""
WITH {LOAD_STAGES_SQL} SELECT artist_id, artist_name, outcome FROM ({_UPSERTED_ARTISTS_SQL})
"""


def _upsert_measures(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    upserted_rows = upsert.upsert_measures(
        _read_cleaned_rows(spark, data_dir), read_catalog(spark, data_dir), table
    )
    return _write_upserted(upserted_rows, table)


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the metrics with raw values upserted, and return each row's outcome."""
    return _upsert_measures(spark, data_dir, STREAMING_METRICS)


UPSERT_METRICS_SQL = f"""
WITH {LOAD_STAGES_SQL}
FROM ({_upserted_sql(STREAMING_METRICS, "streaming_metrics", STORED_TITLES_SQL)})
"""


def upsert_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the attributes with raw values upserted, and return each row's outcome."""
    return _upsert_measures(spark, data_dir, MUSICAL_ATTRIBUTES)


UPSERT_ATTRIBUTES_SQL = f"""
WITH {LOAD_STAGES_SQL}
FROM ({_upserted_sql(MUSICAL_ATTRIBUTES, "musical_attributes", STORED_TITLES_SQL)})
"""


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows a load rejects, each with its target table and rejection reason."""
    rejected_rows = rejects.find_load_rejects(_read_cleaned_rows(spark, data_dir))
    return write_table(rejected_rows, new_folder_path(spark, rejects.REJECTS))


LOAD_REJECTS_SQL = f"""
WITH {LOAD_STAGES_SQL}
FROM (
    SELECT DISTINCT src_row, 'artist' AS target_table, artist_name AS natural_key,
           'too_long' AS reason
    FROM credits WHERE length(artist_name) > 255
    UNION ALL SELECT src_row, 'track', track_name, track_refusal FROM checked
    UNION ALL SELECT src_row, 'streaming_metrics', track_name, streaming_metrics_refusal
              FROM loadable
    UNION ALL SELECT src_row, 'musical_attributes', track_name, musical_attributes_refusal
              FROM loadable
) WHERE reason IS NOT NULL
"""


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows into a new catalog, and return one denormalised row per track."""
    return track_sheet(_run_load(spark, data_dir), concat_artists_by_id())


# The staging CTEs, followed by five CTEs that build the new catalog under its usual table names.
NEW_CATALOG_SQL = f"""
{LOAD_STAGES_SQL},
artist AS (SELECT artist_id, artist_name FROM new_artists),
track AS (SELECT track_id, track_name, artist_count, release_date FROM new_tracks),
artist_track AS ({_NEW_LINK_IDS_SQL}),
streaming_metrics AS ({_incoming_sql(STREAMING_METRICS, "new_tracks")}),
musical_attributes AS ({_incoming_sql(MUSICAL_ATTRIBUTES, "new_tracks")})
"""

WIDE_TRACKS_SQL = f"""
SELECT track.*, {{artists}}, {", ".join(METRICS + ATTRIBUTES)}
FROM track LEFT JOIN streaming_metrics USING (track_id)
LEFT JOIN musical_attributes USING (track_id)
"""

_NAMED_TRACKS_SQL = WIDE_TRACKS_SQL.format(
    artists="""(SELECT string_agg(artist_name, ', ' ORDER BY artist_id)
                FROM artist_track JOIN artist USING (artist_id)
                WHERE artist_track.track_id = track.track_id) AS artists"""
)

COUNTED_TRACKS_SQL = WIDE_TRACKS_SQL.format(
    artists="""(SELECT count(*) FROM artist_track
                WHERE artist_track.track_id = track.track_id) AS linked_artists"""
)

LOAD_CATALOG_SQL = f"WITH {NEW_CATALOG_SQL} {_NAMED_TRACKS_SQL}"


def merge_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw rows into a copy of the catalog, and return one denormalised row per track."""
    merged_catalog = _run_load(spark, data_dir, read_validated_catalog(spark, data_dir))
    return track_sheet(merged_catalog, concat_artists_by_id())


# The staging CTEs, followed by the five tables of the merged catalog as ``merged_<table>`` CTEs.
_MERGED_TABLES_SQL = f"""
{LOAD_STAGES_SQL},
added_tracks AS ({_ADDED_TRACKS_SQL}),
titles AS (FROM {STORED_TITLES_SQL} UNION ALL SELECT title_key, track_id FROM added_tracks),
kept_metrics AS (FROM streaming_metrics SEMI JOIN track USING (track_id)),
kept_attributes AS (FROM musical_attributes SEMI JOIN track USING (track_id)),
merged_artist AS ({_UPSERTED_ARTISTS_SQL}),
merged_track AS (FROM track UNION ALL SELECT * EXCLUDE (title_key, src_row) FROM added_tracks),
merged_artist_track AS (
    SELECT artist_id, track_id
    FROM artist_track SEMI JOIN artist USING (artist_id) SEMI JOIN track USING (track_id)
    UNION
    SELECT artist_id, track_id
    FROM new_links JOIN merged_artist USING (artist_key) JOIN titles USING (title_key)
),
merged_streaming_metrics AS ({_upserted_sql(STREAMING_METRICS, "kept_metrics", "titles")}),
merged_musical_attributes AS ({_upserted_sql(MUSICAL_ATTRIBUTES, "kept_attributes", "titles")})
"""

MERGE_CATALOG_SQL = f"""
WITH {_MERGED_TABLES_SQL}
FROM (WITH {", ".join(f"{name} AS (FROM merged_{name})" for name in TABLES)} {_NAMED_TRACKS_SQL})
"""


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the catalog before and after merging the raw rows, for review before publishing."""
    base_catalog = read_validated_catalog(spark, data_dir)
    return diff.diff_catalogs(base_catalog, _run_load(spark, data_dir, base_catalog))


def _table_diff_sql(table: Table) -> str:
    old_table = table.name
    new_table = f"merged_{table.name}"
    join_keys = ", ".join(table.primary_key)
    id_columns = f"'{table.name}' AS table_name, {join_keys}"
    statements = [
        f"SELECT DISTINCT {id_columns}, 'inserted' AS change FROM {new_table} ANTI JOIN {old_table} USING ({join_keys})",
        f"SELECT DISTINCT {id_columns}, 'deleted' AS change FROM {old_table} ANTI JOIN {new_table} USING ({join_keys})",
        *(
            f"""SELECT {id_columns}, 'updated' AS change, '{name}' AS column_name,
                       {old_table}.{name}::VARCHAR AS old_value, {new_table}.{name}::VARCHAR AS new_value
                FROM {old_table} JOIN {new_table} USING ({join_keys}) WHERE old_value IS DISTINCT FROM new_value"""
            for name in table.value_columns
        ),
    ]
    return " UNION ALL BY NAME ".join(statements)


CATALOG_DIFF_SQL = f"""
WITH {_MERGED_TABLES_SQL}
SELECT table_name, artist_id, track_id, change, column_name, old_value, new_value
FROM ({" UNION ALL BY NAME ".join(map(_table_diff_sql, TABLES.values()))})
"""
