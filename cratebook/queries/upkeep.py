"""Queries that write, validate and correct the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratebook.operators import integrity, views
from cratebook.operators.joins import empty_dataframe
from cratebook.plans import maintenance
from cratebook.queries.loading import WIDE_TRACKS_SQL
from cratebook.queries.reports import ARTIST_LIST_SQL
from cratebook.schema import TABLES
from cratebook.sources.filesystem import write_table
from cratebook.sources.layouts import LAYOUTS, check_layouts
from cratebook.sources.store import TableStore, open_catalog, write_catalog
from cratebook.sources.tables import (
    read_with_inferred_schema,
    read_catalog,
    read_validated_catalog,
    read_table,
)
from cratebook.workspace import new_folder_path


def catalog_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, read it back, and return the union of its five tables."""
    folder = new_folder_path(spark, "catalog")
    write_catalog(read_validated_catalog(spark, data_dir), folder)
    return views.union_catalog_tables(open_catalog(spark, folder))


UNION_TABLES_SQL = f"""
SELECT table_name, artist_id, track_id, * EXCLUDE (table_name, artist_id, track_id)
FROM ({" UNION ALL BY NAME ".join(f"SELECT '{t}' AS table_name, * FROM {t}" for t in TABLES)})
"""


_CHECKED_TABLES = ("track_rows", "staged_rows", *TABLES)


def check_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored table against every declared layout and report any mismatches."""
    return empty_dataframe(
        check_layouts(
            read_with_inferred_schema(spark, f"{data_dir}/{name}.parquet")
        ).select(F.lit(name).alias("table_name"), "*")
        for name in _CHECKED_TABLES
    )


def _layout_sql(table: str, layout_name: str) -> str:
    layout = LAYOUTS[layout_name]
    expected = f"(VALUES {', '.join(map(str, layout.types.items()))}) AS needed(column_name, kind)"
    actual = f"(SELECT column_name, column_type FROM (DESCRIBE {table}))"
    select_names = (
        "SELECT coalesce(string_agg(column_name, ', ' ORDER BY column_name), '') FROM"
    )
    return f"""
    SELECT '{table}' AS table_name, '{layout_name}' AS layout,
        ({select_names} {expected} ANTI JOIN {actual} USING (column_name)) AS absent_columns,
        ({select_names} {expected} JOIN {actual} USING (column_name) WHERE column_type <>
         CASE kind WHEN 'string' THEN 'VARCHAR' WHEN 'int' THEN 'INTEGER' ELSE upper(kind) END
        ) AS mistyped_columns,
        ({select_names} {actual} ANTI JOIN {expected} USING (column_name) WHERE NOT {layout.allows_extra}
        ) AS extra_columns,
        (SELECT count(*) FROM {table}) - (
            SELECT count(*) FROM (SELECT *, 0 AS filled FROM {table})
            WHERE COLUMNS(lambda name: name IN {(*layout.not_null, "filled")}) IS NOT NULL
        ) AS null_rows"""


CHECK_TABLE_LAYOUTS_SQL = f"""
SELECT *, absent_columns || mistyped_columns || extra_columns = '' AND null_rows = 0 AS accepted
FROM ({" UNION ALL ".join(_layout_sql(table, x) for table in _CHECKED_TABLES for x in LAYOUTS)})
"""


def track_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as a denormalized table with one row per track."""
    sheet_df = views.track_sheet(read_catalog(spark, data_dir))
    return write_table(sheet_df, new_folder_path(spark, "track_sheet"))


TRACK_SHEET_SQL = WIDE_TRACKS_SQL.format(
    artists=f"""(SELECT {ARTIST_LIST_SQL} FROM artist_track JOIN artist USING (artist_id)
                 WHERE artist_track.track_id = track.track_id) AS artists"""
)


def _write_corrected_copy(
    spark: SparkSession, data_dir: str, correction: maintenance.Correction
) -> TableStore:
    folder = new_folder_path(spark, "catalog")
    return maintenance.apply_correction_to_copy(
        read_catalog(spark, data_dir), correction, folder
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog with all ``removals`` applied, and return the IDs of the remaining rows."""
    store = _write_corrected_copy(
        spark,
        data_dir,
        maintenance.make_delete_correction(read_table(spark, data_dir, "removals")),
    )
    return views.union_catalog_tables(store.catalog()).select(
        "table_name", "artist_id", "track_id"
    )


CASCADE_DELETE_SQL = f"""
SELECT table_name, artist_id, track_id FROM ({UNION_TABLES_SQL})
ANTI JOIN (SELECT artist_id FROM removals) USING (artist_id)
ANTI JOIN (SELECT track_id FROM removals) USING (track_id)
"""


def purge_track_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge duplicate tracks with no child rows from a catalog copy, and return those tracks."""
    return _write_corrected_copy(spark, data_dir, maintenance.purging_copies).read(
        maintenance.PURGED_TRACKS
    )


PURGE_TRACK_COPIES_SQL = """
FROM (SELECT track_id, track_name,
             min(track_id) OVER (PARTITION BY lower(strip_accents(track_name))) AS original_track_id
      FROM track)
ANTI JOIN artist_track USING (track_id) ANTI JOIN streaming_metrics USING (track_id)
ANTI JOIN musical_attributes USING (track_id)
WHERE track_id <> original_track_id
"""


def _read_with_staged_keys(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    staged_df = read_table(spark, data_dir, "staged_rows")
    return integrity.with_staged_keys(read_catalog(spark, data_dir), staged_df)


# ``entries`` holds the stored and staged rows with their own table's key columns.
# ``claims`` holds one row per entry and non-null unique key.
_KEY_ENTRIES_SQL = f"""
entries AS (
    SELECT table_name, stage_id,
           if(table_name LIKE 'artist%', artist_id, NULL) AS artist_id,
           if(table_name <> 'artist', track_id, NULL) AS track_id,
           if(table_name = 'artist', artist_name, NULL) AS artist_name
    FROM (SELECT table_name, NULL AS stage_id, artist_id, track_id, artist_name
          FROM ({UNION_TABLES_SQL})
          UNION ALL
          SELECT target_table, stage_id, artist_id, track_id, artist_name
          FROM staged_rows WHERE target_table IN {tuple(TABLES)})
),
claims AS (
    SELECT * REPLACE (NULL AS artist_name), 'primary' AS key_name, NULL AS artist_key FROM entries
    WHERE (artist_id IS NOT NULL OR table_name NOT LIKE 'artist%')
      AND (track_id IS NOT NULL OR table_name = 'artist')
    UNION ALL
    SELECT * REPLACE (NULL AS artist_id), 'artist_name', lower(strip_accents(artist_name))
    FROM entries WHERE artist_name IS NOT NULL
)
"""


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that would be duplicated if all staged rows were inserted."""
    return integrity.check_unique_keys(_read_with_staged_keys(spark, data_dir))


CHECK_UNIQUE_KEYS_SQL = f"""
WITH {_KEY_ENTRIES_SQL}
SELECT table_name, key_name, artist_id, track_id, min(artist_name) AS artist_name,
       count(*) AS n_rows
FROM claims GROUP BY table_name, key_name, artist_id, track_id, artist_key HAVING n_rows > 1
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys that would have no parent row if all staged rows were inserted."""
    return integrity.check_foreign_keys(_read_with_staged_keys(spark, data_dir))


CHECK_FOREIGN_KEYS_SQL = f"""
WITH {_KEY_ENTRIES_SQL},
ids AS (UNPIVOT entries ON artist_id, track_id INTO NAME column_name VALUE missing_id)
SELECT table_name, column_name, missing_id, count(*) AS n_rows
FROM ids ANTI JOIN (FROM ids WHERE table_name IN ('artist', 'track'))
USING (column_name, missing_id) GROUP BY ALL
"""


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column constraint violations in the staged rows."""
    return integrity.check_column_rules(read_table(spark, data_dir, "staged_rows"))


CHECK_COLUMN_RULES_SQL = f"""
SELECT stage_id, column_name, target_table, rule FROM (
    UNPIVOT (
        SELECT stage_id, target_table,
            CASE WHEN target_table LIKE 'artist%' AND artist_id IS NULL
                 THEN 'not_null' END AS artist_id,
            CASE WHEN target_table <> 'artist' AND track_id IS NULL THEN 'not_null' END AS track_id,
            CASE WHEN target_table <> 'artist' THEN NULL WHEN artist_name IS NULL THEN 'not_null'
                 WHEN length(artist_name) > 255 THEN 'too_long' END AS artist_name,
            CASE WHEN target_table <> 'track' THEN NULL WHEN track_name IS NULL THEN 'not_null'
                 WHEN length(track_name) > 255 THEN 'too_long' END AS track_name,
            CASE WHEN target_table = 'track' AND artist_count NOT BETWEEN -2147483648 AND 2147483647
                 THEN 'out_of_range' END AS artist_count,
            CASE WHEN target_table = 'track' AND (length(release_date) <> 10 OR
                      release_date IS DISTINCT FROM TRY_CAST(release_date AS DATE)::VARCHAR)
                 THEN 'bad_date' END AS release_date,
            CASE WHEN target_table = 'musical_attributes' AND length(musical_key) > 50
                 THEN 'too_long' END AS musical_key,
            CASE WHEN target_table = 'musical_attributes' AND length(musical_mode) > 50
                 THEN 'too_long' END AS musical_mode
        FROM staged_rows WHERE target_table IN {tuple(TABLES)}
    ) ON COLUMNS(* EXCLUDE (stage_id, target_table)) INTO NAME column_name VALUE rule
)
"""


def checked_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the valid staged rows into a catalog copy, and return each staged row's verdict."""
    correction = maintenance.make_insert_correction(
        read_table(spark, data_dir, "staged_rows")
    )
    return _write_corrected_copy(spark, data_dir, correction).read(maintenance.VERDICTS)


CHECKED_INSERT_SQL = f"""
WITH {_KEY_ENTRIES_SQL},
bad AS (SELECT stage_id FROM ({CHECK_COLUMN_RULES_SQL})),
repeated AS (
    SELECT stage_id FROM claims ANTI JOIN bad USING (stage_id)
    QUALIFY row_number() OVER (PARTITION BY table_name, key_name, artist_id, track_id, artist_key
                               ORDER BY stage_id NULLS FIRST) > 1
),
candidates AS (FROM entries ANTI JOIN bad USING (stage_id) ANTI JOIN repeated USING (stage_id)),
orphans AS (
    SELECT stage_id FROM candidates
    WHERE artist_id IS NOT NULL
          AND artist_id NOT IN (SELECT artist_id FROM candidates WHERE table_name = 'artist')
       OR track_id IS NOT NULL
          AND track_id NOT IN (SELECT track_id FROM candidates WHERE table_name = 'track')
)
SELECT stage_id, target_table,
       CASE WHEN target_table NOT IN {tuple(TABLES)} THEN 'unknown_table'
            WHEN stage_id IN (FROM bad) THEN 'bad_column'
            WHEN stage_id IN (FROM repeated) THEN 'duplicate'
            WHEN stage_id IN (FROM orphans) THEN 'orphan' ELSE 'inserted' END AS verdict
FROM staged_rows
"""


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists and tracks missing a related row, and tracks with a wrong ``artist_count``."""
    return integrity.check_relationships(read_catalog(spark, data_dir))


CHECK_RELATIONSHIPS_SQL = """
WITH links AS (FROM artist_track JOIN artist USING (artist_id) JOIN track USING (track_id))
SELECT 'artist' AS entity, artist_id AS entity_id, 'no_track' AS issue
FROM artist ANTI JOIN links USING (artist_id)
UNION ALL SELECT 'track', track_id, 'no_artist' FROM track ANTI JOIN links USING (track_id)
UNION ALL SELECT 'track', track_id, 'no_metrics'
          FROM track ANTI JOIN streaming_metrics USING (track_id)
UNION ALL SELECT 'track', track_id, 'no_attributes'
          FROM track ANTI JOIN musical_attributes USING (track_id)
UNION ALL SELECT 'track', track_id, 'count_differs'
          FROM links GROUP BY track_id, artist_count HAVING count(*) <> artist_count
"""
