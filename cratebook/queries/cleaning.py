"""Queries for each ``track_rows`` cleaning step and for the full cleaning pipeline."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.functions.text import MISSING_TOKENS
from cratebook.operators import cleaning
from cratebook.schema import DATE_PARTS, KEY_AND_MODE, NUMERIC_FIELDS
from cratebook.sources.tables import read_track_rows

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = (
    rf"'^{_WHITESPACE_PATTERN}*([+-]?[0-9]+)(\.[0-9]*)?{_WHITESPACE_PATTERN}*$'"
)


def missing_sql(column: str) -> str:
    return f"(coalesce({column}, '') IN {MISSING_TOKENS})"


def digits_sql(column: str) -> str:
    return (
        f"nullif(regexp_extract(replace({column}, ',', ''), {_NUMBER_PATTERN}, 1), '')"
    )


_NUMBERS_SQL = ", ".join(
    f"TRY_CAST(coalesce({digits_sql(name)}, '0') AS BIGINT) AS {name}"
    for name in NUMERIC_FIELDS
)
_TEXTS_SQL = ", ".join(
    f"if({missing_sql(name)}, '', {name}) AS {name}" for name in KEY_AND_MODE
)


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows that are missing a title or artist credits."""
    valid_df = cleaning.drop_missing_keys(read_track_rows(spark, data_dir))
    return valid_df.select("src_row", "track_name", "artist_names")


DROP_MISSING_KEYS_SQL = f"""
SELECT src_row, track_name, artist_names FROM track_rows
WHERE NOT {missing_sql("track_name")} AND NOT {missing_sql("artist_names")}
"""


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric fields of each raw row as integers."""
    cleaned_df = cleaning.clean_numeric(read_track_rows(spark, data_dir))
    return cleaned_df.select("src_row", *NUMERIC_FIELDS)


CLEAN_NUMERIC_SQL = f"SELECT src_row, {_NUMBERS_SQL} FROM track_rows"


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's musical key and mode, filling missing values with empty strings."""
    filled_df = cleaning.fill_missing_text(read_track_rows(spark, data_dir))
    return filled_df.select("src_row", *KEY_AND_MODE)


FILL_MISSING_TEXT_SQL = f"SELECT src_row, {_TEXTS_SQL} FROM track_rows"


def compose_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's release date and its status: ``ok``, ``missing`` or ``invalid``."""
    dates_df = cleaning.compose_release_date(read_track_rows(spark, data_dir))
    return dates_df.select(
        "src_row", "release_date", cleaning.date_status().alias("date_status")
    )


COMPOSE_RELEASE_DATE_SQL = f"""
WITH parts AS (
    SELECT src_row, {" OR ".join(map(missing_sql, DATE_PARTS))} AS lacks_part,
           TRY_CAST(regexp_extract(released_year, {_NUMBER_PATTERN}, 1) AS INT) AS y,
           TRY_CAST(regexp_extract(released_month, {_NUMBER_PATTERN}, 1) AS INT) AS m,
           TRY_CAST(regexp_extract(released_day, {_NUMBER_PATTERN}, 1) AS INT) AS d
    FROM track_rows
)
SELECT src_row, CASE WHEN y BETWEEN 1 AND 9999 THEN try(make_date(y, m, d)) END AS release_date,
       CASE WHEN lacks_part OR 0 IN (y, m, d) THEN 'missing'
            WHEN release_date IS NULL THEN 'invalid' ELSE 'ok' END AS date_status
FROM parts
"""


def split_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw credits into one row per artist name."""
    credits = cleaning.extract_raw_credits(read_track_rows(spark, data_dir))
    return credits.select("src_row", "pos", "artist_name")


SPLIT_ARTISTS_SQL = f"""
SELECT src_row, (generate_subscripts(names, 1) - 1)::INT AS pos,
       regexp_replace(unnest(names), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS artist_name
FROM (SELECT src_row, string_split(artist_names, ', ') AS names FROM ({DROP_MISSING_KEYS_SQL}))
"""


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a title and credits, with each field cast to its type."""
    cleaned_df = cleaning.clean_tracks(read_track_rows(spark, data_dir))
    return cleaned_df.select("src_row", *cleaning.CLEANED_FIELDS)


CLEAN_TRACKS_SQL = f"""
SELECT src_row, {", ".join(cleaning.CLEANED_FIELDS)}
FROM ({DROP_MISSING_KEYS_SQL})
JOIN ({CLEAN_NUMERIC_SQL}) USING (src_row)
JOIN ({FILL_MISSING_TEXT_SQL}) USING (src_row)
JOIN (SELECT *, date_status = 'invalid' AS bad_date FROM ({COMPOSE_RELEASE_DATE_SQL}))
USING (src_row)
"""
