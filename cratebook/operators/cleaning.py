"""Clean and cast raw string fields. All transformations are row-level, so there is no shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.functions.parsing import date_from_parts, is_date_missing, whole_number
from cratebook.functions.text import NAME_SEPARATOR, is_missing, strip
from cratebook.schema import (
    ATTRIBUTES,
    CSV_NAMES,
    DATE_PARTS,
    DEFAULTS,
    KEY_AND_MODE,
    METRICS,
    NUMERIC_FIELDS,
    RAW_FIELDS,
    REQUIRED_FIELDS,
)

CLEANED_FIELDS = (*REQUIRED_FIELDS, "release_date", "bad_date", *METRICS, *ATTRIBUTES)


def conform_columns(df: DataFrame) -> DataFrame:
    """Cast all raw fields to strings, adding any missing ones with their default values.

    CSV header names are accepted as aliases. Other columns pass through unchanged.
    """
    df = df.withColumnsRenamed({header: name for name, header in CSV_NAMES.items()})
    missing_columns = [name for name in REQUIRED_FIELDS if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"The rows lack required columns: {', '.join(missing_columns)}."
        )
    dtypes = dict(df.dtypes)

    def cast_to_string(name: str) -> Column:
        if name not in dtypes:
            return F.lit(DEFAULTS.get(name)).cast("string")
        if dtypes[name] in ("float", "double"):
            # A direct cast uses scientific notation for large values, which cleaning parses as 0.
            return F.col(name).try_cast("decimal(38,6)").cast("string")
        return F.col(name).cast("string")

    return df.withColumns(
        {
            name: cast_to_string(name)
            for name in RAW_FIELDS
            if dtypes.get(name) != "string"
        }
    )


def has_required_keys() -> Column:
    """Return whether a row has both required fields: ``track_name`` and ``artist_names``."""
    return ~is_missing("track_name") & ~is_missing("artist_names")


def drop_missing_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a missing ``track_name`` or ``artist_names``."""
    return df.filter(has_required_keys())


def clean_numeric(df: DataFrame, fields: Iterable[str] = NUMERIC_FIELDS) -> DataFrame:
    """Parse strings as integers, using 0 for non-numeric values and null on 64-bit overflow."""
    return df.withColumns({name: whole_number(name) for name in fields})


def fill_missing_text(df: DataFrame) -> DataFrame:
    """Fill a missing musical key or mode with an empty string."""
    return df.withColumns(
        {
            name: F.when(is_missing(name), "").otherwise(F.col(name))
            for name in KEY_AND_MODE
        }
    )


def compose_release_date(df: DataFrame) -> DataFrame:
    """Replace the year, month and day columns with ``release_date`` and ``bad_date``.

    A missing or zero part gives a null date and is not an error. A complete but invalid date, such
    as 30 February, also gives null and sets ``bad_date`` to true.
    """
    return (
        df.withColumn("release_date", date_from_parts(*DATE_PARTS))
        .withColumn(
            "bad_date", F.col("release_date").isNull() & ~is_date_missing(*DATE_PARTS)
        )
        .drop(*DATE_PARTS)
    )


def date_status() -> Column:
    """Classify the output of ``compose_release_date`` as 'ok', 'missing' or 'invalid'."""
    null_date_status = F.when(F.col("bad_date"), "invalid").otherwise("missing")
    return F.when(F.col("release_date").isNull(), null_date_status).otherwise("ok")


def clean_fields(df: DataFrame) -> DataFrame:
    """Clean and cast every field without dropping any rows."""
    return compose_release_date(fill_missing_text(clean_numeric(df)))


def clean_tracks(df: DataFrame) -> DataFrame:
    """Run the full cleaning stage. Columns other than the raw fields pass through unchanged.

    Rows that violate catalog constraints are retained so the load can report a reject reason.
    """
    return clean_fields(drop_missing_keys(df))


def split_artists(df: DataFrame) -> DataFrame:
    """Explode credits into one row per ``artist_name``, with its zero-based position ``pos``.

    The only delimiter is a comma followed by a space. Empty and duplicate names are retained.
    """
    names = F.posexplode(F.split("artist_names", NAME_SEPARATOR)).alias(
        "pos", "artist_name"
    )
    return (
        df.select("*", names)
        .withColumn("artist_name", strip(F.col("artist_name")))
        .drop("artist_names")
    )


def extract_raw_credits(df: DataFrame) -> DataFrame:
    """Return one row per artist credit from the raw rows that have both required fields."""
    return split_artists(drop_missing_keys(df))
