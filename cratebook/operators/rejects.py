"""Identify rejected rows and reject reasons for each catalog table. Rejects never fail a load."""

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.functions.text import NAME_SEPARATOR, strip
from cratebook.operators.changes import Change, upsert
from cratebook.operators.cleaning import clean_tracks, split_artists
from cratebook.schema import (
    ARTIST,
    KEY_AND_MODE,
    MAX_LENGTH,
    METRICS,
    MUSICAL_ATTRIBUTES,
    SOUND_FEATURES,
    STREAMING_METRICS,
    TRACK,
)

REJECTS = "rejects"


def too_long(column: str) -> Column:
    """Return whether a string exceeds the character limit of its catalog column."""
    return F.length(column) > MAX_LENGTH[column]


def exceeds_int32(column: str) -> Column:
    return ~F.col(column).between(-(2**31), 2**31 - 1)


def _has_overflow(columns: Iterable[str]) -> Column:
    """Return whether any column is null, which for a cleaned number means 64-bit overflow."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def artist_reject_reason() -> Column:
    """Return the reject reason if any artist in a cleaned row is invalid, otherwise null."""
    names = F.split("artist_names", NAME_SEPARATOR)
    max_length = MAX_LENGTH["artist_name"]
    return F.when(
        F.exists(names, lambda name: F.length(strip(name)) > max_length), "too_long"
    )


@cache
def track_refusal() -> Column:
    """Return the reject reason for a cleaned row's track, or null if valid.

    A rejected track also produces no links, metrics or attributes.
    """
    return (
        F.when(too_long("track_name"), "too_long")
        .when(
            _has_overflow(["artist_count"]) | exceeds_int32("artist_count"),
            "out_of_range",
        )
        .when(F.col("bad_date"), "bad_date")
    )


@cache
def metrics_refusal() -> Column:
    """Return the reject reason for a cleaned row's metrics, or null if valid."""
    return F.when(_has_overflow(METRICS), "out_of_range")


@cache
def attributes_refusal() -> Column:
    """Return the reject reason for a cleaned row's attributes, or null if valid."""
    any_too_long = reduce(or_, map(too_long, KEY_AND_MODE))
    return F.when(any_too_long, "too_long").when(
        _has_overflow(SOUND_FEATURES), "out_of_range"
    )


def is_loadable() -> Column:
    """Return whether a cleaned row passes track validation."""
    return track_refusal().isNull()


def get_loadable_rows(df: DataFrame) -> DataFrame:
    """Clean raw rows and keep those that pass track validation."""
    return clean_tracks(df).filter(is_loadable())


def find_load_rejects(cleaned_df: DataFrame) -> DataFrame:
    """Return ``src_row, target_table, natural_key, reason`` for every rejected insert."""
    artist_rejects = (
        split_artists(
            cleaned_df.filter(F.length("artist_names") > MAX_LENGTH["artist_name"])
        )
        .filter(too_long("artist_name"))
        .select(
            "src_row",
            F.lit(ARTIST.name).alias("target_table"),
            F.col("artist_name").alias("natural_key"),
            F.lit("too_long").alias("reason"),
        )
        .distinct()
    )
    reasons = {
        TRACK.name: track_refusal(),
        STREAMING_METRICS.name: F.when(is_loadable(), metrics_refusal()),
        MUSICAL_ATTRIBUTES.name: F.when(is_loadable(), attributes_refusal()),
    }
    row_rejects = (
        cleaned_df.withColumns({"natural_key": F.col("track_name"), **reasons})
        .unpivot(["src_row", "natural_key"], list(reasons), "target_table", "reason")
        .filter(F.col("reason").isNotNull())
    )
    return artist_rejects.unionByName(row_rejects)


def record_rejects(rejects: DataFrame) -> Change:
    """Build an idempotent upsert of rejects. ``source`` is a track list name, null for raw rows."""
    if "source" not in rejects.columns:
        rejects = rejects.withColumn("source", F.lit(None).cast("string"))
    return upsert(
        REJECTS, rejects, ["source", "src_row", "target_table", "natural_key"]
    )
