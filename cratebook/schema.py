"""Track list columns, and the schemas, keys and constraints of the five catalog tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Cumulative play count, then each platform's playlist and chart counts, in schema order.
METRICS = (
    "streams",
    "in_spotify_playlists",
    "in_spotify_charts",
    "in_deezer_playlists",
    "in_deezer_charts",
    "in_shazam_charts",
    "in_apple_charts",
    "in_apple_playlists",
)
PLAYLIST_COUNTS = tuple(name for name in METRICS if name.endswith("_playlists"))
CHART_COUNTS = tuple(name for name in METRICS if name.endswith("_charts"))
OUTLETS = PLAYLIST_COUNTS + CHART_COUNTS

# Audio features, in schema order. Percentages are not validated against the 0 to 100 range.
PERCENTAGES = (
    "danceability",
    "energy",
    "valence",
    "liveness",
    "acousticness",
    "instrumentalness",
    "speechiness",
)
KEY_AND_MODE = ("musical_key", "musical_mode")
ATTRIBUTES = ("bpm", *KEY_AND_MODE, *PERCENTAGES)
SOUND_FEATURES = ("bpm", *PERCENTAGES)

DATE_PARTS = ("released_year", "released_month", "released_day")
REQUIRED_FIELDS = ("track_name", "artist_names", "artist_count")
RAW_FIELDS = (*REQUIRED_FIELDS, *DATE_PARTS, *METRICS, *ATTRIBUTES)
NUMERIC_FIELDS = ("artist_count", *METRICS, *SOUND_FEATURES)

# Maps each raw field to its CSV header name.
CSV_NAMES = (
    {name: name for name in RAW_FIELDS}
    | {"artist_names": "artist(s)_name", "musical_key": "key", "musical_mode": "mode"}
    | {name: f"{name}_%" for name in PERCENTAGES}
)

# Defaults for raw fields whose column is missing from the source. Missing date parts stay null.
DEFAULTS = dict.fromkeys((*METRICS, *SOUND_FEATURES), "0") | dict.fromkeys(
    KEY_AND_MODE, ""
)

# Maximum length of each stored string column, in characters.
MAX_LENGTH = {
    "artist_name": 255,
    "track_name": 255,
    "musical_key": 50,
    "musical_mode": 50,
}


class SchemaError(ValueError):
    """Raised when data does not match the schema of its target table."""


def _struct(
    column_types: dict[str, DataType], required: tuple[str, ...] = ()
) -> StructType:
    return StructType(
        [
            StructField(name, dtype, name not in required)
            for name, dtype in column_types.items()
        ]
    )


@dataclass(frozen=True)
class Table:
    """A catalog table definition. ``PARENT_TABLES`` maps each foreign key to its parent table."""

    name: str
    schema: StructType
    primary_key: tuple[str, ...]
    foreign_keys: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.primary_key]


ARTIST = Table(
    "artist",
    _struct(
        {"artist_id": LongType(), "artist_name": StringType()},
        ("artist_id", "artist_name"),
    ),
    primary_key=("artist_id",),
)
TRACK = Table(
    "track",
    _struct(
        {
            "track_id": LongType(),
            "track_name": StringType(),
            "artist_count": IntegerType(),
            "release_date": DateType(),
        },
        ("track_id", "track_name"),
    ),
    primary_key=("track_id",),
)
ARTIST_TRACK = Table(
    "artist_track",
    _struct(
        {"artist_id": LongType(), "track_id": LongType()}, ("artist_id", "track_id")
    ),
    primary_key=("artist_id", "track_id"),
    foreign_keys=("artist_id", "track_id"),
)
STREAMING_METRICS = Table(
    "streaming_metrics",
    _struct(dict.fromkeys(("track_id", *METRICS), LongType()), ("track_id",)),
    primary_key=("track_id",),
    foreign_keys=("track_id",),
)
MUSICAL_ATTRIBUTES = Table(
    "musical_attributes",
    _struct(
        dict.fromkeys(("track_id", *ATTRIBUTES), LongType())
        | dict.fromkeys(KEY_AND_MODE, StringType()),
        ("track_id",),
    ),
    primary_key=("track_id",),
    foreign_keys=("track_id",),
)

TABLES = {
    table.name: table
    for table in (ARTIST, TRACK, ARTIST_TRACK, STREAMING_METRICS, MUSICAL_ATTRIBUTES)
}
PARENT_TABLES = {"artist_id": ARTIST, "track_id": TRACK}

# Raw track rows. ``src_row`` is unique and defines the row order.
TRACK_ROWS_SCHEMA = _struct(
    {
        "src_row": LongType(),
        "delivery_no": IntegerType(),
        "snapshot_at": TimestampNTZType(),
    }
    | dict.fromkeys(RAW_FIELDS, StringType())
)
REMOVALS_SCHEMA = _struct(
    dict.fromkeys(("request_id", "artist_id", "track_id"), LongType())
)
