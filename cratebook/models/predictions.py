"""Predict stream counts, chart success and musical mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.functions.exact import row_total
from cratebook.models.linear import fit_probability, fit_regression
from cratebook.operators.views import is_charted, get_tracks_with_metrics
from cratebook.schema import OUTLETS, PERCENTAGES, PLAYLIST_COUNTS, SOUND_FEATURES

FIRST_NEW_YEAR = 2022


def _join_track_attributes(catalog: Catalog) -> DataFrame:
    return get_tracks_with_metrics(catalog).join(catalog.musical_attributes, "track_id")


def _released_before(year: int) -> Column:
    return F.coalesce(F.year("release_date") < year, F.lit(False))


def _log_scale(count: Column) -> Column:
    return F.log1p(F.greatest(count.cast("double"), F.lit(0.0)))


def _count_features(columns: Sequence[str]) -> list[Column]:
    """Return log-scaled counts plus ``count > 0`` indicators, since 0 often means "unknown"."""
    counts = [F.col(name) for name in columns]
    return [
        *map(_log_scale, counts),
        *(F.coalesce(count > 0, F.lit(False)) for count in counts),
    ]


def _audio_features() -> list[Column]:
    """Return tempo, audio percentage and mode features.

    The asinh transform is roughly linear for typical values and dampens outliers.
    """
    return [
        F.asinh(F.coalesce("bpm", F.lit(120)) / 120 - 1),
        *(F.asinh(F.coalesce(name, F.lit(50)) / 100 - 0.5) for name in PERCENTAGES),
        F.lower("musical_mode").eqNullSafe("major"),
    ]


def predict_streams(
    catalog: Catalog, first_new_year: int = FIRST_NEW_YEAR
) -> DataFrame:
    """Predict log streams from playlist, chart and audio features, training on older tracks.

    Returns ``track_id, log_streams, predicted_log_streams`` for tracks outside the training set.
    """
    tracks = _join_track_attributes(catalog).withColumn(
        "log_streams", F.when(F.col("streams") > 0, F.log("streams"))
    )
    is_train = _released_before(first_new_year) & F.col("log_streams").isNotNull()
    features = [*_count_features(OUTLETS), *_audio_features()]
    prediction = fit_regression(
        tracks.filter(is_train), F.col("log_streams"), features, 1e-3
    )
    return tracks.filter(~is_train).select(
        "track_id", "log_streams", prediction.alias("predicted_log_streams")
    )


def predict_charting(
    catalog: Catalog, first_new_year: int = FIRST_NEW_YEAR
) -> DataFrame:
    """Predict charting probability from playlist and audio features, training on older tracks.

    Returns ``track_id, charted, probability`` for tracks outside the training set.
    """
    tracks = _join_track_attributes(catalog).withColumn("charted", is_charted())
    is_train = _released_before(first_new_year)
    features = [
        _log_scale(row_total(PLAYLIST_COUNTS)),
        *_count_features(PLAYLIST_COUNTS),
        *_audio_features(),
    ]
    probability = fit_probability(
        tracks.filter(is_train), F.col("charted"), features, 1e-3
    )
    return tracks.filter(~is_train).select(
        "track_id", "charted", probability.alias("probability")
    )


def predict_missing_mode(catalog: Catalog) -> DataFrame:
    """Impute missing modes with a major/minor classifier trained on tempo and audio percentages.

    Returns ``track_id, known, p_major, filled_mode`` for every row that has all eight features.
    """
    mode = F.lower(F.coalesce("musical_mode", F.lit("")))
    tracks = catalog.musical_attributes.dropna(subset=list(SOUND_FEATURES))
    tracks = tracks.withColumn("known", mode.isin("major", "minor"))
    features = [F.col(name) for name in SOUND_FEATURES]
    p_major = fit_probability(tracks.filter("known"), mode == "major", features, 0.0)
    is_major = F.when(F.col("known"), mode == "major").otherwise(
        F.col("p_major") >= 0.5
    )
    return tracks.withColumn("p_major", p_major).select(
        "track_id",
        "known",
        "p_major",
        F.when(is_major, "Major").otherwise("Minor").alias("filled_mode"),
    )
