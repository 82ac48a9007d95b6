"""Test exact analytics and data quality checks on synthetic rows against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from cratebook.analytics import artists, estimates, identity, quality, tracks
from cratebook.operators.diff import diff_catalogs
from tests.helpers import (
    assert_same_rows,
    create_catalog,
    make_raw_row,
    collect_rows,
    table,
)


@pytest.fixture(scope="module")
def catalog(spark):
    """Ann and Bob tie at 90 streams, and Cy has no tracks. Artist 9 and track 9 do not exist."""
    attribute_columns = (
        "track_id",
        "bpm",
        "musical_key",
        "musical_mode",
        "danceability",
    )
    return create_catalog(
        spark,
        artist=[(1, "Bob"), (2, "Ann"), (3, "Cy")],
        track=[
            (1, "b", 2, date(2020, 1, 1)),
            (2, "a", 1, date(2023, 1, 1)),
            (3, "c", 1, None),
            (4, "d", 1, date(2020, 12, 31)),
        ],
        artist_track=[(1, 1), (2, 1), (1, 2), (9, 2), (2, 3), (2, 4), (2, 9)],
        streaming_metrics=[
            (1, 60, 1, 2),
            (2, 30, 4, 0),
            (3, 30, None, None),
            (4, None, 0, 5),
            (9, 7, 1, 1),
        ],
        musical_attributes=[
            dict(zip(attribute_columns, row))
            for row in [
                (1, 100, "G", "Major", 10),
                (2, 120, "C", None, None),
                (4, 90, "", "Major", 30),
                (9, 80),
            ]
        ],
    )


def assert_result_rows(df, expected, columns=None):
    assert_same_rows(
        collect_rows(df.select(columns.split()) if columns else df), expected
    )


def test_artist_scorecard(catalog):
    assert_result_rows(
        artists.artist_scorecard(catalog),
        [
            (1, "Bob", 2, 90, 5, 2, 7 / 15, 2, 1),
            (2, "Ann", 3, 90, 1, 7, 8 / 15, 1, 1),
            (3, "Cy", 0, None, 0, 0, 0.0, 0, None),
        ],
    )


def test_top_tracks_per_artist(catalog):
    assert_result_rows(
        artists.top_tracks_per_artist(catalog),
        [
            (1, 1, "b", 2 / 3),
            (1, 2, "a", 1 / 3),
            (2, 1, "b", 2 / 3),
            (2, 2, "c", 1 / 3),
        ],
        "artist_id place track_name streams_share",
    )


def test_top_artists_per_year(catalog):
    assert_result_rows(
        artists.top_artists_per_year(catalog),
        [
            (2020, 1, 2, "Ann", 1, 60),
            (2020, 2, 1, "Bob", 1, 60),
            (2023, 1, 1, "Bob", 1, 30),
        ],
    )


def test_artist_year_history(catalog):
    assert_result_rows(
        artists.artist_year_history(catalog),
        [
            (1, 2020, 1, 60, 60, None, None),
            (1, 2023, 1, 30, 90, 2020, -30),
            (2, 2020, 2, 60, 60, None, None),
        ],
    )


def test_split_credit_streams(catalog):
    assert_result_rows(
        artists.split_credit_streams(catalog),
        [(1, "Bob", 30, 60, 60.0), (2, "Ann", 30, 60, 60.0)],
    )


def test_artist_sound_profile(catalog):
    assert_result_rows(
        artists.artist_sound_profile(catalog),
        [(1, 2, 10.0, None, 110.0, "C"), (2, 2, 20.0, None, 95.0, "G")],
        "artist_id tracks avg_danceability avg_energy median_bpm top_key",
    )


def test_artist_concentration(catalog):
    assert_result_rows(
        artists.artist_concentration(catalog),
        [(1, 1, 90, 0.5, 0.5), (51, 1, 90, 0.5, 1.0)],
    )


def test_track_ranking(catalog):
    assert_result_rows(
        tracks.track_ranking(catalog),
        [
            (1, "b", 2020, 60, 1, 1, 1.0),
            (2, "a", 2023, 30, 2, 1, 2 / 3),
            (3, "c", None, 30, 2, None, 2 / 3),
        ],
    )


def test_sound_by_year(catalog):
    assert_result_rows(
        tracks.sound_by_year(catalog),
        [
            (2020, "bpm", 2, 95.0, math.sqrt(50), 95.0, 100.0),
            (2020, "danceability", 2, 20.0, math.sqrt(200), 20.0, 10.0),
            (2023, "bpm", 1, 120.0, None, 120.0, 120.0),
        ],
    )


def test_key_mode_summary(catalog):
    assert_result_rows(
        tracks.key_mode_summary(catalog)
        .filter("group_level != 'key_mode'")
        .drop("avg_energy"),
        [
            ("all", None, None, 4, 97, 20.0),
            ("mode", None, "Major", 2, 60, 20.0),
            ("mode", None, "", 2, 37, None),
            ("key", "G", None, 1, 60, 10.0),
            ("key", "C", None, 1, 30, None),
            ("key", "", None, 2, 7, 30.0),
        ],
    )


def test_team_size_summary(catalog):
    assert_result_rows(
        tracks.team_size_summary(catalog),
        [(1, 3, 60, 30.0, 1 / 3), (2, 1, 60, 60.0, 1.0)],
    )


def test_platform_overlap(catalog):
    overlap_df = tracks.platform_overlap(catalog)
    assert_result_rows(
        overlap_df.filter("tracks_both > 0"),
        [("in_spotify_charts", "in_spotify_playlists", 3, 3, 2, 0.5)],
    )
    assert overlap_df.filter("jaccard IS NULL").count() == 10


def test_measure_correlations(catalog):
    bpm_correlations_df = tracks.measure_correlations(catalog).filter(
        "measure_a = 'bpm'"
    )
    assert_result_rows(
        bpm_correlations_df.filter(
            "measure_b IN ('danceability', 'energy', 'in_spotify_playlists')"
        ),
        [
            ("danceability", 2, -1.0),
            ("energy", 0, None),
            ("in_spotify_playlists", 4, 25 / math.sqrt(875)),
        ],
        "measure_b tracks correlation",
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Title b appears three times; its last row is a late-arriving snapshot. Row 4 has no title."""
    return table(
        spark,
        "track_rows",
        [
            make_raw_row(
                1, "B", "Ann, Bob", streams="1,000", snapshot_at=datetime(2025, 1, 2)
            ),
            make_raw_row(
                2, "b", "ANN", streams="9" * 20, snapshot_at=datetime(2025, 1, 3)
            ),
            make_raw_row(
                3,
                "b",
                "Bot, Ann",
                streams="many",
                in_spotify_playlists="1",
                snapshot_at=datetime(2025, 1, 1),
            ),
            make_raw_row(4, None, "Anne", streams="-2.5"),
            make_raw_row(5, "new", "Bot, oBb"),
        ],
    )


def test_raw_field_profile(rows):
    profile_df = quality.raw_field_profile(rows).filter(
        "field_name IN ('streams', 'bpm')"
    )
    assert_result_rows(
        profile_df,
        [(1, "streams", 1, 2, 1, 1, -2, 1000), (1, "bpm", 5, 0, 0, 0, None, None)],
    )


def test_reconcile_metrics(rows, catalog):
    mismatches_df = quality.reconcile_metrics(rows, catalog)
    assert_result_rows(
        mismatches_df.dropna(),
        [(1, "streams", 60, 0, 3), (1, "in_spotify_charts", 2, 0, 3)],
    )
    assert mismatches_df.filter("stored_value IS NULL").count() == 5


def test_stale_overwrites(rows):
    assert_result_rows(quality.stale_overwrites(rows), [(3, "b", 0, 1, 1000)])


def test_title_collisions(rows):
    assert_result_rows(identity.title_collisions(rows), [(1, "B", 3, 2, 3)])


def test_artist_spellings(rows):
    assert_result_rows(
        identity.artist_spellings(rows), [("Ann", "ANN", 2, 1), ("ANN", "ANN", 1, 2)]
    )


def test_misspelled_artists(rows, catalog):
    assert_result_rows(
        identity.misspelled_artists(rows, catalog.artist), [("bot", 1, "Bob", 2)]
    )


def test_composed_and_decomposed_names_resolve_to_same_artist(spark):
    composed, decomposed = "ज़र", "ज़र"
    raw_df = table(
        spark,
        "track_rows",
        [make_raw_row(1, "a", composed), make_raw_row(2, "b", decomposed)],
    )
    assert identity.misspelled_artists(
        raw_df, table(spark, "artist", [(1, decomposed)])
    ).isEmpty()
    assert estimates.approx_frequent_artists(raw_df).count() == 1


def test_catalog_diff(spark):
    old_catalog = create_catalog(
        spark,
        artist=[(1, "Zoe"), (2, "Bob")],
        track=[(1, "a", None, None)],
        artist_track=[(1, 1), (1, 1)],
    )
    new_catalog = create_catalog(
        spark,
        artist=[(1, "Zoé")],
        track=[(1, "a", None, date(1, 2, 3))],
        artist_track=[(1, 1), (3, 1)],
    )
    assert_result_rows(
        diff_catalogs(old_catalog, new_catalog),
        [
            ("artist", 1, None, "updated", "artist_name", "Zoe", "Zoé"),
            ("artist", 2, None, "deleted", None, None, None),
            ("track", None, 1, "updated", "release_date", None, "0001-02-03"),
            ("artist_track", 3, 1, "inserted", None, None, None),
        ],
    )
