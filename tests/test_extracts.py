"""Test extract queries on a synthetic catalog against hand-computed results."""

from datetime import date

import pytest

from cratebook.queries import extracts
from tests.helpers import assert_same_rows, collect_rows, write_tables

# Tracks 1 and 2 tie on streams and BPM, track 3 has only nulls, and rows with ID 9 are orphans.
TABLES = {
    "artist": [(1, "Bob"), (2, "ann")],
    "track": [(1, "b", 2, date(2020, 1, 1)), (2, "a", 2, date(2020, 2, 2)), (3, "c")],
    "artist_track": [(1, 1), (2, 1), (1, 2), (9, 2), (2, 3), (2, 9)],
    "streaming_metrics": [(1, 10, 3, 2), (2, 10, 4, None), (3,), (9, 5, 0, 1)],
    "musical_attributes": [
        {"track_id": 1, "bpm": 90, "acousticness": 0},
        {"track_id": 2, "bpm": 90, "acousticness": 7},
        {"track_id": 9},
    ],
}
OTHER_METRICS = [None] * 5
EXPECTED = {
    extracts.track_reach: [(1, 10, 3, 2), (2, 10, 4, 0), (3, None, 0, 0), (9, 5, 0, 1)],
    extracts.acoustic_tracks: [(2, 7)],
    extracts.track_plays: [(1, "b", 10), (2, "a", 10), (3, "c", None)],
    extracts.credit_details: [
        (1, 1, "Bob", "b", 10, 0),
        (2, 1, "ann", "b", 10, 0),
        (1, 2, "Bob", "a", 10, 7),
    ],
    extracts.teammates: [(1, 2, 1), (2, 1, 1), (1, 9, 2), (9, 1, 2)],
    extracts.plays_beside_total: [(1, 10, 25), (2, 10, 25), (3, None, 25), (9, 5, 25)],
    extracts.fastest_tracks: [(1, 90), (2, 90)],
    extracts.yearly_winners: [(2020, 1, "b", 10), (2020, 2, "a", 10)],
    extracts.above_average_artists: [(1, "Bob", 9)],
    extracts.artist_metric_sums: [
        (1, "Bob", 20, 7, 2, *OTHER_METRICS),
        (2, "ann", 10, 3, 2, *OTHER_METRICS),
    ],
    extracts.play_count_summary: [(5, 25, 8.3333, 10)],
    extracts.partner_counts: [(1, 2, 2), (2, 1, 1), (9, 1, 1)],
    extracts.track_artist_lists: [(1, "ann, Bob"), (2, "Bob"), (3, "ann"), (9, "ann")],
    extracts.releases_by_year: [(2020, 2, 2), (None, None, 1)],
    extracts.credited_plays: [(1, "b", 2, 20), (2, "a", 1, 10), (3, "c", 1, None)],
    extracts.artist_reach: [(1, 7, 2), (2, 3, 2)],
    extracts.plays_per_playlist: [(1, 3.3333), (2, 2.5), (3, None), (9, None)],
    extracts.release_years: [(1, 2020), (2, 2020), (3, None)],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_extract(spark, tmp_path, query):
    assert_same_rows(
        collect_rows(query(spark, write_tables(tmp_path, TABLES))), EXPECTED[query]
    )
