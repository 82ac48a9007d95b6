from datetime import date

import pytest

from cratebook.operators.integrity import IntegrityError, verify_keys
from cratebook.plans import maintenance
from cratebook.sources.store import write_catalog
from tests.helpers import create_catalog, collect_catalog, collect_rows, table


@pytest.fixture
def catalog(spark):
    return create_catalog(
        spark,
        artist=[(1, "Ann"), (2, "Bob")],
        track=[(1, "Rain"), (2, "RAIN"), (3, "Ráin"), (4, "Sun")],
        artist_track=[(1, 1), (2, 1), (2, 4)],
        streaming_metrics=[(1, 10), (4, 40)],
        musical_attributes=[(1, 90), (2, 95)],
    )


@pytest.fixture(params=["in place", "in a copy"])
def amended(request, tmp_path):
    def run_correction(catalog, correction):
        if request.param == "in a copy":
            return maintenance.apply_correction_to_copy(
                catalog, correction, str(tmp_path)
            )
        store = write_catalog(catalog, str(tmp_path))
        maintenance.apply_correction(store, correction)
        return store

    return run_correction


def test_track_delete_cascades_to_child_rows_and_artist_delete_only_to_links(
    spark, catalog, amended
):
    removals_df = table(
        spark, "removals", [(1, 2, 1), (2, None, 1), (3, 77, None), (4,)]
    )
    updated_catalog = amended(
        catalog, maintenance.make_delete_correction(removals_df)
    ).catalog()
    assert {
        name: [row[0] for row in rows]
        for name, rows in collect_catalog(updated_catalog).items()
    } == {
        "artist": [1],
        "track": [2, 3, 4],
        "artist_track": [],
        "streaming_metrics": [4],
        "musical_attributes": [2],
    }


def test_purges_only_duplicate_tracks_without_child_rows(catalog, amended):
    store = amended(catalog, maintenance.purging_copies)
    assert collect_rows(store.read("purged_tracks")) == [(3, "Ráin", 1)]
    assert sorted(row[0] for row in collect_rows(store.read("track"))) == [1, 2, 4]


def test_drops_only_orphan_rows(spark, amended):
    valid_tables = {
        "artist": [(1, "Ann")],
        "track": [(2, "Rain")],
        "artist_track": [(1, 2)],
    }
    tables_with_orphans = valid_tables | {
        "artist_track": [(1, 2), (2, 2), (1, 1)],
        "streaming_metrics": [(1, 5)],
    }
    store = amended(
        create_catalog(spark, **tables_with_orphans), maintenance.dropping_orphans
    )
    assert collect_catalog(store.catalog()) == collect_catalog(
        create_catalog(spark, **valid_tables)
    )


def test_staged_insert_enforces_constraints_and_is_idempotent(spark, catalog, amended):
    cases = [
        ("inserted", "artist_track", {"artist_id": 3, "track_id": 5}),
        (
            "bad_column",
            "track",
            {"track_id": 5, "track_name": "x", "release_date": "soon"},
        ),
        (
            "inserted",
            "track",
            {"track_id": 5, "track_name": "", "release_date": "2020-02-29"},
        ),
        (
            "inserted",
            "artist",
            {"artist_id": 3, "artist_name": "Cy", "release_date": "soon"},
        ),
        ("duplicate", "artist", {"artist_id": 4, "artist_name": "ÁNN"}),
        ("duplicate", "artist", {"artist_id": 4, "artist_name": "Dee"}),
        ("orphan", "artist_track", {"artist_id": 4, "track_id": 1}),
        ("duplicate", "artist_track", {"artist_id": 4, "track_id": 1}),
        ("duplicate", "streaming_metrics", {"track_id": 1}),
        ("unknown_table", "Artist", {"artist_id": 9, "artist_name": "Eve"}),
    ]
    rows = [
        {"stage_id": n, "target_table": target, **row}
        for n, (_, target, row) in enumerate(cases)
    ]
    staged_df = table(spark, "staged_rows", rows)
    store = amended(catalog, maintenance.make_insert_correction(staged_df))
    assert [row[2] for row in sorted(collect_rows(store.read("verdicts")))] == [
        case[0] for case in cases
    ]
    assert store.read("refused_rows").count() == 7
    assert (5, "", None, date(2020, 2, 29)) in collect_rows(store.read("track"))
    verify_keys(store.catalog())

    tables_before_rerun = collect_catalog(store.catalog())
    rerun_store = amended(
        store.catalog(), maintenance.make_insert_correction(staged_df)
    )
    assert collect_catalog(rerun_store.catalog()) == tables_before_rerun


def test_verify_keys_reports_duplicate_key(spark):
    with pytest.raises(IntegrityError, match="ZOE"):
        verify_keys(create_catalog(spark, artist=[(1, "Zoé"), (2, "ZOE")]))
