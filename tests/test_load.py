"""Test catalog loads and merges on synthetic rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cratebook import workspace
from cratebook.operators import keys
from cratebook.operators.deletion import drop_orphans
from cratebook.operators.integrity import IntegrityError, verify_keys
from cratebook.operators.ordering import number_rows
from cratebook.plans import deliveries, maintenance
from cratebook.plans.deliveries import load_deliveries
from cratebook.plans.load import add_rows, load_rows
from cratebook.sources.id_index import IdIndex
from cratebook.sources.store import TableStore, write_catalog
from cratebook.sources.tables import read_catalog, read_track_rows
from tests.helpers import (
    create_catalog,
    collect_catalog,
    make_raw_row,
    collect_rows,
    table,
)

OVERFLOW_VALUE = "9" * 20
RELEASE_DATE_FIELDS = {
    "released_year": "2020",
    "released_month": "1",
    "released_day": "2",
}
ROWS = [
    make_raw_row(10, "x" * 256, "Refused"),
    make_raw_row(
        20,
        "Rain",
        "Zoé,  Bob",
        streams=OVERFLOW_VALUE,
        in_apple_charts="1",
        bpm="90",
        energy="1",
    ),
    make_raw_row(
        30,
        "RAIN",
        "zoe, Cy",
        delivery_no=2,
        streams="500",
        in_apple_charts="2",
        **RELEASE_DATE_FIELDS
    ),
    make_raw_row(
        40,
        "Rain ",
        "Bob, Bob",
        delivery_no=2,
        artist_count="2",
        bpm=OVERFLOW_VALUE,
        **RELEASE_DATE_FIELDS
    ),
    make_raw_row(
        50, "Ráin", "Zoé", delivery_no=3, streams="oops", bpm="95", energy="3"
    ),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    return load_rows(
        table(spark, "track_rows", ROWS[::-1]), str(tmp_path_factory.mktemp("loaded"))
    )


def test_load_merges_artist_credits_and_updates_only_streams_and_bpm(loaded):
    catalog = loaded.catalog()
    tables = collect_catalog(catalog)
    assert tables["artist"] == [(1, "Refused"), (2, "zoe"), (3, "Bob"), (4, "Cy")]
    assert tables["track"] == [(1, "Rain", 0, None), (2, "Rain ", 2, date(2020, 1, 2))]
    assert tables["artist_track"] == [(2, 1), (3, 1), (3, 2), (4, 1)]
    metrics_df = catalog.streaming_metrics.select(
        "track_id", "streams", "in_apple_charts"
    )
    assert sorted(collect_rows(metrics_df)) == [(1, 0, 2), (2, 0, 0)]
    assert collect_rows(
        catalog.musical_attributes.select("track_id", "bpm", "energy")
    ) == [(1, 95, 1)]
    assert loaded.read("rejects").count() == 3


def test_merge_is_idempotent(spark, loaded, tmp_path, many_partitions):
    reloaded = load_rows(
        table(spark, "track_rows", ROWS), str(tmp_path), loaded.catalog()
    )
    assert collect_catalog(reloaded.catalog()) == collect_catalog(loaded.catalog())


def test_merge_preserves_stored_values_and_does_not_link_orphans_to_new_ids(
    spark, tmp_path
):
    base_catalog = create_catalog(
        spark,
        artist=[(5, "ann"), (9, "ANN")],
        track=[(3, "old"), (7, "Old")],
        artist_track=[(5, 3), (5, 3), (5, 8), (10, 3)],
        streaming_metrics=[(3, 1), (8, 1, 99)],
    )
    rows = [
        make_raw_row(1, "New", "Bob", streams="2"),
        make_raw_row(
            2,
            "OLD",
            "Ann",
            streams="5",
            in_spotify_playlists="6",
            **RELEASE_DATE_FIELDS
        ),
    ]
    stored_catalog = write_catalog(base_catalog, str(tmp_path)).catalog()
    merged_catalog = load_rows(
        table(spark, "track_rows", rows), str(tmp_path), stored_catalog
    ).catalog()
    tables = collect_catalog(merged_catalog)
    assert tables["artist"] == [(5, "Ann"), (9, "ANN"), (10, "Bob")]
    assert tables["track"] == [
        (3, "old", None, None),
        (7, "Old", None, None),
        (8, "New", 0, None),
    ]
    assert tables["artist_track"] == [(5, 3), (10, 8)]
    assert [row[:3] for row in tables["streaming_metrics"]] == [(3, 5, None), (8, 2, 0)]


def test_in_place_upsert_matches_merge_into_copy(spark, small_dir, tmp_path):
    catalog = read_catalog(spark, small_dir)
    raw_df = read_track_rows(spark, small_dir)
    store = write_catalog(drop_orphans(catalog), str(tmp_path / "in place"))
    add_rows(raw_df, store)
    copy_store = load_rows(raw_df, str(tmp_path / "copy"), catalog)
    assert collect_catalog(store.catalog()) == collect_catalog(copy_store.catalog())


def test_add_rows_preserves_existing_rejects_and_delivery_history(spark, tmp_path):
    delivery_df = table(spark, "track_rows", ROWS[:2])
    store = TableStore(spark, str(tmp_path))
    load_deliveries(delivery_df, store)
    add_rows(table(spark, "track_rows", ROWS[2:]), store)
    assert load_deliveries(delivery_df, store) == []
    assert store.read("rejects").count() == 3


class FailingStore(TableStore):
    """Fail the second commit after its files are written but before its manifest is published."""

    def publish(self, manifest):
        if manifest.version == 2:
            raise OSError("made-up failure")
        super().publish(manifest)


def test_deliveries_resume_after_failure_and_load_exactly_once(spark, loaded, tmp_path):
    raw_df = table(spark, "track_rows", ROWS)
    store_dir = str(tmp_path)
    with pytest.raises(OSError, match="made-up"):
        load_deliveries(raw_df, FailingStore(spark, store_dir))
    partial_catalog = TableStore(spark, store_dir).catalog()
    assert sorted(collect_rows(partial_catalog.artist)) == [
        (1, "Refused"),
        (2, "Zoé"),
        (3, "Bob"),
    ]
    verify_keys(partial_catalog)

    assert load_deliveries(raw_df, TableStore(spark, store_dir)) == [2, 3]
    assert (
        load_deliveries(raw_df.filter("delivery_no = 3"), TableStore(spark, store_dir))
        == []
    )
    final_store = TableStore(spark, store_dir)
    # Each delivery is loaded separately, so the last one restores its spelling of the artist name.
    expected_artists = [(1, "Refused"), (2, "Zoé"), (3, "Bob"), (4, "Cy")]
    assert collect_catalog(final_store.catalog()) == collect_catalog(
        loaded.catalog()
    ) | {"artist": expected_artists}
    assert sorted(collect_rows(final_store.read("rejects"))) == sorted(
        collect_rows(loaded.read("rejects"))
    )


def test_single_file_delivery_is_partitioned_across_cores(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path / "in")
    partition_sizes = []
    for delivery_no in (1, 2):
        rows = [
            make_raw_row(5000 * delivery_no + n, "Rain", "Ann", delivery_no=delivery_no)
            for n in range(5000)
        ]
        table(spark, "track_rows", rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )

    def record_partition_sizes(df, store, progress):
        partition_sizes.append(
            [n for _, n in collect_rows(df.groupBy(F.spark_partition_id()).count())]
        )

    monkeypatch.setattr(workspace, "_SMALLEST_SPLIT", 0)
    monkeypatch.setattr(deliveries, "MIN_ROWS_PER_FILE", 1)
    monkeypatch.setattr(deliveries, "add_cleaned_rows", record_partition_sizes)
    load_deliveries(
        spark.read.parquet(input_dir), TableStore(spark, str(tmp_path / "out"))
    )
    num_cores = spark.sparkContext.defaultParallelism
    assert (
        list(map(sum, partition_sizes)) == [5000, 5000]
        and max(map(max, partition_sizes)) <= 2 * 5000 / num_cores
    )


def test_delivery_is_marked_complete_when_all_rows_are_dropped(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert load_deliveries(
        table(spark, "track_rows", [make_raw_row(1, "NA", "Ann")]), store
    ) == [1]
    assert (
        deliveries.get_completed_deliveries(store) == [1]
        and store.read("track").count() == 0
    )


def test_load_deliveries_rejects_catalog_with_orphans(spark, tmp_path):
    store = write_catalog(
        create_catalog(spark, streaming_metrics=[(1, 5)]), str(tmp_path)
    )
    with pytest.raises(IntegrityError, match="orphan"):
        load_deliveries(table(spark, "track_rows", ROWS), store)


def test_merge_reads_each_raw_row_once_and_sorts_only_new_keys(
    spark, loaded, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    sorted_row_counts = []

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_number_rows(df, *args):
        sorted_row_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr(keys, "number_rows", spy_number_rows)
    raw_df = table(spark, "track_rows", [*ROWS, make_raw_row(60, "New", "Dee")])
    load_rows(
        raw_df.mapInArrow(count_rows_read, raw_df.schema),
        str(tmp_path),
        loaded.catalog(),
    )
    assert (rows_read.value, sorted_row_counts) == (6, [1, 1])


def test_id_index_is_rebuilt_only_after_another_job_changes_stored_names(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    add_rows(table(spark, "track_rows", [make_raw_row(1, "Rain", "Zoé, Bob")]), store)
    store.compact()
    index = IdIndex(store)
    assert index.current and (index.artists.highest, index.titles.highest) == (2, 1)
    assert sorted(collect_rows(index.artists.ids)) == [("bob", 2), ("zoe", 1)]

    maintenance.apply_correction(
        store,
        maintenance.make_delete_correction(table(spark, "removals", [(1, 1, None)])),
    )
    assert not IdIndex(store).current
    add_rows(table(spark, "track_rows", [make_raw_row(2, "RAIN", "BOB, Zoe")]), store)
    assert sorted(collect_rows(store.read("artist"))) == [(2, "BOB"), (3, "Zoe")]
    assert sorted(collect_rows(IdIndex(store).artists.ids)) == [("bob", 2), ("zoe", 3)]
