"""Tests for the streaming jobs: final results, intermediate output and micro-batch replay."""

from datetime import date, datetime

import pytest

from cratebook.operators.integrity import verify_keys
from cratebook.queries import streams
from cratebook.schema import TRACK_ROWS_SCHEMA
from cratebook.sources.store import TableStore, write_catalog
from cratebook.streaming import (
    artist_totals,
    catalog_load,
    csv_folder,
    monitors,
    removals,
    resends,
)
from cratebook.streaming.runner import read_parquet_stream
from tests.helpers import (
    create_catalog,
    collect_catalog,
    make_raw_row,
    collect_rows,
    table,
    traffic,
)

FINAL_RESULT_CASES = [
    (streams.stream_csv_folder, streams.CLEANED_CSV_ROWS_SQL, []),
    (streams.stream_catalog_load, streams.LOADED_TRACK_VALUES_SQL, ["track_id"]),
    (streams.stream_artist_totals, streams.LOADED_ARTIST_TOTALS_SQL, []),
    (streams.stream_daily_quality, streams.DAILY_QUALITY_SQL, []),
    (streams.stream_drop_resent, streams.DISTINCT_ROW_VALUES_SQL, ["src_row"]),
    (streams.stream_new_artists, streams.NEW_ARTISTS_SQL, []),
    (streams.stream_weekly_gains, streams.WEEKLY_GAINS_SQL, []),
    (streams.stream_removals, streams.REMAINING_TOTALS_SQL, []),
]


class MicroBatchRunner:
    """Run a streaming job one micro-batch at a time, restarting it for each batch."""

    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.inbox = str(tmp_path / "in")
        self.folder = str(tmp_path / "out")

    def send(self, job, rows, *job_args, kind="track_rows"):
        batch_df = table(self.spark, kind, rows)
        if rows:
            batch_df.coalesce(1).write.mode("append").parquet(self.inbox)
        stream_df = read_parquet_stream(self.spark, self.inbox, batch_df.schema)
        job(stream_df, self.folder, *job_args).awaitTermination()
        return TableStore(self.spark, self.folder)

    def send_twice(self, job, rows, *job_args, kind="track_rows"):
        """Fail between the store commit and Spark's checkpoint, then restart to replay the batch."""
        original_publish = TableStore.publish

        def publish_and_fail(store, manifest):
            original_publish(store, manifest)
            raise OSError("made-up failure")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="made-up"
        ):
            patch.setattr(TableStore, "publish", publish_and_fail)
            self.send(job, rows, *job_args, kind=kind)
        return self.send(job, [], *job_args, kind=kind)


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchRunner(spark, tmp_path)


def test_late_arriving_earliest_row_updates_first_values_and_preserves_ids(feed):
    job = catalog_load.stream_catalog_load
    feed.send(
        job, [make_raw_row(50, "RAIN", "ann", streams="5", in_spotify_playlists="5")]
    )
    late_rows = [
        make_raw_row(1, "Sun", "Bob", bpm="9" * 20),
        make_raw_row(2, "Rain", "Ann, Bob", streams="2", in_spotify_playlists="2"),
    ]
    store = feed.send_twice(job, late_rows)
    tables = collect_catalog(store.catalog())
    assert tables["artist"] == [(1, "ann"), (2, "Bob")]
    assert [row[:2] for row in tables["track"]] == [(1, "Rain"), (2, "Sun")]
    assert tables["streaming_metrics"][0][:3] == (1, 5, 2)
    [rejected_row] = collect_rows(store.read("rejects"))
    assert rejected_row == (1, "musical_attributes", "Sun", "out_of_range", None)
    verify_keys(store.catalog())


def test_stream_rejects_externally_written_catalog(feed):
    write_catalog(create_catalog(feed.spark, track=[(1, "Rain")]), feed.folder)
    with pytest.raises(ValueError, match="which rows"):
        feed.send(catalog_load.stream_catalog_load, [make_raw_row(1, "RAIN", "Ann")])


def test_artist_totals_can_decrease_and_new_artist_gets_latest_stream_count(feed):
    def process_batch(*rows):
        feed.send(artist_totals.stream_artist_totals, rows)
        return sorted(
            collect_rows(artist_totals.read_artist_totals(feed.spark, feed.folder))
        )

    assert process_batch(make_raw_row(5, "Rain", "Ann", streams="90")) == [
        ("Ann", 1, 90)
    ]
    assert process_batch(make_raw_row(9, "rain", "Bob", streams="40")) == [
        ("Ann", 1, 40),
        ("Bob", 1, 40),
    ]
    assert process_batch(make_raw_row(7, "RAIN", "ANN", streams="70")) == [
        ("ANN", 1, 40),
        ("Bob", 1, 40),
    ]


def test_artist_totals_shuffle_volume_is_bounded_for_large_batch(feed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        make_raw_row(n, f"t{n % 500}", "Ann", streams=str(n // 500 + 1))
        for n in range(1000)
    ]
    feed.send(artist_totals.stream_artist_totals, rows[:500])
    with traffic(feed.spark) as metrics:
        feed.send(artist_totals.stream_artist_totals, rows[500:])
    totals_df = artist_totals.read_artist_totals(feed.spark, feed.folder)
    assert collect_rows(totals_df) == [("Ann", 500, 1000)]
    assert metrics["shuffled_rows"] < 7 * 500


def test_late_snapshot_updates_gain_for_following_week(feed):
    def process_batch(*snapshots):
        rows = [
            make_raw_row(
                day,
                "Rain",
                "Ann",
                snapshot_at=datetime(2025, 1, day, 23, 59),
                streams=str(stream_count),
            )
            for day, stream_count in snapshots
        ]
        gains_df = feed.send(monitors.stream_weekly_gains, rows).read(
            monitors.WEEKLY_GAINS
        )
        return sorted(collect_rows(gains_df.select("week_start", "gain")))

    week1, week2, week3 = (date(2025, 1, day) for day in (6, 13, 20))
    assert process_batch((12, 10), (20, 50)) == [(week1, None), (week3, 40)]
    assert process_batch((13, 60), (7, 99)) == [
        (week1, None),
        (week2, 50),
        (week3, -10),
    ]


def test_replayed_batch_is_counted_once_and_preserves_state(feed):
    job = monitors.stream_daily_quality
    snapshot_at = datetime(2025, 1, 1)
    feed.send_twice(job, [make_raw_row(1, "NA", "Ann", snapshot_at=snapshot_at)])
    store = feed.send(job, [make_raw_row(2, "Rain", "Ann", snapshot_at=snapshot_at)])
    assert collect_rows(store.read(monitors.DAILY_QUALITY)) == [
        (snapshot_at.date(), 2, 1, 0, 1, 1)
    ]


def test_removals_are_idempotent(feed):
    catalog = create_catalog(
        feed.spark,
        artist=[(1, "Ann"), (2, "Bob")],
        track=[(1, "a"), (2, "b")],
        artist_track=[(1, 1), (1, 2), (2, 1)],
        streaming_metrics=[(1, 10), (2, None)],
    )
    feed.send_twice(removals.stream_removals, [(1, 2, 1)], catalog, kind="removals")
    store = feed.send(
        removals.stream_removals, [(2, None, 1)], catalog, kind="removals"
    )
    totals_df = removals.read_remaining_totals(feed.spark, feed.folder)
    assert collect_rows(totals_df) == [(1, "Ann", 1, None, 1)]
    assert collect_rows(store.read("artist_track")) == [(1, 2)]


def test_running_query_drops_exact_duplicates_and_distinguishes_null_from_empty_string(
    feed,
):
    rows = [
        make_raw_row(1, "a", None),
        make_raw_row(2, "a", ""),
        make_raw_row(3, None, "a"),
        make_raw_row(4, "a", "null"),
    ]
    table(feed.spark, "track_rows", rows).write.parquet(feed.inbox)
    stream_df = read_parquet_stream(feed.spark, feed.inbox, TRACK_ROWS_SCHEMA)
    query = resends.stream_drop_resent(
        stream_df, feed.folder, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        second_batch = [
            make_raw_row(0, "a", None, delivery_no=2),
            make_raw_row(5, "A", ""),
        ]
        table(feed.spark, "track_rows", second_batch).write.mode("append").parquet(
            feed.inbox
        )
        query.processAllAvailable()
    finally:
        query.stop()
    deduplicated_df = feed.spark.read.parquet(feed.folder).select("src_row")
    assert sorted(collect_rows(deduplicated_df)) == [(1,), (2,), (3,), (4,), (5,)]


def test_multipart_csv_split_across_batches_is_ingested_once(feed, tmp_path):
    (tmp_path / "in" / "list").mkdir(parents=True)
    for title in "AB":
        content = f"track_name,artist(s)_name,artist_count\n{title},Ann,1\n"
        (tmp_path / "in" / "list" / f"{title}.csv").write_text(content)
    (tmp_path / "in" / "bad.csv").write_text("track_name\nC\n")
    query = csv_folder.stream_csv_folder(
        feed.spark, feed.inbox, feed.folder, files_per_batch=1
    )
    query.awaitTermination()
    store = TableStore(feed.spark, feed.folder)
    cleaned_rows = sorted(
        row[:3] for row in collect_rows(store.read(csv_folder.CLEANED_ROWS))
    )
    assert cleaned_rows == [("list", 1, "A"), ("list", 2, "B")]
    assert [row[0] for row in collect_rows(store.read("refused_files"))] == ["bad.csv"]
