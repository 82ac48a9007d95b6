"""Tests for shuffle volume per micro-batch of the catalog stream, using synthetic data."""

from cratebook.operators.changes import upsert
from cratebook.operators.joins import prune_stored_rows
from cratebook.sources.store import TableStore
from cratebook.streaming.catalog_load import stream_catalog_load
from tests.helpers import make_raw_row, shuffled_rows, table, traffic
from tests.test_streaming import MicroBatchRunner

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_catalog_load_shuffle_volume_is_bounded_for_large_batch(
    spark, settings, tmp_path
):
    settings(NO_BROADCAST_CONF)
    runner = MicroBatchRunner(spark, tmp_path)
    rows = [make_raw_row(n, f"t{n % 500}", f"a{n % 5}") for n in range(1000)]
    runner.send(stream_catalog_load, rows[:500])
    with traffic(spark) as metrics:
        store = runner.send(stream_catalog_load, rows[500:])
    assert store.read("track").count() == 500
    assert metrics["shuffled_rows"] < 9 * 500


def test_join_on_id_reuses_deduplication_shuffle(spark, settings, tmp_path):
    settings(NO_BROADCAST_CONF)
    store = TableStore(spark, str(tmp_path))
    for name in ("old", "new"):
        artists_df = table(spark, "artist", [(n, name) for n in range(100)])
        store.commit([upsert("artist", artists_df, ["artist_id"])])
    joined_df = store.read("artist").join(
        spark.range(100).toDF("artist_id"), "artist_id"
    )
    assert shuffled_rows(joined_df) == 200 + 100 + 100
    assert [row.artist_name for row in joined_df.collect()] == ["new"] * 100


def test_stored_rows_are_pruned_only_for_small_batches(spark):
    stored_df = spark.range(1000)
    assert prune_stored_rows(stored_df, spark.range(10), "id").count() == 10
    assert prune_stored_rows(stored_df, spark.range(500), "id") is stored_df
