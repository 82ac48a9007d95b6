"""Shared streaming utilities: file sources, checkpointing and an exactly-once sink.

Each job takes a trigger ``interval`` such as ``"1 minute"``. Without one, it processes all
available data and stops, and the next run resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cratebook.operators.changes import Change
from cratebook.sources.filesystem import escape_glob
from cratebook.sources.store import TableStore
from cratebook.workspace import scratch_scope

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    inbox: str,
    file_format: str,
    schema: StructType | str,
    **options,
) -> DataFrame:
    """Read the files that arrive in ``inbox`` as a streaming DataFrame."""
    # Moved files keep their modification time, and by default Spark skips files over a week old.
    reader = spark.readStream.options(maxFileAge="36500d", **options)
    return reader.load(escape_glob(inbox), file_format, schema)


def read_parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files that arrive in ``inbox`` as a streaming DataFrame."""
    return read_file_stream(spark, inbox, "parquet", schema)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint inside the output folder, so the two stay in sync.

    There is no watermark: late rows are always processed, so state never expires. State is kept in
    RocksDB rather than on the heap, unless the session configures its own state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{folder}/_progress").trigger(
        **trigger
    )
    # A query copies the session config on start, so these settings can be reverted right after.
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_new_batch(
    stream: DataFrame,
    folder: str,
    commit: Callable[[DataFrame, TableStore, dict], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``commit`` to write each new micro-batch and its progress to the tables in ``folder``.

    The progress records the batch id, so a committed batch that Spark replays after a failure is
    detected and skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Reopen the store for each batch, because it may have been compacted since the last one.
        store = TableStore(stream.sparkSession, folder)
        if batch_id <= store.progress.get("batch", -1):
            # A replayed batch must still be consumed, or aggregation state would fall behind.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            commit(batch, store, {"batch": batch_id})

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream.sparkSession, writer, folder, interval)


def commit_batches(
    stream: DataFrame,
    folder: str,
    build_changes: Callable[[DataFrame, TableStore], list[Change]],
    interval: str | None,
) -> StreamingQuery:
    """Build each micro-batch's changes and commit them to the tables in ``folder``, exactly once."""

    def commit(batch: DataFrame, store: TableStore, progress: dict) -> None:
        store.commit(build_changes(batch, store), progress)

    return for_each_new_batch(stream, folder, commit, interval)
