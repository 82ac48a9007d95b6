"""Watch a folder for CSV track lists and append their cleaned rows to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cratebook.operators.changes import Change, insert
from cratebook.operators.cleaning import CLEANED_FIELDS, clean_tracks
from cratebook.operators.joins import empty_frame
from cratebook.schema import RAW_FIELDS
from cratebook.sources.csv_lists import REFUSED_FILES, TrackLists
from cratebook.sources.csv_records import folder_entry
from cratebook.sources.store import TableStore
from cratebook.streaming.runner import commit_batches, read_file_stream
from cratebook.workspace import materialize

CLEANED_ROWS = "cleaned_rows"
INGESTED_FILES = "taken_lists"
FILES_PER_BATCH = 1000

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _clean_records(records: DataFrame) -> DataFrame:
    return clean_tracks(records).select("file_name", "record_no", *CLEANED_FIELDS)


def stream_csv_folder(
    spark: SparkSession,
    inbox: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each track list that arrives in ``inbox`` into ``cleaned_rows``, exactly once.

    Each list must arrive atomically. Files missing a required column are recorded in
    ``refused_files``.
    """
    # Stream only the paths, so that each file can be read by multiple tasks, as in a batch load.
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    files = read_file_stream(spark, inbox, "binaryFile", _LISTING_SCHEMA, **options)
    entries = files.select(
        folder_entry(spark, inbox, F.col("_metadata.file_path")).alias("entry")
    )

    def build_changes(batch: DataFrame, store: TableStore) -> list[Change]:
        ingested = store.read_like(INGESTED_FILES, batch)
        new_entries = materialize(batch.distinct().join(ingested, "entry", "left_anti"))
        # Safe to collect: there are at most ``files_per_batch`` names.
        track_lists = TrackLists(
            store.spark, inbox, [row.entry for row in new_entries.collect()]
        )
        return [
            insert(CLEANED_ROWS, _clean_records(track_lists.conformed())),
            insert(REFUSED_FILES, track_lists.refused_files()),
            insert(INGESTED_FILES, new_entries),
        ]

    return commit_batches(entries, folder, build_changes, interval)


def read_cleaned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read all cleaned rows, or return an empty DataFrame if nothing has been ingested yet."""
    fields = ", ".join(f"{name} string" for name in RAW_FIELDS)
    schema = StructType.fromDDL(f"file_name string, record_no bigint, {fields}")
    return TableStore(spark, folder).read_like(
        CLEANED_ROWS, _clean_records(empty_frame(spark, schema))
    )
