"""Apply corrections to a catalog, either in place or to a copy.

::

    apply_correction(store, make_delete_correction(requests))
    apply_correction_to_copy(catalog, purging_copies, folder)
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.operators.changes import Change, delete, insert
from cratebook.operators.deletion import cascade_delete, find_unreferenced_duplicates
from cratebook.operators.integrity import check_foreign_keys
from cratebook.operators.normalise import clean_and_key_rows
from cratebook.operators.staging import INSERTED, build_accepted_inserts, with_verdicts
from cratebook.operators.upsert import (
    build_measure_changes,
    get_measures_for_known_titles,
)
from cratebook.schema import PARENT_TABLES, TABLES, TRACK, Table
from cratebook.sources.store import TableStore, write_catalog
from cratebook.workspace import materialize, scratch_scope

VERDICTS = "verdicts"
REFUSED_ROWS = "refused_rows"
PURGED_TRACKS = "purged_tracks"

# Returns the changes to a catalog's tables, plus any audit inserts into side tables.
Correction = Callable[[Catalog], list[Change]]


def apply_correction(store: TableStore, correction: Correction) -> None:
    """Apply a correction to a stored catalog in a single commit, writing only the changes."""
    with scratch_scope(store.spark):
        store.commit(correction(store.catalog()))


def apply_correction_to_copy(
    catalog: Catalog, correction: Correction, folder: str
) -> TableStore:
    """Write a corrected copy of a catalog, leaving the original unchanged."""
    with scratch_scope(catalog.spark):
        changes = correction(catalog)
        corrected = catalog.with_changes(
            change for change in changes if change.table in TABLES
        )
        side_tables = {
            change.table: change.rows
            for change in changes
            if change.table not in TABLES
        }
        return write_catalog(corrected, folder, side_tables)


def compact_catalog(spark: SparkSession, folder: str) -> list[str]:
    """Atomically compact a folder's tables, removing deleted and superseded rows.

    Rejects, saved progress and unmanaged files are preserved. Obsolete parts are removed if this
    process wrote them. Those from earlier runs are returned for the folder's owner to delete.
    """
    store = TableStore(spark, folder)
    if not store.table_names():
        raise FileNotFoundError(f"There is no table in {folder}.")
    store.compact()
    return store.obsolete_parts()


def make_upsert_correction(raw_df: DataFrame, table: Table) -> Correction:
    """Build a correction that upserts metrics or attributes for existing titles from raw rows."""

    def correction(catalog: Catalog) -> list[Change]:
        incoming_df = materialize(
            get_measures_for_known_titles(clean_and_key_rows(raw_df), catalog, table)
        )
        return [build_measure_changes(incoming_df, catalog, table)]

    return correction


def make_delete_correction(requests: DataFrame) -> Correction:
    """Build a correction that cascade-deletes the requested artists and tracks."""
    return lambda _: cascade_delete(requests)


def make_insert_correction(staged_df: DataFrame) -> Correction:
    """Build a correction that inserts the staged rows that satisfy all constraints.

    ``verdicts`` records each staged row's validation result, and ``refused_rows`` holds the full
    rejected rows so that they can be fixed and staged again.
    """

    def correction(catalog: Catalog) -> list[Change]:
        verdicts_df = with_verdicts(staged_df, catalog)
        return [
            *build_accepted_inserts(verdicts_df),
            insert(VERDICTS, verdicts_df.select("stage_id", "target_table", "verdict")),
            insert(REFUSED_ROWS, verdicts_df.filter(F.col("verdict") != INSERTED)),
        ]

    return correction


def purging_copies(catalog: Catalog) -> list[Change]:
    """Build changes that delete unreferenced duplicate tracks and log them in ``purged_tracks``."""
    duplicates = materialize(find_unreferenced_duplicates(catalog))
    return [
        delete(TRACK.name, duplicates.select("track_id")),
        insert(PURGED_TRACKS, duplicates),
    ]


def dropping_orphans(catalog: Catalog) -> list[Change]:
    """Build changes that remove orphan rows by cascade-deleting their missing artist or track."""
    missing_ids = [
        F.when(F.col("column_name") == column, F.col("missing_id")).alias(column)
        for column in PARENT_TABLES
    ]
    return cascade_delete(
        materialize(check_foreign_keys(catalog.tables()).select(missing_ids))
    )
