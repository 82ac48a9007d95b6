"""Full and incremental loads of raw track rows or CSV track lists into a catalog."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.operators.changes import Change, upsert
from cratebook.operators.deletion import drop_orphans
from cratebook.operators.integrity import verify_keys
from cratebook.operators.keys import KnownIds, known_artists, known_titles
from cratebook.operators.normalise import clean_and_key_rows
from cratebook.operators.rejects import find_load_rejects, record_rejects
from cratebook.operators.upsert import (
    IncomingBatch,
    resolve_batch_ids,
    build_load_changes,
    merge_into_catalog,
)
from cratebook.reports.menu import MENU, run_reports
from cratebook.sources.csv_lists import REFUSED_FILES, TrackLists
from cratebook.sources.id_index import IdIndex
from cratebook.sources.layouts import LAYOUTS, TRACK_ROWS, raise_on_layout_mismatch
from cratebook.sources.store import TableStore, open_catalog, write_catalog
from cratebook.workspace import (
    run_concurrently,
    materialize,
    repartition_if_small,
    scratch_scope,
)


@dataclass(frozen=True)
class _LoadInput:
    """Cleaned, keyed and materialized rows, with their source track lists, if any."""

    cleaned: DataFrame
    lists: TrackLists | None = None

    def refusals(self) -> list[Change]:
        """Build the changes that record the load's rejects. Applying them is idempotent."""
        rejects = find_load_rejects(self.cleaned)
        if not self.lists:
            return [record_rejects(materialize(rejects))]
        lineage_df = self.cleaned.select(
            "src_row", F.col("file_name").alias("source"), "record_no"
        )
        rejects_with_source = (
            materialize(rejects)
            .join(lineage_df, "src_row")
            .withColumn("src_row", F.col("record_no"))
        )
        return [
            record_rejects(rejects_with_source.drop("record_no")),
            upsert(REFUSED_FILES, self.lists.refused_files(), ["file_name"]),
        ]


def _input_from_rows(raw_df: DataFrame) -> _LoadInput:
    raise_on_layout_mismatch(raw_df, TRACK_ROWS)
    observation = Observation()
    null_row_count = F.count_if(LAYOUTS[TRACK_ROWS].has_forbidden_null(raw_df))
    observed_df = repartition_if_small(raw_df, "src_row").observe(
        observation, null_row_count.alias("null_rows")
    )
    cleaned_df = materialize(clean_and_key_rows(observed_df))
    raise_on_layout_mismatch(raw_df, TRACK_ROWS, **observation.get)
    return _LoadInput(cleaned_df)


def _input_from_csv(spark: SparkSession, csv_folder: str) -> _LoadInput:
    track_lists = TrackLists(spark, csv_folder)
    return _LoadInput(
        materialize(clean_and_key_rows(track_lists.track_rows())), track_lists
    )


def _prepare_load(
    source: _LoadInput, artist_ids: KnownIds, title_ids: KnownIds
) -> tuple[IncomingBatch, list[Change]]:
    """Resolve the batch's ids and compute its rejects concurrently."""
    spark = source.cleaned.sparkSession
    return run_concurrently(
        spark,
        lambda: resolve_batch_ids(source.cleaned, artist_ids, title_ids),
        source.refusals,
    )


def _run_full_load(
    read_input: Callable[[], _LoadInput], base: Catalog, folder: str
) -> TableStore:
    with scratch_scope(base.spark):
        id_loaders = lambda: known_artists(base.artist), lambda: known_titles(
            base.track
        )
        batch, reject_changes = _prepare_load(
            *run_concurrently(base.spark, read_input, *id_loaders)
        )
        side_tables = {change.table: change.rows for change in reject_changes}
        return write_catalog(merge_into_catalog(batch, base), folder, side_tables)


def _run_incremental_load(
    read_input: Callable[[], _LoadInput], store: TableStore, progress: Mapping
) -> None:
    with scratch_scope(store.spark):
        source, index = run_concurrently(
            store.spark, read_input, lambda: IdIndex(store)
        )
        catalog = store.catalog_or_empty()
        if store.table_names() and not store.progress.get("verified"):
            verify_keys(catalog)
        batch, reject_changes = _prepare_load(source, index.artists, index.titles)
        index_changes, index_progress = index.extended(batch.artists, batch.titles)
        changes = build_load_changes(batch, catalog) + reject_changes + index_changes
        store.commit(changes, {"verified": True, **index_progress, **progress})


def load_rows(
    raw_df: DataFrame, folder: str, base: Catalog | None = None
) -> TableStore:
    """Write raw rows as a catalog with a ``rejects`` table, overwriting the folder's contents.

    With ``base``, the rows are merged into a copy of that catalog. Its orphans are dropped, since
    they would otherwise reference whichever new artist or track is assigned their id. Rows that
    don't match the ``track_rows`` schema raise ``SchemaError`` before the folder is modified.
    """
    initial_catalog = drop_orphans(base) if base else Catalog.empty(raw_df.sparkSession)
    return _run_full_load(lambda: _input_from_rows(raw_df), initial_catalog, folder)


def load_csv_folder(spark: SparkSession, csv_folder: str, folder: str) -> TableStore:
    """Load a folder's CSV track lists into a new catalog in file name order.

    Files that are hidden, empty, malformed or missing a required column are skipped, logged, and
    listed in the ``refused_files`` table.
    """
    return _run_full_load(
        lambda: _input_from_csv(spark, csv_folder), Catalog.empty(spark), folder
    )


def add_rows(
    raw_df: DataFrame, store: TableStore, progress: Mapping | None = None
) -> None:
    """Merge raw rows into a stored catalog in a single commit, writing only the changes.

    The catalog must have no orphans. It is verified on the first incremental load.
    """
    _run_incremental_load(lambda: _input_from_rows(raw_df), store, progress or {})


def add_cleaned_rows(
    cleaned_df: DataFrame, store: TableStore, progress: Mapping
) -> None:
    """Like ``add_rows``, for materialized, schema-validated output of ``clean_and_key_rows``."""
    _run_incremental_load(lambda: _LoadInput(cleaned_df), store, progress)


def add_csv_folder(csv_folder: str, store: TableStore) -> None:
    """Like ``add_rows``, for the CSV track lists in a folder."""
    _run_incremental_load(lambda: _input_from_csv(store.spark, csv_folder), store, {})


def load_and_report(
    spark: SparkSession, csv_folder: str, folder: str
) -> dict[str, DataFrame]:
    """Build a new catalog from track lists, reopen and verify it, and run all ten reports."""
    load_csv_folder(spark, csv_folder, folder)
    catalog = open_catalog(spark, folder)
    verify_keys(catalog)
    return run_reports(catalog, MENU)
