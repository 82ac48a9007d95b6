"""Delete catalog rows while preserving referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.operators.changes import Change, delete
from cratebook.operators.joins import lookup_join, empty_dataframe
from cratebook.operators.keys import get_stored_title_ids
from cratebook.operators.normalise import title_key
from cratebook.schema import PARENT_TABLES, TABLES


def get_requested_ids(requests: DataFrame, id_column: str) -> DataFrame:
    """Return the distinct non-null artist or track ids in the deletion requests."""
    return requests.select(id_column).dropna().distinct()


def cascade_delete(requests: DataFrame) -> list[Change]:
    """Build deletes for each requested ``artist_id`` and ``track_id`` in every table keyed by it.

    Track deletes cascade to links, metrics and attributes. Artist deletes cascade only to links.
    """
    return [
        delete(table.name, get_requested_ids(requests, id_column))
        for table in TABLES.values()
        for id_column in table.primary_key
    ]


def drop_orphans(catalog: Catalog) -> Catalog:
    """Return the catalog without rows that reference a missing artist or track."""
    tables = catalog.tables()
    for name, table in TABLES.items():
        for id_column in table.foreign_keys:
            parent_ids = tables[PARENT_TABLES[id_column].name].select(id_column)
            tables[name] = lookup_join(tables[name], parent_ids, id_column, "left_semi")
    return Catalog(**tables)


def find_unreferenced_duplicates(catalog: Catalog) -> DataFrame:
    """Find tracks that duplicate an older track's title and are not referenced by any table.

    Returns ``track_id, track_name, original_track_id``.
    """
    originals = get_stored_title_ids(catalog.track).withColumnRenamed(
        "track_id", "original_track_id"
    )
    referenced_ids = empty_dataframe(
        df.select("track_id")
        for name, df in catalog.tables().items()
        if "track_id" in TABLES[name].foreign_keys
    ).distinct()
    return (
        lookup_join(
            catalog.track.select("track_id", "track_name", title_key()),
            originals,
            "title_key",
        )
        .filter(F.col("track_id") != F.col("original_track_id"))
        .join(referenced_ids, "track_id", "left_anti")
        .drop("title_key")
    )
