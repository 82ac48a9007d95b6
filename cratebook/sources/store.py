"""A folder of Parquet tables with atomic multi-table commits.

Spark can't write several tables in one transaction or overwrite a table that it is reading, so
each commit writes new part folders alongside the old ones and then publishes a small manifest::

    <folder>/<table>/part=<version>-<random>/*.parquet
    <folder>/_manifests/<version>.json

Readers use the latest manifest and never see uncommitted files. A commit writes only its changes;
``compact`` rewrites tables. Concurrent writers to the same folder are not supported.

A part that the manifest no longer references is deleted only if this process wrote it. Nothing
else is ever deleted: ``obsolete_parts`` lists parts from earlier runs for manual cleanup.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratebook.catalog import Catalog
from cratebook.operators.changes import Change, overwrite
from cratebook.operators.joins import (
    empty_frame,
    is_small_batch,
    lookup_join,
    with_shuffle_hint,
)
from cratebook.schema import ARTIST_TRACK, TABLES, SchemaError
from cratebook.sources.filesystem import COMPRESSION, SharedPath, escape_glob
from cratebook.workspace import run_concurrently

log = logging.getLogger(__name__)

_PART_FOLDER_PATTERN = re.compile(r"part=\d{10}\.\d{4}-[0-9a-f]{12}")

# Paths of the parts written by this process, keyed by part name.
_own_parts: dict[str, str] = {}


@dataclass
class Manifest:
    """Metadata for one store version: each table's schema and parts, and the writer's progress.

    ``changed_in`` maps each table to the version that last changed its rows.
    """

    version: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    parts: dict[str, list[dict]] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)

    def part_names(self) -> set[str]:
        return {part["name"] for parts in self.parts.values() for part in parts}


class TableStore:
    """A snapshot of the tables in a folder, as of this object's creation or last commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._manifest = Manifest()
        names = SharedPath(spark, f"{self.folder}/_manifests").names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if versions:
            self._manifest = Manifest(
                **json.loads(self._manifest_path(max(versions)).read_text())
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest.schemas

    def table_names(self) -> list[str]:
        return list(self._manifest.schemas)

    @property
    def version(self) -> int:
        return self._manifest.version

    @property
    def progress(self) -> dict:
        """The writer's progress metadata as of its last commit, such as completed batches."""
        return dict(self._manifest.progress)

    def changed_since(self, table: str, version: int) -> bool:
        return self._manifest.changed_in.get(table, self.version) > version

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows, excluding those replaced or deleted by a later part."""
        if table not in self:
            raise FileNotFoundError(f"There is no table {table!r} in {self.folder}.")
        parts = self._manifest.parts[table]
        rows = self._scan(table, [part for part in parts if part["adds"]])
        for key in sorted({tuple(part["evicts"]) for part in parts if part["evicts"]}):
            superseding_parts = [part for part in parts if tuple(part["evicts"]) == key]
            is_id_key = (
                len(key) == 1 and table in TABLES and key == TABLES[table].primary_key
            )
            if is_id_key and all(part["adds"] for part in superseding_parts):
                rows = _latest_by_id(rows, self._scan(table, superseding_parts), *key)
            else:
                rows = _drop_superseded_rows(
                    rows, self._scan(table, superseding_parts), key
                )
        return rows.drop("part")

    def read_like(self, table: str, template: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the template's schema if missing."""
        return (
            self.read(table)
            if table in self
            else empty_frame(self.spark, template.schema)
        )

    def read_versions(self, table: str, template: DataFrame) -> DataFrame:
        """Read an upserted table like ``read_like``, but possibly including superseded rows.

        This avoids a shuffle when the caller aggregates by key anyway.
        """
        parts = self._manifest.parts.get(table)
        if parts and all(part["adds"] for part in parts):
            return self._scan(table, parts).drop("part")
        return self.read_like(table, template)

    def catalog(self) -> Catalog:
        """Read the five catalog tables."""
        return Catalog(**{name: self.read(name) for name in TABLES})

    def catalog_or_empty(self) -> Catalog:
        """Read the five catalog tables, or return an empty catalog before the first commit."""
        return self.catalog() if self.version else Catalog.empty(self.spark)

    def commit(
        self, changes: Iterable[Change], progress: Mapping | None = None
    ) -> None:
        """Apply the changes and record the progress atomically."""
        self.publish(self.stage(changes, progress))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the store's contents with these tables, discarding earlier rows and progress."""
        changes = [overwrite(name, rows) for name, rows in tables.items()]
        manifest = Manifest(
            self.version + 1, changed_in=dict.fromkeys(tables, self.version + 1)
        )
        self.publish(self._write(manifest, changes))

    def compact(self) -> None:
        """Rewrite each multi-part table as a single part containing only its current rows.

        Values and progress are unchanged, and an interrupted compaction has no effect.
        """
        changes = []
        for table, parts in self._manifest.parts.items():
            if table == ARTIST_TRACK.name:
                changes.append(overwrite(table, self.read(table).distinct()))
            elif len(parts) > 1:
                changes.append(overwrite(table, self.read(table)))
        self.publish(self._write(self._next_manifest(), changes))

    def obsolete_parts(self) -> list[str]:
        """List the part folders that were replaced or never published, and can be deleted."""
        active_parts = {f"part={name}" for name in self._manifest.part_names()}
        return sorted(
            f"{self.folder}/{table}/{name}"
            for table in SharedPath(self.spark, self.folder).names()
            for name in SharedPath(self.spark, f"{self.folder}/{table}").names()
            if _PART_FOLDER_PATTERN.fullmatch(name) and name not in active_parts
        )

    def stage(
        self, changes: Iterable[Change], progress: Mapping | None = None
    ) -> Manifest:
        """Write the changes. Readers can't see them until the returned manifest is published."""
        changes, manifest = list(changes), self._next_manifest()
        manifest.progress.update(progress or {})
        manifest.changed_in.update(
            {change.table: manifest.version for change in changes}
        )
        return self._write(manifest, changes)

    def publish(self, manifest: Manifest) -> None:
        """Make staged rows visible. Fails if another writer has committed in the meantime."""
        self._manifest_path(manifest.version).publish_text(json.dumps(asdict(manifest)))
        replaced_parts = self._manifest.part_names() - manifest.part_names()
        self._manifest = manifest
        if unowned_parts := replaced_parts - _own_parts.keys():
            log.warning(
                "%d replaced parts of earlier runs remain in %s.",
                len(unowned_parts),
                self.folder,
            )
        for name in replaced_parts - unowned_parts:
            self._remove_own(name)

    def _next_manifest(self) -> Manifest:
        return Manifest(**asdict(self._manifest) | {"version": self.version + 1})

    def _write(self, manifest: Manifest, changes: list[Change]) -> Manifest:
        part_names, write_tasks = [], []
        for position, change in enumerate(changes):
            declared_schema = (
                TABLES[change.table].schema
                if change.table in TABLES
                else change.rows.schema
            )
            schema = manifest.schemas.setdefault(
                change.table, declared_schema.jsonValue()
            )
            rows = _align_to_schema(change, StructType.fromJson(schema))
            part_names.append(
                f"{manifest.version:010d}.{position:04d}-{uuid.uuid4().hex[:12]}"
            )
            write_tasks.append(
                partial(self._write_part, rows, change.table, part_names[-1])
            )
        for change, name, row_count in zip(
            changes, part_names, run_concurrently(self.spark, *write_tasks)
        ):
            parts = [] if change.clears else manifest.parts.get(change.table, [])
            if row_count and (change.adds or parts):
                merge_key = list(change.evicts) if parts else []
                parts.append({"name": name, "evicts": merge_key, "adds": change.adds})
            else:
                self._remove_own(name)
            manifest.parts[change.table] = parts
        return manifest

    def _write_part(self, rows: DataFrame, table: str, name: str) -> int:
        path = f"{self.folder}/{table}/part={name}"
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(path, compression=COMPRESSION)
        _own_parts[name] = path
        return observation.get["rows"]

    def _remove_own(self, name: str) -> None:
        SharedPath(self.spark, _own_parts.pop(name)).remove()

    def _scan(self, table: str, parts: list[dict]) -> DataFrame:
        base_path = f"{self.folder}/{table}"
        schema = StructType.fromJson(self._manifest.schemas[table]).add(
            "part", "string"
        )
        if not parts:
            return empty_frame(self.spark, schema)
        paths = [escape_glob(f"{base_path}/part={part['name']}") for part in parts]
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def _manifest_path(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_manifests/{version:010d}.json")


def _drop_superseded_rows(
    rows: DataFrame, superseding_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    superseding_df = superseding_df.select(*key, F.col("part").alias("evicting_part"))
    return lookup_join(
        rows, superseding_df, key, "left_anti", F.col("part") < F.col("evicting_part")
    )


def _latest_by_id(rows: DataFrame, upserts_df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows superseded by a later upsert of the same ID.

    IDs are neither null nor skewed, so a plain join is enough, and later joins reuse its shuffle.
    """
    later_df = upserts_df.select(
        F.col(id_column).alias("later_id"), F.col("part").alias("later_part")
    )
    if not is_small_batch(upserts_df, rows, id_column):
        later_df = with_shuffle_hint(later_df)
    return rows.join(
        later_df, F.expr(f"{id_column} = later_id AND part < later_part"), "left_anti"
    )


def _align_to_schema(change: Change, schema: StructType) -> DataFrame:
    """Validate the change's column names and types, and select its columns in schema order."""
    columns = [
        column for column in schema if change.adds or column.name in change.evicts
    ]
    expected = [(column.name, column.dataType.simpleString()) for column in columns]
    if sorted(change.rows.dtypes) != sorted(expected):
        raise SchemaError(
            f"Table {change.table!r} takes {expected}, not {change.rows.dtypes}."
        )
    return change.rows.select([column.name for column in columns])


def write_catalog(
    catalog: Catalog, folder: str, side_tables: Mapping[str, DataFrame] | None = None
) -> TableStore:
    """Write a catalog and any side tables, replacing the folder's existing tables."""
    store = TableStore(catalog.spark, folder)
    store.replace(catalog.tables() | dict(side_tables or {}))
    return store


def open_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the latest committed version of a stored catalog."""
    return TableStore(spark, folder).catalog()
