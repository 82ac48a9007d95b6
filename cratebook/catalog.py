"""Container for the five related DataFrames that make up a catalog."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cratebook.operators.changes import Change
from cratebook.operators.joins import empty_frame
from cratebook.schema import TABLES


@dataclass(frozen=True)
class Catalog:
    """Artists, tracks, the links between them, and each track's metrics and attributes.

    Parquet does not enforce foreign keys, so the three child tables may contain *orphans*: rows
    that reference a missing artist or track. Each job documents whether it includes them.
    """

    artist: DataFrame
    track: DataFrame
    artist_track: DataFrame
    streaming_metrics: DataFrame
    musical_attributes: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "Catalog":
        """Create a catalog of five empty tables with the expected schemas."""
        return cls(
            **{name: empty_frame(spark, table.schema) for name, table in TABLES.items()}
        )

    @property
    def spark(self) -> SparkSession:
        return self.artist.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the five tables keyed by name, parent tables first."""
        return {name: getattr(self, name) for name in TABLES}

    def with_changes(self, changes: Iterable[Change]) -> "Catalog":
        """Return a new catalog with ``changes`` applied, without writing to storage."""
        tables = self.tables()
        for change in changes:
            tables[change.table] = change.apply_to(tables[change.table])
        return Catalog(**tables)
