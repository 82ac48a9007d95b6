"""Table changes represented as the rows to insert or delete.

Loads and deletions produce incremental changes rather than full tables, so applying a small batch
to a large catalog writes little data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cratebook.operators.joins import lookup_join


@dataclass(frozen=True)
class Change:
    """An insert, upsert, delete or overwrite on one table.

    Existing rows that match ``rows`` on the ``evicts`` key columns are deleted, and ``rows`` is
    then appended if ``adds`` is true. An empty ``evicts`` deletes nothing. If ``clears`` is true,
    ``rows`` replaces the whole table.
    """

    table: str
    rows: DataFrame
    evicts: tuple[str, ...] = ()
    adds: bool = True
    clears: bool = False

    def apply_to(self, target: DataFrame) -> DataFrame:
        if self.clears:
            return self.rows
        if self.evicts:
            target = lookup_join(
                target, self.rows.select(*self.evicts), self.evicts, "left_anti"
            )
        return target.unionByName(self.rows) if self.adds else target


def insert(table: str, rows: DataFrame) -> Change:
    """Return a change that appends ``rows``."""
    return Change(table, rows)


def upsert(table: str, rows: DataFrame, key: Sequence[str]) -> Change:
    """Return a change that inserts ``rows``, replacing any existing rows with the same key."""
    return Change(table, rows, tuple(key))


def delete(table: str, keys: DataFrame) -> Change:
    """Return a change that deletes the rows matching ``keys`` on all of its columns."""
    return Change(table, keys, tuple(keys.columns), adds=False)


def overwrite(table: str, rows: DataFrame) -> Change:
    """Return a change that replaces the table's contents with ``rows``."""
    return Change(table, rows, clears=True)
