"""Validate staged rows against the catalog's constraints before inserting them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.operators.changes import Change, insert
from cratebook.operators.integrity import get_rule_violations, split_staged_by_table
from cratebook.operators.joins import lookup_join, empty_dataframe
from cratebook.operators.normalise import artist_key
from cratebook.schema import ARTIST, PARENT_TABLES, TABLES
from cratebook.workspace import materialize

INSERTED = "inserted"


def _count_available_keys(valid_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the keys per ``stage_id`` that don't conflict with a stored or earlier staged row."""
    staged = split_staged_by_table(valid_df)
    stored = catalog.tables()

    def find_non_conflicting_rows(table: str, *key: Column | str) -> DataFrame:
        existing_keys = stored[table].select(*key)
        first_rows = (
            staged[table].groupBy(*key).agg(F.min("stage_id").alias("stage_id"))
        )
        return first_rows.join(
            existing_keys, existing_keys.columns, "left_anti"
        ).select("stage_id")

    by_id = [
        find_non_conflicting_rows(name, *table.primary_key)
        for name, table in TABLES.items()
    ]
    available_keys = empty_dataframe(
        [*by_id, find_non_conflicting_rows(ARTIST.name, artist_key())]
    )
    return available_keys.groupBy("stage_id").agg(F.count("*").alias("keys_won"))


def _reject_orphans(df: DataFrame, parent_ids: DataFrame, id_column: str) -> DataFrame:
    child_tables = [
        name for name, table in TABLES.items() if id_column in table.foreign_keys
    ]
    is_orphan = F.col("target_table").isin(child_tables) & F.col("has_parent").isNull()
    return (
        lookup_join(
            df, parent_ids.withColumn("has_parent", F.lit(True)), id_column, "left"
        )
        .withColumn("verdict", F.coalesce("verdict", F.when(is_orphan, "orphan")))
        .drop("has_parent")
    )


def with_verdicts(staged_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate each staged row and add the first matching ``verdict``.

    * ``unknown_table``: the target table is not in the catalog.
    * ``bad_column``: a value violates a column rule.
    * ``duplicate``: a key conflicts with a stored row or an earlier staged row with valid columns.
    * ``orphan``: its artist or track is neither stored nor inserted. Parents are inserted first.
    * ``inserted``: all checks passed.
    """
    target = F.col("target_table")
    rule_checked_df = staged_df.withColumn(
        "verdict",
        F.when(~target.isin(*TABLES), "unknown_table").when(
            F.coalesce(*get_rule_violations().values()).isNotNull(), "bad_column"
        ),
    )
    is_pending = F.col("verdict").isNull()
    is_unique = F.col("keys_won").eqNullSafe(
        F.when(target == ARTIST.name, 2).otherwise(1)
    )
    key_checked_df = materialize(
        rule_checked_df.join(
            _count_available_keys(rule_checked_df.filter(is_pending), catalog),
            "stage_id",
            "left",
        )
        .withColumn("verdict", F.coalesce("verdict", F.when(~is_unique, "duplicate")))
        .drop("keys_won")
    )

    verdicts_df = key_checked_df
    for id_column, parent in PARENT_TABLES.items():
        new_ids = key_checked_df.filter(is_pending & (target == parent.name)).select(
            id_column
        )
        stored_ids = catalog.tables()[parent.name].select(id_column)
        verdicts_df = _reject_orphans(verdicts_df, stored_ids.union(new_ids), id_column)
    return materialize(verdicts_df.fillna({"verdict": INSERTED}))


def build_accepted_inserts(verdicts_df: DataFrame) -> list[Change]:
    """Build one insert per target table from the rows that passed validation."""
    accepted = split_staged_by_table(verdicts_df.filter(F.col("verdict") == INSERTED))
    return [
        insert(
            name,
            accepted[name].select(
                [F.col(f.name).cast(f.dataType) for f in table.schema]
            ),
        )
        for name, table in TABLES.items()
    ]
