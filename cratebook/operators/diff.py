"""Compare two versions of a catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.operators.joins import empty_dataframe
from cratebook.schema import PARENT_TABLES, TABLES, Table

_DIFF_COLUMNS = ("change", "column_name", "old_value", "new_value")


def _make_diff_entry(*fields: Column | str | None) -> Column:
    values = (F.lit(field).cast("string") for field in fields)
    return F.struct(*(value.alias(name) for value, name in zip(values, _DIFF_COLUMNS)))


def _diff_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        df = df if table.value_columns else df.distinct()
        return df.select(*table.primary_key, F.struct(*table.columns).alias(alias))

    def diff_column(name: str) -> Column:
        before = F.col("old")[name]
        after = F.col("new")[name]
        return F.when(
            ~before.eqNullSafe(after), _make_diff_entry("updated", name, before, after)
        )

    entries = (
        F.when(F.isnull("old"), F.array(_make_diff_entry("inserted", None, None, None)))
        .when(F.isnull("new"), F.array(_make_diff_entry("deleted", None, None, None)))
        .otherwise(F.array_compact(F.array(*map(diff_column, table.value_columns))))
    )
    joined_df = to_keyed_struct(old_df, "old").join(
        to_keyed_struct(new_df, "new"), list(table.primary_key), "full"
    )
    return joined_df.select(
        F.lit(table.name).alias("table_name"), *table.primary_key, F.inline(entries)
    )


def diff_catalogs(old: Catalog, new: Catalog) -> DataFrame:
    """Return one row per ``inserted`` row, ``deleted`` row and ``updated`` value.

    Rows are matched on primary key, and links are deduplicated. Comparisons are null-safe and
    strings must match exactly. Old and new values are returned as strings.
    """
    diffs = (
        _diff_table(table, old.tables()[name], new.tables()[name])
        for name, table in TABLES.items()
    )
    return empty_dataframe(diffs).select("table_name", *PARENT_TABLES, *_DIFF_COLUMNS)
