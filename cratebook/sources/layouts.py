"""Validate a table's actual columns, types and nulls against the expected layouts."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.schema import REQUIRED_FIELDS, TABLES, SchemaError

TRACK_ROWS = "track_rows"


@dataclass(frozen=True)
class Layout:
    """A table's required columns and types. Names must match exactly; column order is ignored."""

    types: dict[str, str]
    not_null: tuple[str, ...]
    allows_extra: bool = False

    def column_faults(self, rows: DataFrame) -> dict[str, str]:
        actual_types = dict(rows.dtypes)
        mismatches = {
            "absent_columns": self.types.keys() - actual_types,
            "mistyped_columns": [
                name
                for name, dtype in self.types.items()
                if actual_types.get(name, dtype) != dtype
            ],
            "extra_columns": (
                [] if self.allows_extra else actual_types.keys() - self.types
            ),
        }
        return {check: ", ".join(sorted(names)) for check, names in mismatches.items()}

    def has_forbidden_null(self, rows: DataFrame) -> Column:
        null_checks = [
            f"{name} IS NULL" for name in self.not_null if name in rows.columns
        ]
        return F.expr(" OR ".join(null_checks) or "false")


LAYOUTS = {
    name: Layout(
        {column.name: column.dataType.simpleString() for column in table.schema},
        tuple(column.name for column in table.schema if not column.nullable),
    )
    for name, table in TABLES.items()
} | {
    TRACK_ROWS: Layout(
        {"src_row": "bigint"} | dict.fromkeys(REQUIRED_FIELDS, "string"),
        ("src_row",),
        allows_extra=True,
    )
}


def check_layouts(rows: DataFrame, layout_names: Iterable[str] = LAYOUTS) -> DataFrame:
    """Return one row per ``layout`` with the table's mismatches and an ``accepted`` flag."""

    def build_result(name: str) -> Column:
        mismatches = LAYOUTS[name].column_faults(rows)
        null_rows = F.count_if(LAYOUTS[name].has_forbidden_null(rows))
        return F.struct(
            F.lit(name).alias("layout"),
            *(F.lit(columns).alias(check) for check, columns in mismatches.items()),
            null_rows.alias("null_rows"),
            ((null_rows == 0) & F.lit(not any(mismatches.values()))).alias("accepted"),
        )

    return rows.agg(F.array(*map(build_result, layout_names)).alias("findings")).select(
        F.inline("findings")
    )


def raise_on_layout_mismatch(rows: DataFrame, name: str, null_rows: int = 0) -> None:
    """Raise ``SchemaError`` if the columns don't match the layout or ``null_rows`` is nonzero."""
    mismatches = LAYOUTS[name].column_faults(rows) | {"null_rows": null_rows}
    if errors := [
        f"{check.replace('_', ' ')}: {detail}"
        for check, detail in mismatches.items()
        if detail
    ]:
        raise SchemaError(
            f"The table doesn't fit the layout {name!r} ({'; '.join(errors)})."
        )


def require_layout(rows: DataFrame, name: str) -> DataFrame:
    """Validate the table against the named layout and return it unchanged.

    Parquet statistics let the null check avoid scanning rows.
    """
    raise_on_layout_mismatch(
        rows, name, rows.filter(LAYOUTS[name].has_forbidden_null(rows)).count()
    )
    return rows
