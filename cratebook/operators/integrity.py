"""Table-level checks for unique key, foreign key and column constraints.

*Staged rows* are inserts awaiting validation. Each has a unique ``stage_id``, a ``target_table``
and the columns of all five tables, with ``release_date`` as a string.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField

from cratebook.catalog import Catalog
from cratebook.functions.parsing import iso_date
from cratebook.operators.deletion import drop_orphans
from cratebook.operators.joins import empty_dataframe
from cratebook.operators.normalise import artist_key
from cratebook.operators.rejects import exceeds_int32, too_long
from cratebook.operators.views import compute_team_sizes
from cratebook.schema import ARTIST, MAX_LENGTH, PARENT_TABLES, TABLES, TRACK
from cratebook.workspace import run_concurrently


class IntegrityError(Exception):
    """Raised when a catalog contains a duplicate key or an orphaned row."""


def split_staged_by_table(staged_df: DataFrame) -> dict[str, DataFrame]:
    """Split staged rows into one DataFrame per target table."""
    return {name: staged_df.filter(F.col("target_table") == name) for name in TABLES}


def with_staged_keys(catalog: Catalog, staged_df: DataFrame) -> dict[str, DataFrame]:
    """Union each table's key columns with those of its staged rows, including invalid rows."""
    combined_keys = {}
    for name, inserts in split_staged_by_table(staged_df).items():
        columns = (
            ARTIST.columns if name == ARTIST.name else list(TABLES[name].primary_key)
        )
        combined_keys[name] = (
            catalog.tables()[name].select(columns).union(inserts.select(columns))
        )
    return combined_keys


def check_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate key values with their row counts.

    Checks the five primary keys and the artist name, which is case- and accent-insensitive.
    """

    def find_duplicates(
        name: str, key_name: str, groups: GroupedData, *aggs: Column
    ) -> DataFrame:
        duplicates = groups.agg(F.count("*").alias("n_rows"), *aggs).filter(
            F.col("n_rows") > 1
        )
        labels = {"table_name": F.lit(name), "key_name": F.lit(key_name)}
        return duplicates.dropna().withColumns(labels)

    duplicate_ids = [
        find_duplicates(name, "primary", tables[name].groupBy(*table.primary_key))
        for name, table in TABLES.items()
    ]
    by_name = tables[ARTIST.name].groupBy(artist_key())
    duplicate_names = find_duplicates(
        ARTIST.name, "artist_name", by_name, F.min("artist_name").alias("artist_name")
    )
    return empty_dataframe([*duplicate_ids, duplicate_names]).select(
        "table_name", "key_name", "artist_id", "track_id", "artist_name", "n_rows"
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values missing from their parent table, with referencing row counts."""

    def find_missing_parents(id_column: str) -> DataFrame:
        references = empty_dataframe(
            tables[name].select(F.lit(name).alias("table_name"), id_column)
            for name, table in TABLES.items()
            if id_column in table.foreign_keys
        )
        parent_ids = tables[PARENT_TABLES[id_column].name].select(id_column).distinct()
        return (
            references.dropna()
            .groupBy("table_name", id_column)
            .agg(F.count("*").alias("n_rows"))
            .join(parent_ids, id_column, "left_anti")
            .select(
                "table_name",
                F.lit(id_column).alias("column_name"),
                F.col(id_column).alias("missing_id"),
                "n_rows",
            )
        )

    return empty_dataframe(map(find_missing_parents, PARENT_TABLES))


def _get_rule_violation(field: StructField) -> Column | None:
    value = F.col(field.name)
    rules = {}
    if not field.nullable:
        rules["not_null"] = value.isNull()
    if field.name in MAX_LENGTH:
        rules["too_long"] = too_long(field.name)
    if field.dataType == IntegerType():
        rules["out_of_range"] = exceeds_int32(field.name)
    if field.dataType == DateType():
        rules["bad_date"] = value.isNotNull() & iso_date(field.name).isNull()
    return (
        F.coalesce(*(F.when(failed, rule) for rule, failed in rules.items()))
        if rules
        else None
    )


def get_rule_violations() -> dict[str, Column]:
    """Map each constrained column to the rule a staged row violates in its table, or null."""
    fields = {field.name: field for table in TABLES.values() for field in table.schema}
    violations = {}
    for name, field in fields.items():
        rule = _get_rule_violation(field)
        if rule is not None:
            target_tables = [
                table.name for table in TABLES.values() if name in table.columns
            ]
            violations[name] = F.when(F.col("target_table").isin(target_tables), rule)
    return violations


def check_column_rules(staged_df: DataFrame) -> DataFrame:
    """Return the not-null, length, range and date violations in the staged rows."""
    violations = get_rule_violations()
    return (
        staged_df.withColumns(violations)
        .unpivot(["stage_id", "target_table"], list(violations), "column_name", "rule")
        .filter(F.col("rule").isNotNull())
        .select("stage_id", "column_name", "target_table", "rule")
    )


def check_relationships(catalog: Catalog) -> DataFrame:
    """Find artists without tracks, and tracks with missing related rows or a wrong artist count.

    These rows satisfy the key constraints but are silently excluded from reports.
    """
    links = drop_orphans(catalog).artist_track
    artist_issues = catalog.artist.join(
        links.select("artist_id").distinct(), "artist_id", "left_anti"
    ).select(
        F.lit(ARTIST.name).alias("entity"),
        F.col("artist_id").alias("entity_id"),
        F.lit("no_track").alias("issue"),
    )

    def flag_track_ids(child_df: DataFrame, flag_column: str) -> DataFrame:
        return child_df.select("track_id", F.lit(True).alias(flag_column))

    issues = {
        "no_artist": F.col("team_size").isNull(),
        "no_metrics": F.col("has_metrics").isNull(),
        "no_attributes": F.col("has_attributes").isNull(),
        "count_differs": F.col("team_size") != F.col("artist_count"),
    }
    track_issues = (
        catalog.track.join(compute_team_sizes(links), "track_id", "left")
        .join(
            flag_track_ids(catalog.streaming_metrics, "has_metrics"), "track_id", "left"
        )
        .join(
            flag_track_ids(catalog.musical_attributes, "has_attributes"),
            "track_id",
            "left",
        )
        .withColumns(issues)
        .unpivot("track_id", list(issues), "issue", "applies")
        .filter("applies")
        .select(
            F.lit(TRACK.name).alias("entity"),
            F.col("track_id").alias("entity_id"),
            "issue",
        )
    )
    return artist_issues.unionByName(track_issues)


def verify_keys(catalog: Catalog) -> None:
    """Raise ``IntegrityError`` with a sample violation if there are duplicate keys or orphans."""
    checks = check_unique_keys(catalog.tables()), check_foreign_keys(catalog.tables())
    duplicate, orphan = run_concurrently(
        catalog.spark, *(check.first for check in checks)
    )
    if duplicate:
        raise IntegrityError(f"The catalog repeats a key: {duplicate.asDict()}")
    if orphan:
        raise IntegrityError(f"The catalog holds an orphan: {orphan.asDict()}")
