"""Readers for plain Parquet tables stored in one folder, each as ``<name>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cratebook.catalog import Catalog
from cratebook.schema import REMOVALS_SCHEMA, TABLES, TRACK_ROWS_SCHEMA
from cratebook.sources.layouts import require_layout
from cratebook.workspace import run_concurrently

_DECLARED_SCHEMAS = {name: table.schema for name, table in TABLES.items()} | {
    "track_rows": TRACK_ROWS_SCHEMA,
    "removals": REMOVALS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one to avoid a schema inference job."""
    schema = _DECLARED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw track rows."""
    return read_table(spark, data_dir, "track_rows")


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the five catalog tables."""
    return Catalog(**{name: read_table(spark, data_dir, name) for name in TABLES})


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with the merged schema of its files instead of the declared schema."""
    return spark.read.parquet(path, mergeSchema=True)


def read_validated_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read and validate the five tables for storage. Raise ``SchemaError`` on a layout mismatch."""

    def read_and_validate(name: str) -> DataFrame:
        df = require_layout(
            read_with_inferred_schema(spark, f"{data_dir}/{name}.parquet"), name
        )
        return df.select(TABLES[name].columns)

    return Catalog(
        *run_concurrently(spark, *(partial(read_and_validate, name) for name in TABLES))
    )
