"""Bucketed metastore copies of a catalog, for running many reports on one large snapshot."""

from functools import partial

from pyspark.sql import SparkSession

from cratebook.catalog import Catalog
from cratebook.schema import TABLES
from cratebook.workspace import run_concurrently


def write_bucketed(catalog: Catalog, database: str, num_buckets: int) -> None:
    """Create the five catalog tables in a database, bucketed and sorted by ID.

    Tracks then join to their metrics and attributes without a shuffle. The link table stays
    unbucketed because Spark can't split the bucket of a skewed artist or track key. The tables
    must not already exist.
    """

    def save_table(name: str) -> None:
        df = catalog.tables()[name]
        key = TABLES[name].primary_key
        writer = df.write
        if len(key) == 1:
            writer = (
                df.repartition(num_buckets, *key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
        writer.saveAsTable(f"{database}.{name}", "parquet")

    catalog.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    run_concurrently(catalog.spark, *(partial(save_table, name) for name in TABLES))


def open_bucketed(spark: SparkSession, database: str) -> Catalog:
    """Read the five catalog tables from a database."""
    return Catalog(**{name: spark.table(f"{database}.{name}") for name in TABLES})
