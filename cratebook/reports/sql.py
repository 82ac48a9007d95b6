"""Ad hoc SQL queries over a catalog."""

from pyspark.sql import DataFrame

from cratebook.catalog import Catalog


def run_sql(catalog: Catalog, statement: str) -> DataFrame:
    """Run a Spark SQL query that references the five catalog tables by name.

    The tables stay registered as session temporary views until the next call replaces them.
    An invalid statement raises Spark's own error and leaves the catalog unchanged.
    """
    for name, df in catalog.tables().items():
        # A view that is a bare file scan would accept INSERT OVERWRITE; a projection does not.
        df.select(*df.columns).createOrReplaceTempView(name)
    return catalog.spark.sql(statement)
