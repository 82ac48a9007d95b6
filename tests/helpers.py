"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratebook import Catalog
from cratebook.schema import REMOVALS_SCHEMA, TABLES, TRACK_ROWS_SCHEMA

_CATALOG_SCHEMAS = {
    name: to_arrow_schema(table.schema.toNullable()) for name, table in TABLES.items()
}
SCHEMAS = _CATALOG_SCHEMAS | {
    "track_rows": to_arrow_schema(TRACK_ROWS_SCHEMA),
    "removals": to_arrow_schema(REMOVALS_SCHEMA),
    "track_csv": pa.schema(
        {"record_id": pa.int64()}
        | dict.fromkeys(("file_name", "header_text", "record_text"), pa.string())
    ),
    "staged_rows": pa.schema(
        {"stage_id": pa.int64(), "target_table": pa.string()}
        | {
            field.name: field.type
            for schema in _CATALOG_SCHEMAS.values()
            for field in schema
        }
        | {"artist_count": pa.int64(), "release_date": pa.string()}
    ),
}

# Allowance for the metadata that each task sends to the driver, excluding result rows.
_MAX_REPORT_BYTES = 30_000

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def _to_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples of leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, ddl, rows):
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(StructType.fromDDL(ddl)))
    )


def table(spark, name, rows):
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS[name]))


def create_catalog(spark, **tables):
    return Catalog(
        **{name: table(spark, name, tables.get(name, [])) for name in TABLES}
    )


def make_raw_row(src_row, title, credits, **fields):
    """Build a raw track row as a dict."""
    base_row = {
        "src_row": src_row,
        "delivery_no": 1,
        "track_name": title,
        "artist_names": credits,
    }
    return base_row | fields


def write_tables(folder, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-11) if isinstance(v, float) else v
            for v in row
        )
        for row in sorted(expected, key=_sort_key)
    ]
    assert sorted(actual, key=_sort_key) == approx_expected


def assert_matches_sql(result, query, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(collect_rows(result), expected.fetchall())


def collect_catalog(catalog):
    """Collect the sorted rows of each of the five catalog tables."""
    return {name: sorted(collect_rows(df)) for name, df in catalog.tables().items()}


def shuffled_rows(df):
    """Run a query and count the rows written by its shuffle exchanges."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        is_shuffle = node_type == "ShuffleExchangeExec"
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def traffic(spark):
    """Yield a counter of the block's shuffled rows and driver result bytes, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def run_marker_stage():
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    start_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        with suppress(Py4JJavaError):
            # The status store evicts skipped stages first, and those transferred no data.
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["driver_bytes"] += max(
                stage.resultSize() - _MAX_REPORT_BYTES * stage.numTasks(), 0
            )
    assert metrics["shuffled_rows"]
