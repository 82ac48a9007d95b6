"""Test sketch-based estimates against exact results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cratebook import Catalog
from cratebook.analytics import estimates as sketches
from cratebook.queries.loading import LOAD_STAGES_SQL
from cratebook.schema import METRICS
from tests.helpers import connect_duckdb, collect_rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return connect_duckdb(data_dir).execute(f"WITH {LOAD_STAGES_SQL} {sql}").fetchall()


def test_quantiles_preserve_64_bit_precision_beyond_sketch_capacity(spark):
    num_rows, offset = 100_000, 2**62
    ids_df = spark.range(num_rows).toDF("track_id")
    odd_number = F.col("track_id") * 2 + offset + 1
    catalog = replace(
        Catalog.empty(spark),
        track=ids_df.withColumn("release_date", F.lit("2020-01-01").cast("date")),
        streaming_metrics=ids_df.withColumns(dict.fromkeys(METRICS, odd_number)),
    )
    for row in sketches.approx_metric_quantiles(catalog).collect():
        assert row.estimate % 2 == 1
        assert (row.estimate - offset) / 2 == pytest.approx(
            num_rows * row.percent / 100, abs=0.002 * num_rows
        )


def test_finds_frequent_artists_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN 'Hot' WHEN id % 330 = 1 THEN 'Warm' ELSE string(id) END"
    raw_df = spark.range(300_000).selectExpr(
        "'t' AS track_name", f"{name_expr} AS artist_names"
    )
    estimated_counts = dict(collect_rows(sketches.approx_frequent_artists(raw_df)))
    assert estimated_counts == pytest.approx({"hot": 100_000, "warm": 910}, abs=300)
