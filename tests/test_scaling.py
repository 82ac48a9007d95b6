"""Tests for query plan properties that determine how jobs scale on large, skewed data."""

import math
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cratebook import Catalog
from cratebook.graph import cores, reach, triangles
from cratebook.operators import components
from cratebook.operators.joins import lookup_join, empty_dataframe
from cratebook.operators.layout import laid_out
from cratebook.operators.views import get_tracks_with_metrics
from cratebook.queries import analytics, cleaning
from tests.helpers import create_df, collect_rows, shuffled_rows, traffic

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_lookup_join_splits_skewed_partition_between_operations_on_same_key(
    spark, settings, plan_of
):
    settings(CLUSTER_LIKE_CONF)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) k", "md5(string(id)) v"
    )
    counts_df = skewed_df.groupBy("k").count()
    joined_df = lookup_join(
        lookup_join(skewed_df, counts_df, "k"), counts_df.select("k"), "k", "left_semi"
    )
    result_df = (
        joined_df.groupBy("k")
        .agg(F.max("v"), F.sum("count").alias("n"))
        .filter("n > 1")
    )
    assert [(row.k, row.n) for row in result_df.collect()] == [(0, 20_000**2)]
    assert (
        len(
            re.findall(r"^\(\d+\) SortMergeJoin\(skew=true\)", plan_of(result_df), re.M)
        )
        == 2
    )


def test_lookup_join_matches_int_and_bigint_keys(spark):
    df = create_df(spark, "k int", [(1,), (2,)])
    lookup_df = create_df(spark, "k bigint", [(1,), (2**40,)])
    assert collect_rows(lookup_join(df, lookup_df, "k")) == [(1,)]


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, small_dir, plan_of):
    plan = plan_of(cleaning.clean_tracks(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query", [analytics.top_tracks_per_artist, analytics.top_artists_per_year]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, small_dir, plan_of, query
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, small_dir)))


def create_catalog_from_teams(spark, *artist_id_ranges):
    artist_track_dfs = (
        spark.range(id_range.start, id_range.stop, id_range.step).select(
            F.col("id").alias("artist_id"), F.lit(track_id).alias("track_id")
        )
        for track_id, id_range in enumerate(artist_id_ranges)
    )
    artist_ids_df = spark.range(max(id_range.stop for id_range in artist_id_ranges))
    return replace(
        Catalog.empty(spark),
        artist=artist_ids_df.selectExpr("id AS artist_id", "string(id) AS artist_name"),
        artist_track=empty_dataframe(artist_track_dfs),
    )


def kinds(df):
    return sorted(collect_rows(df.groupBy(df.columns[1:3]).count()))


def test_core_number_iterations_collect_no_rows_to_driver(spark, monkeypatch):
    artist_track_df = spark.range(60_000).selectExpr(
        "xxhash64(id div 4 * 3 + (id % 4 + 1) div 2) AS artist_id",
        "id div 2 AS track_id",
    )
    artists_df = artist_track_df.selectExpr(
        "artist_id", "string(artist_id) AS artist_name"
    ).distinct()
    chain_catalog = replace(
        Catalog.empty(spark), artist=artists_df, artist_track=artist_track_df
    )
    driver_bytes = []
    original_materialize = cores.materialize_measured

    def materialize_spy(df, **measures):
        with traffic(spark) as metrics:
            result = original_materialize(df, **measures)
        driver_bytes.append(metrics["driver_bytes"])
        return result

    monkeypatch.setattr(cores, "materialize_measured", materialize_spy)
    assert kinds(cores.collaboration_core(chain_catalog)) == [
        (1, 1, 30_000),
        (2, 1, 15_000),
    ]
    assert driver_bytes == [0, 0]


def test_prepartitioned_join_shuffles_only_lookup_side_and_splits_hot_key(
    spark, settings
):
    settings(CLUSTER_LIKE_CONF)
    edges_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id")
    with laid_out(edges_df, "k") as join_edges:
        joined_df = join_edges(create_df(spark, "k bigint", [(0,), (1,), (3,)]))
        assert shuffled_rows(joined_df) <= 3 + spark.sparkContext.defaultParallelism
        partition_sizes = [
            n
            for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 20_001 and max(partition_sizes) < 20_000


def test_connected_components_converges_on_long_chains_across_partitions(
    spark, settings, many_partitions, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 1)
    edges_df = (
        spark.range(-2000, 2000)
        .filter("id <> 0")
        .selectExpr("id AS node", "id + 1 AS other")
    )
    sizes_df = components.connected_components(edges_df).groupBy("component").count()
    assert sorted(collect_rows(sizes_df)) == [(-2000, 2001), (1, 2000)]
