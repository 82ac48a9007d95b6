"""Approximate aggregations that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.analytics import estimates
from cratebook.sources.tables import read_catalog, read_track_rows


def approx_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of collaborators per artist."""
    return estimates.approx_collaborators(read_catalog(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each metric by release year."""
    return estimates.approx_metric_quantiles(read_catalog(spark, data_dir))


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent artist names in the raw credits."""
    return estimates.approx_frequent_artists(read_track_rows(spark, data_dir))


def approx_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate title and artist counts, both per delivery and cumulative."""
    return estimates.approx_catalog_growth(read_track_rows(spark, data_dir))
