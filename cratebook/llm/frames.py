"""DataFrame helpers shared by multiple operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FILTER_SLOTS = 1 << 22
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def select_with_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    aliased = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased)


def _join_slots(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    slot = F.pmod(F.xxhash64(key), F.lit(_FILTER_SLOTS))
    slots_df = lookup_df.select(slot.alias("occupied_slot")).distinct()
    return df.join(F.broadcast(slots_df), slot == F.col("occupied_slot"), how)


def prefilter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose join key is missing from ``lookup_df``, without shuffling ``df``.

    False positives are possible, so an exact join must follow. Only the occupied hash slots (at
    most 2**22) are broadcast, regardless of the size of ``lookup_df``.
    """
    return _join_slots(df, lookup_df, key, "left_semi")


def add_prefilter_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether ``prefilter`` would keep each row."""
    joined_df = _join_slots(df, lookup_df, key, "left")
    return joined_df.withColumn(flag_col, F.isnotnull("occupied_slot")).drop(
        "occupied_slot"
    )


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files as each job finishes."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_SETTINGS}
    try:
        for key, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
