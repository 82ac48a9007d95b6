"""Pre-partition and cache a large table for repeated joins in an iterative job."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.operators.joins import with_shuffle_hint

ROWS_PER_PARTITION = 4_000_000

# A key is hot if its row count exceeds the average partition size divided by this factor.
_SHARES = 2


@contextmanager
def laid_out(rows: DataFrame, key: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins materialized ``rows`` to a lookup table on an integer ``key``.

    The rows are partitioned, sorted and cached once, so each join shuffles only the lookup table.
    Hot keys are salted and their lookup rows replicated for each salt. There are at most
    ``_SHARES`` hot keys per partition. If an executor is lost, its partitions are recomputed from
    the materialized rows.
    """
    n_rows = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_rows / ROWS_PER_PARTITION), parallelism)
    salt_buckets = F.ceil(
        F.count("*") * (_SHARES * n_partitions / max(n_rows, 1))
    ).alias("shares")
    hot_keys = dict(rows.groupBy(key).agg(salt_buckets).filter("shares > 1").collect())
    map_args = (
        ", ".join(f"{hot_key}L, {count}L" for hot_key, count in hot_keys.items())
        or "0L, 1L"
    )
    n_salts = F.when(
        F.col(key).isin(list(hot_keys)), F.expr(f"map({map_args})[{key}]")
    ).otherwise(1)

    partitioned_df = (
        rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), n_salts))
        .repartition(n_partitions, key, "_salt")
        .sortWithinPartitions(key, "_salt")
        .persist()
    )

    def salted_join(lookup_df: DataFrame) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
        salted_df = with_shuffle_hint(lookup_df.withColumn("_salt", all_salts))
        return partitioned_df.join(salted_df, [key, "_salt"]).drop("_salt")

    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        partitioned_df.count()
        yield salted_join
    finally:
        partitioned_df.unpersist()
