"""Join and union helpers, including a skew-tolerant lookup join."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratebook.workspace import estimate_size_bytes

# Maximum number of lookup rows that ``join_small_table`` explicitly broadcasts.
MAX_BROADCAST_ROWS = 1_000_000

# A batch counts as small if the stored table is more than this many times its size.
_SMALL_BATCH_RATIO = 10

_lookup_counter = count()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle and nothing downstream reuses the join's partitioning. A plain join adjacent to an
    aggregation or another join on the same key does not qualify, so one task gets the hot key.
    Each lookup therefore also joins on a uniquely seeded key hash to prevent partitioning reuse.

    Spark still broadcasts a side that is small enough. Join keys use null-safe equality.
    """
    aliases = {
        name: f"_entry_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    # Use a string seed: a numeric literal would be inlined in generated code and prevent its reuse.
    seed = f"'{next(_lookup_counter)}'"
    dtypes = dict(df.dtypes)
    casts = [f"try_cast({alias} AS {dtypes[name]})" for name, alias in aliases.items()]
    on = [
        F.expr(
            f"xxhash64({seed}, {', '.join(aliases)}) = xxhash64({seed}, {', '.join(casts)})"
        )
    ]
    on += [F.expr(f"{name} <=> {alias}") for name, alias in aliases.items()]
    if condition is not None:
        on.append(condition)
    return df.join(lookup_df.withColumnsRenamed(aliases), on, how).drop(
        *aliases.values()
    )


def join_small_table(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], max_lookup_rows: int
) -> DataFrame:
    """Join to a lookup table of at most ``max_lookup_rows`` rows, broadcasting it if possible."""
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_keys)
    return lookup_join(df, lookup_df, join_keys)


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose key appears in a materialized batch.

    An outer or anti join from the batch would shuffle the whole table. A semi join from the table
    lets Spark broadcast a small batch, so the table is only scanned.
    """
    return stored_df.join(batch_df.select(key), key, "left_semi")


def is_small_batch(batch_df: DataFrame, stored_df: DataFrame, key: str) -> bool:
    """Return whether the batch is small relative to the table, by estimated key column size."""
    batch_bytes, stored_bytes = (
        estimate_size_bytes(df.select(key)) for df in (batch_df, stored_df)
    )
    return batch_bytes * _SMALL_BATCH_RATIO < stored_bytes


def prune_stored_rows(stored_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Apply ``filter_by_batch_keys`` if the batch is small; otherwise return all stored rows.

    Filtering by a large batch would shuffle both sides for little benefit.
    """
    return (
        filter_by_batch_keys(stored_df, batch_df, key)
        if is_small_batch(batch_df, stored_df, key)
        else stored_df
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting either side through the driver."""
    return df.hint("merge")


def empty_dataframe(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).limit(0).select(null_columns)
