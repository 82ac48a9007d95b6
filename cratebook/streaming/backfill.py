"""Backfill a streaming job from an existing table."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratebook.sources.filesystem import COMPRESSION
from cratebook.streaming.runner import read_parquet_stream

NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, key: str, num_batches: int = NUM_BATCHES
) -> Iterator[DataFrame]:
    """Hash-partition the rows by ``key`` into batches of roughly equal size."""
    batch_index = F.pmod(F.xxhash64(key), F.lit(num_batches))
    return (df.filter(batch_index == i) for i in range(num_batches))


def backfill(
    df: DataFrame,
    key: str,
    input_dir: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = NUM_BATCHES,
) -> None:
    """Append the rows to ``input_dir`` in batches, running the job to completion after each."""
    for batch_df in split_into_batches(df, key, num_batches):
        batch_df.write.mode("append").parquet(input_dir, compression=COMPRESSION)
        start_job(
            read_parquet_stream(df.sparkSession, input_dir, df.schema)
        ).awaitTermination()
