"""Materialize intermediate results in the cluster's shared folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cratebook.sources.filesystem import (
    COMPRESSION,
    SharedPath,
    escape_glob,
    write_table,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark's default minimum file split size, in bytes.
_SMALLEST_SPLIT = 4 << 20

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cratebook-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    app_folder = f"cratebook-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark).rstrip('/')}/{app_folder}/{purpose}-{uuid.uuid4().hex}"


def _next_table_path(spark: SparkSession) -> str:
    scope = _scope_folder.get()
    return f"{scope}/{uuid.uuid4().hex}" if scope else new_folder_path(spark, "table")


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a table in the shared folder and return that table.

    This truncates the lineage like a checkpoint. It also enables column pruning on later reads and
    lets Spark plan downstream joins from the table's actual size.
    """
    return write_table(frame, _next_table_path(frame.sparkSession))


def materialize_measured(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metrics = [measure.alias(name) for name, measure in measures.items()]
    return materialize(frame.observe(observation, *metrics)), observation.get


def materialize_partitions(
    frame: DataFrame, key: str, rows_per_file: int
) -> Callable[[int], DataFrame]:
    """Materialize ``frame`` partitioned by an integer column, in one pass and without a shuffle.

    Returns a function that reads the partition for a given value, without the partition column.
    """
    spark = frame.sparkSession
    path = _next_table_path(frame.sparkSession)
    writer = frame.write.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path, partitionBy=key, compression=COMPRESSION)
    partition_names = set(SharedPath(spark, path).names())
    schema = frame.drop(key).schema

    def read_partition(value: int) -> DataFrame:
        if f"{key}={value}" not in partition_names:
            full_table = spark.read.schema(frame.schema).parquet(escape_glob(path))
            return materialize(full_table.filter(full_table[key] == value).drop(key))
        return spark.read.schema(schema).parquet(escape_glob(f"{path}/{key}={value}"))

    return read_partition


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a table too small for one split per core, to parallelize expensive work."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(frame)
    return frame.repartition(cores, key) if size < cores * _SMALLEST_SPLIT else frame


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a function that materializes a result outside the scope, so that it survives cleanup.
    """
    outer_path = _next_table_path(spark)
    folder = new_folder_path(spark, "scratch")
    token = _scope_folder.set(folder)
    try:
        yield lambda result: write_table(result, f"{outer_path}/{uuid.uuid4().hex}")
    finally:
        _scope_folder.reset(token)
        SharedPath(spark, folder).remove()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return tuple(future.result() for future in futures)
