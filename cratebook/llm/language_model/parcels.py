"""Serialize pairs and partial sums and shuffle them between tasks.

A corpus has about as many distinct pairs as tokens, so one Spark row per pair would shuffle several
times the size of the text. Instead, they are packed into payloads of compressed integer arrays,
stored in the ``parcel`` column. To keep payloads large, each task partitions its output into at
most ``fan_out`` shard ranges. If there are more shards than that, additional shuffle stages merge
and repartition the payloads of each range.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.llm.batches import split_into_blocks

Arrays = Sequence[np.ndarray]
Batches = Iterator[pa.RecordBatch]

# Takes each element's shard id and yields (first shard, element indices) for each shard range.
ShardSplitter = Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]]

_BUFFER_BYTES = 4 << 20
_PAYLOAD_SCHEMA = pa.schema({"shard": pa.int32(), "parcel": pa.binary()})


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize integer arrays into a compressed payload.

    To improve compression, small values are separated from hashes and both are byte-shuffled.
    """
    buffers = [np.array([len(arrays)], "<u4"), np.array(list(map(len, arrays)), "<u4")]
    for array in arrays:
        values = np.asarray(array, "<i8")
        is_wide = values >> 32 != 0
        narrow = values.compress(~is_wide).astype("<u4")
        wide = values.compress(is_wide)
        buffers += np.packbits(is_wide), narrow, wide
    planes = (
        buffer.view(np.uint8).reshape(-1, buffer.itemsize).T.ravel()
        for buffer in buffers
    )
    return zstandard.compress(b"".join(planes), 1)


def unpack(parcel: pa.Scalar) -> Arrays:
    """Deserialize a payload into int64 arrays."""
    stream = io.BytesIO(zstandard.decompress(parcel.as_buffer()))

    def read(dtype: str, count: int) -> np.ndarray:
        buffer = np.empty(count, dtype)
        for plane in buffer.view(np.uint8).reshape(-1, buffer.itemsize).T:
            plane[:] = np.frombuffer(stream.read(count), np.uint8)
        return buffer

    def read_array(size: int) -> np.ndarray:
        is_wide = np.unpackbits(read("u1", (size + 7) // 8), count=size).view(bool)
        values = np.empty(size, np.int64)
        for dtype, indices in (
            ("<u4", np.flatnonzero(~is_wide)),
            ("<i8", np.flatnonzero(is_wide)),
        ):
            values[indices] = read(dtype, len(indices))
        return values

    return list(map(read_array, read("<u4", read("<u4", 1)[0]).tolist()))


def concat_payloads(batches: Batches) -> Iterator[Arrays]:
    """Unpack payloads a few megabytes at a time and concatenate their corresponding arrays."""
    for block in split_into_blocks(batches, "parcel", _BUFFER_BYTES):
        yield [np.concatenate(chunks) for chunks in zip(*map(unpack, block["parcel"]))]


def summed(arrays: Arrays) -> Arrays:
    """Group by the first two arrays and sum the remaining ones."""
    names = list(map(str, range(len(arrays))))
    groups = pa.table(list(arrays), names).group_by(names[:2], use_threads=False)
    return [
        x.to_numpy()
        for x in groups.aggregate([(name, "sum") for name in names[2:]]).columns
    ]


def _split_by_shard_range(
    span: int, shards: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    range_ids = shards // span
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(range_ids[order])) + 1):
        yield int(range_ids[indices[0]]) * span, indices


def route_to_shards(
    df: DataFrame,
    load: Callable[[Batches], Iterable[Arrays]],
    partition: Callable[[Arrays, ShardSplitter], Iterable[tuple[int, Arrays]]],
    n_shards: int,
    fan_out: int,
    combine: Callable[[Arrays], Arrays] = list,
) -> DataFrame:
    """Build arrays with ``load``, split them with ``partition`` and return ``shard, parcel`` rows.

    Intermediate stages can pre-aggregate their input with ``combine`` before repartitioning it.
    """

    def add_stage(source_df: DataFrame, read: Callable, span: int) -> DataFrame:
        def emit_payloads(batches: Batches) -> Batches:
            for arrays in read(batches):
                payloads = [
                    (shard, pack(*part))
                    for shard, part in partition(
                        arrays, partial(_split_by_shard_range, span)
                    )
                ]
                yield pa.record_batch(
                    list(map(list, zip(*payloads))), schema=_PAYLOAD_SCHEMA
                )

        return source_df.mapInArrow(emit_payloads, "shard int, parcel binary")

    span = 1
    while span * fan_out < n_shards:
        span *= fan_out
    payloads_df = add_stage(df, load, span)
    while span > 1:
        range_size = F.least(F.lit(span), n_shards - F.col("shard"))
        # A retried task may split its payloads differently, so route by source partition only.
        target_partition = F.col("shard") + F.spark_partition_id() % range_size
        shuffled_df = payloads_df.withColumn("relay", target_partition).repartitionById(
            n_shards, "relay"
        )
        span //= fan_out
        payloads_df = add_stage(
            shuffled_df, lambda batches: map(combine, concat_payloads(batches)), span
        )
    return payloads_df
