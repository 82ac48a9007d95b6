"""Deduplicate a stream of raw track rows from an at-least-once source."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratebook.schema import RAW_FIELDS
from cratebook.streaming.runner import start


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit shuffle skew from heavily duplicated rows."""
    for batch in batches:
        _, first_indices = np.unique(
            batch["digest"].dictionary_encode().indices, return_index=True
        )
        yield batch.take(first_indices)


def stream_drop_resent(
    rows: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct row to the Parquet table in ``folder``, exactly once.

    Rows are duplicates if they match on ``snapshot_at`` and all raw fields, however far apart they
    arrive. The state store holds a SHA-256 digest of each row rather than the full row.
    """
    content = F.to_json(F.array(F.col("snapshot_at").cast("string"), *RAW_FIELDS))
    hashed = rows.select(
        "src_row",
        "snapshot_at",
        *RAW_FIELDS,
        F.unhex(F.sha2(content, 256)).alias("digest")
    )
    locally_deduplicated = hashed.mapInArrow(_deduplicate_within_batches, hashed.schema)
    deduplicated = locally_deduplicated.dropDuplicates(["digest"]).drop("digest")
    writer = deduplicated.writeStream.format("parquet").option("path", folder)
    return start(rows.sparkSession, writer, folder, interval)
