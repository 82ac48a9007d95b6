"""Load numbered deliveries into a stored catalog, each exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.operators.normalise import clean_and_key_rows
from cratebook.plans.load import add_cleaned_rows
from cratebook.sources.layouts import TRACK_ROWS, require_layout
from cratebook.sources.store import TableStore
from cratebook.workspace import (
    materialize_partitions,
    repartition_if_small,
    scratch_scope,
)

# Target number of files per core for each cleaned delivery. The row minimum avoids small files.
FILES_PER_CORE = 4
MIN_ROWS_PER_FILE = 20_000


def get_completed_deliveries(store: TableStore) -> list[int]:
    """Return the delivery numbers already committed to the store."""
    return store.progress.get("deliveries", [])


def load_deliveries(rows: DataFrame, store: TableStore) -> list[int]:
    """Load each pending ``delivery_no`` in ascending order and return the numbers loaded.

    A delivery's changes, rejects and number are committed atomically. After a failure, call this
    again with the same rows to resume from the interrupted delivery.

    The input is clustered by delivery, so processing one at a time would use only a few cores. All
    pending deliveries are therefore cleaned in one pass and split into files for parallel reads.
    """
    require_layout(rows, TRACK_ROWS)
    # Collect only one count per delivery; the rows themselves stay on the executors.
    row_counts = dict(rows.groupBy("delivery_no").count().collect())
    pending = sorted(row_counts.keys() - get_completed_deliveries(store))
    if not pending:
        return []
    n_files = (
        len(pending) * FILES_PER_CORE * store.spark.sparkContext.defaultParallelism
    )
    rows_per_file = max(sum(map(row_counts.get, pending)) // n_files, MIN_ROWS_PER_FILE)
    pending_df = repartition_if_small(
        rows.filter(F.col("delivery_no").isin(pending)), "src_row"
    )
    with scratch_scope(store.spark):
        read_partition = materialize_partitions(
            clean_and_key_rows(pending_df), "delivery_no", rows_per_file
        )
        for delivery_no in pending:
            progress = {"deliveries": [*get_completed_deliveries(store), delivery_no]}
            add_cleaned_rows(read_partition(delivery_no), store, progress)
    return pending
