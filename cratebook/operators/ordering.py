"""Row numbers, ranks and exact medians without sorting a whole table or group in one task.

Rows are range-partitioned, with the partition id stored in ``_slice``. Each partition is processed
by its own task, and only totals are combined across partitions. The partitions are materialized
because Spark resamples the range boundaries each time it executes a plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratebook.functions.exact import to_wide_decimal
from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers in the given order, beginning at ``start``.

    Tied rows get consecutive numbers. The source partition id is used as a tiebreaker, so even a
    heavily skewed sort key is spread over several partitions.
    """
    partitioned_df = materialize(
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*order_by, "_slice")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_slice")
        .agg(F.min(output_column), F.count("*"))
        .collect()
    )
    if not partition_stats:
        return partitioned_df.drop("_slice")

    min_ids, offsets = ([0] * (partition_stats[-1]["_slice"] + 1) for _ in range(2))
    for partition_id, min_id, n_rows in partition_stats:
        min_ids[partition_id], offsets[partition_id] = min_id, start
        start += n_rows
    row_number = (
        F.col(output_column) - _lookup_by_slice(min_ids) + _lookup_by_slice(offsets)
    )
    return partitioned_df.withColumn(output_column, row_number).drop("_slice")


def _lookup_by_slice(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[_slice]")


def compute_distribution(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the cumulative frequency distribution of non-null values in each group.

    Returns the grouping columns, the value and three row counts within the group: ``n_equal``
    (frequency), ``n_at_or_below`` (cumulative frequency) and ``n_all`` (non-null total).
    """
    grouped = df.filter(F.col(value_column).isNotNull()).groupBy(
        *group_by, value_column
    )
    return accumulate_counts(
        grouped.agg(F.count("*").alias("n_equal")), group_by, value_column
    )


def accumulate_counts(
    counts: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Like ``compute_distribution``, but from pre-aggregated ``n_equal`` per group and value."""
    partitioned_df = materialize(
        counts.repartitionByRange(*group_by, value_column).withColumns(
            {"_group": F.struct(F.lit(0), *group_by), "_slice": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum("n_equal").alias("n"))
        .select(
            "_group",
            "_slice",
            (F.sum("n").over(group_window.orderBy("_slice")) - F.col("n")).alias(
                "_carried"
            ),
            F.sum("n").over(group_window).alias("n_all"),
        )
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(value_column)
    return (
        partitioned_df.join(offsets, ["_group", "_slice"])
        .withColumn(
            "n_at_or_below", F.col("_carried") + F.sum("n_equal").over(partition_window)
        )
        .drop("_group", "_slice", "_carried")
    )


def median_agg(value_column: str) -> Column:
    """Aggregate ``compute_distribution`` output to the median, averaging two middle values."""
    n_below = F.col("n_at_or_below") - F.col("n_equal")
    lower = F.min(
        F.when(F.col("n_at_or_below") * 2 >= F.col("n_all"), F.col(value_column))
    )
    upper = F.max(F.when(n_below * 2 <= F.col("n_all"), F.col(value_column)))
    return (to_wide_decimal(lower) + to_wide_decimal(upper)).cast("double") / 2


def compute_medians(
    df: DataFrame, group_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median of each group that has a non-null value."""
    return (
        compute_distribution(df, group_by, value_column)
        .groupBy(*group_by)
        .agg(median_agg(value_column).alias(output_column))
    )


def descending_rank() -> Column:
    """Rank ``compute_distribution`` output: 1 plus the group's count of greater-valued rows."""
    return F.col("n_all") - F.col("n_at_or_below") + 1


def with_rank(
    df: DataFrame, group_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Rank each group's rows by descending value. Ties share a rank, and nulls get a null rank."""
    ranks = compute_distribution(df, group_by, value_column).select(
        *group_by, value_column, descending_rank().alias(output_column)
    )
    return lookup_join(df, ranks, [*group_by, value_column], "left")
