"""Data quality checks for values that a load would silently drop or store incorrectly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.functions.parsing import is_number, whole_number
from cratebook.functions.text import is_missing
from cratebook.operators.keys import get_stored_title_ids
from cratebook.operators.normalise import title_key
from cratebook.operators.rejects import get_loadable_rows, metrics_refusal
from cratebook.schema import METRICS, NUMERIC_FIELDS


def raw_field_profile(rows: DataFrame) -> DataFrame:
    """Count missing, valid, oversized and unparsable values per delivery and numeric field."""
    field_values = rows.unpivot(
        "delivery_no", list(NUMERIC_FIELDS), "field_name", "text"
    ).withColumns({"missing": is_missing("text"), "numeric": is_number("text")})
    return (
        field_values.withColumn("value", F.when(F.col("numeric"), whole_number("text")))
        .groupBy("delivery_no", "field_name")
        .agg(
            F.count_if("missing").alias("n_missing"),
            F.count("value").alias("n_valid"),
            (F.count_if("numeric") - F.count("value")).alias("n_oversized"),
            F.count_if(~F.col("missing") & ~F.col("numeric")).alias("n_unparsable"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _rows_with_metrics(rows: DataFrame) -> DataFrame:
    return get_loadable_rows(rows).filter(metrics_refusal().isNull())


def reconcile_metrics(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return stored metrics that differ from the last delivered values.

    A load overwrites only the stream count, so mismatches in the other seven metrics would persist.
    """
    last_delivered = (
        _rows_with_metrics(rows)
        .groupBy(title_key())
        .agg(F.max(F.struct("src_row", *METRICS)).alias("last"))
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).alias("stored_value"),
            F.col(f"last.{name}").alias("delivered_value"),
        )
        for name in METRICS
    ]
    return (
        last_delivered.join(get_stored_title_ids(catalog.track), "title_key")
        .join(catalog.streaming_metrics, "track_id")
        .select("track_id", F.inline(F.array(comparisons)), "last.src_row")
        .filter(~F.col("stored_value").eqNullSafe(F.col("delivered_value")))
    )


def stale_overwrites(rows: DataFrame) -> DataFrame:
    """Find titles whose last row, which supplies the stream count, is not their latest snapshot."""
    return (
        _rows_with_metrics(rows)
        .groupBy(title_key())
        .agg(
            F.max(F.struct("src_row", "snapshot_at", "track_name", "streams")).alias(
                "last"
            ),
            F.max(F.struct("snapshot_at", "src_row", "streams")).alias("newest"),
        )
        .filter(F.col("last.snapshot_at") < F.col("newest.snapshot_at"))
        .select(
            F.col("last.src_row").alias("last_src_row"),
            "last.track_name",
            F.col("last.streams").alias("last_streams"),
            F.col("newest.src_row").alias("newest_src_row"),
            F.col("newest.streams").alias("newest_streams"),
        )
    )
