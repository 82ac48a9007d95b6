"""Approximate aggregations using Spark's mergeable, bounded-memory sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.functions.text import fold_all_marks
from cratebook.operators.cleaning import extract_raw_credits
from cratebook.operators.joins import lookup_join
from cratebook.operators.normalise import artist_key, title_key
from cratebook.operators.views import get_tracks_with_metrics, release_year
from cratebook.schema import METRICS

# Standard errors, in order: 1.6% and 0.8% for distinct counts, and under 0.02% for quantile ranks.
COLLABORATOR_SKETCH_BITS = 12
GROWTH_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 8192

# Number of intermediate groups that per-task sketches are merged into before the final merge.
MERGE_GROUPS = 256


def approx_collaborators(catalog: Catalog) -> DataFrame:
    """Estimate each artist's distinct collaborators by merging per-track HyperLogLog sketches."""
    links = catalog.artist_track.distinct()
    track_sketches = (
        links.groupBy("track_id")
        .agg(
            F.hll_sketch_agg("artist_id", COLLABORATOR_SKETCH_BITS).alias("team"),
            F.count("*").alias("team_size"),
        )
        .filter(F.col("team_size") > 1)
    )
    artist_count = F.greatest(
        F.hll_sketch_estimate(F.hll_union_agg("team")), F.max("team_size")
    )
    return (
        lookup_join(links, track_sketches, "track_id")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("total_tracks"),
            (artist_count - 1).alias("collaborators_estimate"),
        )
        .join(catalog.artist, "artist_id", "left_semi")
    )


def approx_metric_quantiles(
    catalog: Catalog, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each metric per release year. Each estimate is an observed value.

    KLL sketches preserve 64-bit precision, whereas ``percentile_approx`` casts values to double.
    """
    sketches = (
        get_tracks_with_metrics(catalog)
        .unpivot([release_year()], list(METRICS), "metric", "value")
        .dropna()
        .groupBy("release_year", "metric")
        .agg(
            F.count("*").alias("tracks"),
            F.kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = [
        F.struct(
            F.lit(percent).alias("percent"),
            "tracks",
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
                "estimate"
            ),
        )
        for percent in percents
    ]
    return sketches.select("release_year", "metric", F.inline(F.array(estimates)))


def approx_frequent_artists(rows: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all normalised artist names that account for at least ``min_share`` of the raw credits.

    Names below half that share are never returned. The frequent-items sketch is sized to keep each
    count's error under a quarter of that share.
    """
    top_k = int(2 / min_share)
    max_tracked = int(20 / min_share)
    merge_group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    return (
        extract_raw_credits(rows)
        .select(
            fold_all_marks("artist_name").alias("name"),
            merge_group.alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(name, {max_tracked})").alias("sketch"),
            F.count("*").alias("credits"),
        )
        # Group by a constant: on empty input, a global aggregate would fail merging zero sketches.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("credits").alias("credits"),
        )
        .select("credits", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(F.col("count") >= F.col("credits") * (0.75 * min_share))
        .select(
            F.col("item").alias("folded_name"), F.col("count").alias("credits_estimate")
        )
    )


def approx_catalog_growth(rows: DataFrame) -> DataFrame:
    """Estimate per-delivery and cumulative distinct counts of titles and artists."""
    # Hash the keys first: sketches ignore empty strings, which are valid names here.
    sketches = (
        extract_raw_credits(rows)
        .select("delivery_no", "pos", title_key(), artist_key())
        .groupBy("delivery_no")
        .agg(
            F.count_if(F.col("pos") == 0).alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("title_key"), GROWTH_SKETCH_BITS).alias(
                "titles"
            ),
            F.hll_sketch_agg(F.xxhash64("artist_key"), GROWTH_SKETCH_BITS).alias(
                "artists"
            ),
        )
    )
    # An unpartitioned window is safe here: there is only one row per delivery.
    cumulative_window = Window.orderBy("delivery_no")
    sketch_cols = ("titles", "artists")
    return sketches.select(
        "delivery_no",
        "n_rows",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_cols),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in sketch_cols
        ),
    )
