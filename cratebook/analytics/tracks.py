"""Rankings and summaries of all tracks."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.functions.exact import (
    to_bigint_checked,
    safe_divide,
    total,
    to_wide_decimal,
)
from cratebook.operators.joins import lookup_join, empty_dataframe
from cratebook.operators.ordering import (
    accumulate_counts,
    compute_distribution,
    median_agg,
    compute_medians,
    descending_rank,
)
from cratebook.operators.views import (
    is_charted,
    get_tracks_with_metrics,
    get_links_with_artist_names,
    release_year,
    compute_team_sizes,
)
from cratebook.schema import KEY_AND_MODE, METRICS, OUTLETS, SOUND_FEATURES
from cratebook.workspace import run_concurrently, materialize


def track_ranking(catalog: Catalog) -> DataFrame:
    """Rank every track that has a stream count, overall and within its release year."""
    tracks = materialize(
        get_tracks_with_metrics(catalog)
        .filter(F.isnotnull("streams"))
        .select("track_id", "track_name", release_year(), "streams")
    )
    tracks_with_year = tracks.filter(F.isnotnull("release_year"))
    overall, yearly = run_concurrently(
        catalog.spark,
        lambda: compute_distribution(tracks, [], "streams"),
        lambda: compute_distribution(tracks_with_year, ["release_year"], "streams"),
    )
    overall = overall.select(
        "streams",
        descending_rank().alias("overall_rank"),
        (F.col("n_at_or_below") / F.col("n_all")).alias("share_at_or_below"),
    )
    yearly = yearly.select(
        "release_year", "streams", descending_rank().alias("year_rank")
    )
    ranked = lookup_join(
        lookup_join(tracks, overall, "streams"),
        yearly,
        ["release_year", "streams"],
        "left",
    )
    return ranked.select(
        *tracks.columns, "overall_rank", "year_rank", "share_at_or_below"
    )


def sound_by_year(catalog: Catalog) -> DataFrame:
    """Compute mean, stddev, exact median and stream-weighted mean per feature and release year."""
    group_cols = ["release_year", "feature"]
    track_streams = catalog.streaming_metrics.filter(F.col("streams") > 0).select(
        "track_id", "streams"
    )
    counts = (
        catalog.track.filter(F.isnotnull("release_date"))
        .join(catalog.musical_attributes, "track_id")
        .join(track_streams, "track_id", "left")
        .unpivot([release_year(), "streams"], list(SOUND_FEATURES), "feature", "value")
        .filter(F.isnotnull("value"))
        .groupBy(*group_cols, "value")
        .agg(
            F.count("*").alias("n_equal"),
            F.sum(F.col("streams").cast("double")).alias("weight"),
        )
    )
    histogram = accumulate_counts(counts, group_cols, "value")
    value = F.col("value").cast("double")
    n = F.col("n_equal")
    mean = safe_divide(F.sum(to_wide_decimal("value") * n), F.sum(n))
    means = histogram.groupBy(group_cols).agg(mean.alias("mean_value"))
    sum_of_squares = F.sum(n * (value - F.col("mean_value")) ** 2)
    return (
        lookup_join(histogram, means, group_cols)
        .groupBy(group_cols)
        .agg(
            F.sum(n).alias("tracks"),
            F.max("mean_value").alias("mean_value"),
            F.sqrt(safe_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev_value"),
            median_agg("value").alias("median_value"),
            safe_divide(F.sum(value * F.col("weight")), F.sum("weight")).alias(
                "weighted_mean"
            ),
        )
    )


def key_mode_summary(catalog: Catalog) -> DataFrame:
    """Aggregate tracks, streams, danceability and energy by key and mode.

    Includes subtotals and a grand total.
    """
    avg_cols = ("danceability", "energy")
    # Pre-aggregate by key and mode, because the cube expands each input row into four.
    pre_aggregated = (
        catalog.musical_attributes.fillna("", list(KEY_AND_MODE))
        .join(catalog.streaming_metrics, "track_id", "left")
        .groupBy(*KEY_AND_MODE)
        .agg(
            F.count("*").alias("tracks"),
            *(
                F.sum(to_wide_decimal(name)).alias(name)
                for name in ("streams", *avg_cols)
            ),
            *(F.count(name).alias(f"n_{name}") for name in avg_cols),
        )
    )
    group_level = F.lit(["key_mode", "key", "mode", "all"])[F.grouping_id()]
    summary = pre_aggregated.cube(*KEY_AND_MODE).agg(
        F.sum("tracks").alias("tracks"),
        to_bigint_checked(F.sum("streams")).alias("total_streams"),
        *(
            safe_divide(F.sum(name), F.sum(f"n_{name}")).alias(f"avg_{name}")
            for name in avg_cols
        ),
        group_level.alias("group_level"),
    )
    return summary.select("group_level", *summary.columns[:-1])


def team_size_summary(catalog: Catalog) -> DataFrame:
    """Aggregate streams and charted share by number of known artists, for tracks with metrics."""
    tracks = materialize(
        get_tracks_with_metrics(catalog)
        .join(
            compute_team_sizes(get_links_with_artist_names(catalog)), "track_id", "left"
        )
        .fillna({"team_size": 0})
        .select("team_size", "streams", is_charted().alias("charted"))
    )
    totals = tracks.groupBy("team_size").agg(
        F.count("*").alias("tracks"),
        total("streams").alias("total_streams"),
        (F.count_if("charted") / F.count("*")).alias("charted_share"),
    )
    medians = compute_medians(tracks, ["team_size"], "streams", "median_streams")
    return totals.join(medians, "team_size", "left").select(
        "team_size", "tracks", "total_streams", "median_streams", "charted_share"
    )


def platform_overlap(catalog: Catalog) -> DataFrame:
    """Compute track overlap and Jaccard similarity for each pair of playlist or chart columns."""

    def count_tracks_on(*outlets: str) -> Column:
        return F.count_if(F.expr(" AND ".join(f"{outlet} > 0" for outlet in outlets)))

    pairs = [
        F.struct(
            F.lit(a),
            F.lit(b),
            count_tracks_on(a),
            count_tracks_on(b),
            count_tracks_on(a, b),
        )
        for a, b in combinations(sorted(OUTLETS), 2)
    ]
    union_size = F.col("tracks_a") + F.col("tracks_b") - F.col("tracks_both")
    return (
        catalog.streaming_metrics.agg(F.array(pairs).alias("pairs"))
        .select(F.inline("pairs"))
        .toDF("outlet_a", "outlet_b", "tracks_a", "tracks_b", "tracks_both")
        .withColumn("jaccard", safe_divide(F.col("tracks_both"), union_size))
    )


def measure_correlations(catalog: Catalog) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, over tracks with both non-null."""
    measure_cols = sorted((*METRICS, *SOUND_FEATURES))
    tracks = catalog.streaming_metrics.join(catalog.musical_attributes, "track_id")
    # Add an all-null row so an empty catalog still yields every pair. The aggregates ignore it.
    padded = empty_dataframe([tracks, catalog.spark.range(1).select()])
    index_pairs = ", ".join(
        f"({a}, {b})" for a, b in combinations(range(len(measure_cols)), 2)
    )
    a = F.col("values")[F.col("a")]
    b = F.col("values")[F.col("b")]
    denominator = F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
    return (
        padded.select(F.array(*measure_cols).cast("array<double>").alias("values"))
        .select("values", F.inline(F.expr(f"array({index_pairs})")).alias("a", "b"))
        .groupBy("a", "b")
        .agg(
            F.regr_count(a, b).alias("tracks"),
            safe_divide(F.regr_sxy(a, b), denominator).alias("pearson"),
        )
        .select(
            F.lit(measure_cols)[F.col("a")].alias("measure_a"),
            F.lit(measure_cols)[F.col("b")].alias("measure_b"),
            "tracks",
            F.col("pearson").alias("correlation"),
        )
    )
