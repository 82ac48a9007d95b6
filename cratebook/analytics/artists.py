"""Per-artist metrics. Unless noted otherwise, each artist gets full credit for a shared track."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.functions.exact import (
    mean,
    to_bigint_checked,
    safe_divide,
    total,
    to_wide_decimal,
)
from cratebook.graph.teams import Network, collaborator_counts
from cratebook.operators.ordering import compute_medians, number_rows, with_rank
from cratebook.operators.views import (
    get_tracks_with_metrics,
    get_links_with_artist_names,
    join_artist_links,
    release_year,
    compute_team_sizes,
)
from cratebook.reports.artists import artist_totals, highest_first, popularity
from cratebook.schema import PERCENTAGES
from cratebook.workspace import run_concurrently, materialize


def artist_scorecard(catalog: Catalog) -> DataFrame:
    """Combine the metrics from all artist reports with each artist's rank by streams."""
    totals, network = run_concurrently(
        catalog.spark,
        lambda: materialize(artist_totals(catalog).drop("artist_name")),
        lambda: Network(catalog.artist_track),
    )
    total_popularity = totals.agg(F.sum(popularity())).scalar()
    return (
        catalog.artist.join(
            with_rank(totals, [], "total_streams", "rank"), "artist_id", "left"
        )
        .join(collaborator_counts(network), "artist_id", "left")
        .fillna(0, ["tracks", "playlists_count", "charts_count", "collaborators"])
        .select(
            "artist_id",
            "artist_name",
            "tracks",
            *(
                to_bigint_checked(F.col(name)).alias(name)
                for name in ("total_streams", "playlists_count", "charts_count")
            ),
            safe_divide(popularity(), total_popularity).alias("popularity_share"),
            "collaborators",
            F.col("rank").alias("streams_rank"),
        )
    )


def top_tracks_per_artist(catalog: Catalog, top: int = 3) -> DataFrame:
    """Return each artist's most streamed tracks with their share of the artist's total streams."""
    artist_tracks = join_artist_links(
        catalog, get_tracks_with_metrics(catalog).filter(F.isnotnull("streams"))
    )
    totals = artist_tracks.groupBy("artist_id").agg(
        F.sum(to_wide_decimal("streams")).alias("all_streams")
    )
    # Spark limits each task to ``top`` rows per artist before shuffling for this window.
    rank_window = Window.partitionBy("artist_id").orderBy(
        F.desc("streams"), "track_name", "track_id"
    )
    return (
        artist_tracks.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .join(totals, "artist_id")
        .join(catalog.artist, "artist_id")
        .select(
            "artist_id",
            "place",
            "artist_name",
            "track_id",
            "track_name",
            "streams",
            safe_divide(F.col("streams"), F.col("all_streams")).alias("streams_share"),
        )
    )


def _get_artist_release_years(catalog: Catalog, tracks: DataFrame) -> DataFrame:
    yearly_totals = (
        join_artist_links(catalog, tracks.filter(F.isnotnull("release_date")))
        .groupBy("artist_id", release_year())
        .agg(F.count("*").alias("tracks"), total("streams").alias("total_streams"))
    )
    return yearly_totals.join(catalog.artist, "artist_id")


def top_artists_per_year(catalog: Catalog, top: int = 10) -> DataFrame:
    """Return the most streamed artists per release year, ignoring tracks with null streams."""
    yearly_totals = _get_artist_release_years(
        catalog, get_tracks_with_metrics(catalog).filter(F.isnotnull("streams"))
    )
    # Spark limits each task to ``top`` rows per year before shuffling for this window.
    rank_window = Window.partitionBy("release_year").orderBy(
        highest_first("total_streams")
    )
    return (
        yearly_totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(
            "release_year",
            "place",
            "artist_id",
            "artist_name",
            "tracks",
            "total_streams",
        )
    )


def artist_year_history(catalog: Catalog) -> DataFrame:
    """Return releases and streams per artist and year, with running totals and yearly change.

    Missing stream counts are treated as 0. Years with no releases are skipped.
    """
    yearly_totals = _get_artist_release_years(
        catalog, get_tracks_with_metrics(catalog).fillna({"streams": 0})
    )
    artist_window = Window.partitionBy("artist_id").orderBy("release_year")
    streams = to_wide_decimal("total_streams")
    return yearly_totals.select(
        "artist_id",
        "release_year",
        "tracks",
        "total_streams",
        to_bigint_checked(F.sum(streams).over(artist_window)).alias("running_streams"),
        F.lag("release_year").over(artist_window).alias("previous_year"),
        to_bigint_checked(streams - F.lag(streams).over(artist_window)).alias(
            "streams_change"
        ),
    )


def split_credit_streams(catalog: Catalog) -> DataFrame:
    """Return each artist's solo and shared streams, and their total with tracks split evenly."""
    tracks = get_tracks_with_metrics(catalog).filter(F.isnotnull("streams"))
    tracks = tracks.join(
        compute_team_sizes(get_links_with_artist_names(catalog)), "track_id"
    )
    streams = F.col("streams")
    is_solo = F.col("team_size") == 1
    totals = (
        join_artist_links(catalog, tracks)
        .groupBy("artist_id")
        .agg(
            total(F.when(is_solo, streams).otherwise(0)).alias("solo_streams"),
            total(F.when(~is_solo, streams).otherwise(0)).alias("shared_streams"),
            F.sum(streams / F.col("team_size")).alias("split_streams"),
        )
    )
    return catalog.artist.join(totals, "artist_id")


def artist_sound_profile(catalog: Catalog) -> DataFrame:
    """Return each artist's mean percentage features, exact median BPM and most frequent key."""
    attributes = catalog.musical_attributes.join(catalog.track, "track_id", "left_semi")
    artist_attributes = materialize(
        join_artist_links(catalog, attributes).drop("track_id", "musical_mode")
    )
    means = artist_attributes.groupBy("artist_id").agg(
        F.count("*").alias("tracks"),
        *(mean(name).alias(f"avg_{name}") for name in PERCENTAGES),
    )
    most_frequent_key = F.min(F.struct(-F.col("count"), "musical_key"))["musical_key"]
    top_keys = (
        artist_attributes.filter(F.col("musical_key") != "")
        .groupBy("artist_id", "musical_key")
        .count()
        .groupBy("artist_id")
        .agg(most_frequent_key.alias("top_key"))
    )
    return (
        means.join(catalog.artist, "artist_id", "left_semi")
        .join(
            compute_medians(artist_attributes, ["artist_id"], "bpm", "median_bpm"),
            "artist_id",
            "left",
        )
        .join(top_keys, "artist_id", "left")
    )


def artist_concentration(catalog: Catalog, buckets: int = 100) -> DataFrame:
    """Split artists ranked by streams into equal-sized buckets and return each bucket's share."""
    totals = (
        artist_totals(catalog).select(F.col("total_streams").alias("plays")).dropna()
    )
    ranked = number_rows(totals, [F.desc("plays")], "ahead", start=0)
    bucket = F.expr(f"ahead * {int(buckets)} div everyone") + 1
    bucket_totals = (
        ranked.withColumn("everyone", ranked.agg(F.count("*")).scalar())
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(F.count("*").alias("artists"), F.sum("plays").alias("plays"))
    )
    # Unpartitioned windows are safe here: there is only one row per bucket.
    running_total = F.sum("plays").over(Window.orderBy("bucket"))
    grand_total = F.sum("plays").over(Window.partitionBy())
    return bucket_totals.select(
        "bucket",
        "artists",
        to_bigint_checked(F.col("plays")).alias("total_streams"),
        safe_divide(F.col("plays"), grand_total).alias("streams_share"),
        safe_divide(running_total, grand_total).alias("running_share"),
    )
