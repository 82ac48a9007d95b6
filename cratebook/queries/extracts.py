"""Catalog extracts that expose individual report steps without the reports' top-10 limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratebook.functions.exact import (
    to_bigint_checked,
    rounded_ratio,
    row_total,
    total,
    to_wide_decimal,
)
from cratebook.graph.teams import Network, collaborator_counts, with_teammates
from cratebook.operators import views
from cratebook.operators.joins import lookup_join
from cratebook.queries.reports import (
    ARTIST_LIST_SQL,
    ARTIST_TOTALS_SQL,
    MEASURED_LINKS_SQL,
    ROUNDED_RATIO_SQL,
)
from cratebook.reports import artists, tracks
from cratebook.schema import CHART_COUNTS, METRICS, PLAYLIST_COUNTS
from cratebook.sources.tables import read_catalog, read_table

_PLAYLISTS_SQL = " + ".join(f"coalesce({name}, 0)::HUGEINT" for name in PLAYLIST_COUNTS)
_CHARTS_SQL = " + ".join(f"coalesce({name}, 0)::HUGEINT" for name in CHART_COUNTS)


def track_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's play count and its playlist and chart totals across all platforms."""
    return read_table(spark, data_dir, "streaming_metrics").select(
        "track_id",
        F.col("streams").alias("plays"),
        to_bigint_checked(row_total(PLAYLIST_COUNTS)).alias("playlists"),
        to_bigint_checked(row_total(CHART_COUNTS)).alias("charts"),
    )


TRACK_REACH_SQL = f"""
SELECT track_id, streams AS plays, ({_PLAYLISTS_SQL})::BIGINT AS playlists,
       ({_CHARTS_SQL})::BIGINT AS charts
FROM streaming_metrics
"""


def acoustic_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks with acousticness greater than zero."""
    attributes = read_table(spark, data_dir, "musical_attributes")
    return attributes.filter(F.col("acousticness") > 0).select(
        "track_id", "acousticness"
    )


ACOUSTIC_TRACKS_SQL = (
    "SELECT track_id, acousticness FROM musical_attributes WHERE acousticness > 0"
)


def track_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and play count of every track that has metrics."""
    track_metrics = views.get_tracks_with_metrics(read_catalog(spark, data_dir))
    return track_metrics.select("track_id", "track_name", "streams")


TRACK_PLAYS_SQL = """
SELECT track_id, track_name, streams FROM track JOIN streaming_metrics USING (track_id)
"""


def credit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join all five catalog tables and return one row per artist credit."""
    catalog = read_catalog(spark, data_dir)
    track_details = views.get_tracks_with_metrics(catalog).join(
        catalog.musical_attributes, "track_id"
    )
    return lookup_join(
        views.get_links_with_artist_names(catalog), track_details, "track_id"
    ).select(
        "artist_id", "track_id", "artist_name", "track_name", "streams", "acousticness"
    )


CREDIT_DETAILS_SQL = f"""
SELECT artist_id, track_id, artist_name, track_name, streams, acousticness
FROM {MEASURED_LINKS_SQL} JOIN musical_attributes USING (track_id)
"""


def teammates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each artist-track link with every other artist on the same track."""
    links = Network(read_table(spark, data_dir, "artist_track")).seats
    return with_teammates(links, links).select(
        "artist_id", "other_artist_id", "track_id"
    )


TEAMMATES_SQL = """
SELECT DISTINCT mine.artist_id, theirs.artist_id AS other_artist_id, track_id
FROM artist_track mine JOIN artist_track theirs USING (track_id)
WHERE mine.artist_id <> theirs.artist_id
"""


def plays_beside_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's play count with the catalog-wide total."""
    metrics = read_table(spark, data_dir, "streaming_metrics")
    catalog_streams = metrics.agg(total("streams")).scalar()
    return metrics.select(
        "track_id", "streams", catalog_streams.alias("catalog_streams")
    )


PLAYS_BESIDE_TOTAL_SQL = """
SELECT track_id, streams, (sum(streams) OVER ())::BIGINT AS catalog_streams FROM streaming_metrics
"""


def fastest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracks tied for the highest BPM in the catalog."""
    attributes = read_table(spark, data_dir, "musical_attributes")
    max_bpm = attributes.agg(F.max("bpm")).scalar()
    return attributes.filter(F.col("bpm") == max_bpm).select("track_id", "bpm")


FASTEST_TRACKS_SQL = (
    "SELECT track_id, bpm FROM musical_attributes QUALIFY bpm = max(bpm) OVER ()"
)


def yearly_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release year's most played tracks, including ties and tracks without artists."""
    return tracks.yearly_winners(read_catalog(spark, data_dir)).select(
        "release_year", "track_id", "track_name", "streams"
    )


def above_average_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists whose popularity score is above the mean."""
    totals = artists.artist_totals(read_catalog(spark, data_dir))
    scores = totals.select(
        "artist_id", "artist_name", artists.popularity().alias("score")
    )
    score_stats = scores.agg(
        F.struct(F.sum("score").alias("sum"), F.count("*").alias("n"))
    ).scalar()
    return (
        scores.withColumn("overall", score_stats)
        .filter(F.col("score") * F.col("overall.n") > F.col("overall.sum"))
        .select(
            "artist_id",
            "artist_name",
            to_bigint_checked(F.col("score")).alias("raw_popularity_score"),
        )
    )


ABOVE_AVERAGE_ARTISTS_SQL = f"""
SELECT artist_id, artist_name, score::BIGINT AS raw_popularity_score
FROM (SELECT *, playlists_count + charts_count AS score FROM ({ARTIST_TOTALS_SQL}))
QUALIFY score * count(*) OVER () > sum(score) OVER ()
"""


def artist_metric_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each of the eight track metrics by artist. A sum is null if all its inputs are null."""
    catalog = read_catalog(spark, data_dir)
    artist_tracks = views.join_artist_links(
        catalog, views.get_tracks_with_metrics(catalog)
    )
    metric_sums = artist_tracks.groupBy("artist_id").agg(
        *(total(name).alias(name) for name in METRICS)
    )
    return catalog.artist.join(metric_sums, "artist_id")


ARTIST_METRIC_SUMS_SQL = f"""
SELECT artist_id, artist_name, {", ".join(f"sum({name})::BIGINT AS {name}" for name in METRICS)}
FROM {MEASURED_LINKS_SQL} GROUP BY ALL
"""


def play_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, total, mean and maximum play count."""
    return read_table(spark, data_dir, "streaming_metrics").agg(
        F.min("streams").alias("min_streams"),
        total("streams").alias("total_streams"),
        rounded_ratio(F.sum(to_wide_decimal("streams")), F.count("streams")).alias(
            "avg_streams"
        ),
        F.max("streams").alias("max_streams"),
    )


PLAY_COUNT_SUMMARY_SQL = f"""
SELECT min(streams) AS min_streams, sum(streams)::BIGINT AS total_streams,
       {ROUNDED_RATIO_SQL.format(n="sum(streams)", d="count(streams)")} AS avg_streams,
       max(streams) AS max_streams
FROM streaming_metrics
"""


def partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct shared tracks and collaborators for each linked artist ID that has any."""
    return collaborator_counts(Network(read_table(spark, data_dir, "artist_track")))


def track_artist_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the sorted artist names for each linked track ID, skipping unmatched artists."""
    links = views.get_links_with_artist_names(read_catalog(spark, data_dir))
    return links.groupBy("track_id").agg(views.concat_artists_by_name())


TRACK_ARTIST_LISTS_SQL = f"""
SELECT track_id, {ARTIST_LIST_SQL} AS artists
FROM artist_track JOIN artist USING (artist_id) GROUP BY track_id
"""


def releases_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks by release year and reported artist count."""
    grouped_tracks = read_table(spark, data_dir, "track").groupBy(
        views.release_year(), "artist_count"
    )
    return grouped_tracks.agg(F.count("*").alias("tracks"))


RELEASES_BY_YEAR_SQL = """
SELECT year(release_date)::INT AS release_year, artist_count, count(*) AS tracks
FROM track GROUP BY ALL
"""


def credited_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's contribution to artist totals: plays times matched artist count."""
    catalog = read_catalog(spark, data_dir)
    team_sizes = views.compute_team_sizes(views.get_links_with_artist_names(catalog))
    credited_streams = to_bigint_checked(
        to_wide_decimal("streams") * F.col("team_size")
    ).alias("credited_streams")
    track_metrics = views.get_tracks_with_metrics(catalog).join(team_sizes, "track_id")
    return track_metrics.select("track_id", "track_name", "team_size", credited_streams)


CREDITED_PLAYS_SQL = f"""
SELECT track_id, track_name, count(*) AS team_size, sum(streams)::BIGINT AS credited_streams
FROM {MEASURED_LINKS_SQL} GROUP BY ALL
"""


def tracks_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracks sorted by ascending release date, nulls first."""
    track = read_table(spark, data_dir, "track").select(
        "release_date", "track_id", "track_name"
    )
    return track.orderBy("release_date", "track_id")


TRACKS_BY_RELEASE_SQL = """
SELECT release_date, track_id, track_name FROM track ORDER BY release_date NULLS FIRST, track_id
"""


def most_danceable_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tracks by danceability, breaking ties by highest energy."""
    catalog = read_catalog(spark, data_dir)
    return (
        catalog.track.join(catalog.musical_attributes, "track_id")
        .select("track_id", "track_name", "danceability", "energy")
        .orderBy(
            F.desc_nulls_last("danceability"), F.desc_nulls_last("energy"), "track_id"
        )
        .limit(10)
    )


MOST_DANCEABLE_TRACKS_SQL = """
SELECT track_id, track_name, danceability, energy
FROM track JOIN musical_attributes USING (track_id)
ORDER BY danceability DESC NULLS LAST, energy DESC NULLS LAST, track_id LIMIT 10
"""


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's playlist and chart totals across all platforms, treating nulls as 0."""
    count_columns = [
        to_bigint_checked(F.col(name)).alias(name)
        for name in ("playlists_count", "charts_count")
    ]
    return artists.artist_totals(read_catalog(spark, data_dir)).select(
        "artist_id", *count_columns
    )


ARTIST_REACH_SQL = f"""
SELECT artist_id, playlists_count::BIGINT AS playlists_count, charts_count::BIGINT AS charts_count
FROM ({ARTIST_TOTALS_SQL})
"""


def plays_per_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's plays per playlist to four decimals, or null if it has no playlists."""
    ratio = rounded_ratio(F.col("streams"), F.col("playlists")).alias(
        "plays_per_playlist"
    )
    metrics = read_table(spark, data_dir, "streaming_metrics")
    return metrics.withColumn("playlists", row_total(PLAYLIST_COUNTS)).select(
        "track_id", ratio
    )


PLAYS_PER_PLAYLIST_SQL = f"""
SELECT track_id, {ROUNDED_RATIO_SQL.format(n="streams", d=_PLAYLISTS_SQL)} AS plays_per_playlist
FROM streaming_metrics
"""


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's release year."""
    return read_table(spark, data_dir, "track").select("track_id", views.release_year())


RELEASE_YEARS_SQL = (
    "SELECT track_id, year(release_date)::INT AS release_year FROM track"
)
