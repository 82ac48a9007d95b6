"""Exact statistics for all artists and tracks in the catalog."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from cratebook.analytics import artists, tracks
from cratebook.queries.reports import (
    ARTIST_TOTALS_SQL,
    MEASURED_LINKS_SQL,
    PARTNER_COUNTS_SQL,
)
from cratebook.schema import CHART_COUNTS, METRICS, OUTLETS, PERCENTAGES, SOUND_FEATURES
from cratebook.sources.tables import read_catalog


def artist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all artist report metrics for every artist."""
    return artists.artist_scorecard(read_catalog(spark, data_dir))


ARTIST_SCORECARD_SQL = f"""
SELECT artist_id, artist_name, coalesce(tracks, 0) AS tracks,
       total_streams::BIGINT AS total_streams,
       coalesce(playlists_count, 0)::BIGINT AS playlists_count,
       coalesce(charts_count, 0)::BIGINT AS charts_count,
       coalesce(playlists_count + charts_count, 0)
       / nullif(sum(playlists_count + charts_count) OVER (), 0) AS popularity_share,
       coalesce(collaborators, 0) AS collaborators,
       if(total_streams IS NULL, NULL, rank() OVER (ORDER BY total_streams DESC NULLS LAST))
       AS streams_rank
FROM artist LEFT JOIN ({ARTIST_TOTALS_SQL}) USING (artist_id, artist_name)
LEFT JOIN ({PARTNER_COUNTS_SQL}) USING (artist_id)
"""


def top_tracks_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top three tracks by streams."""
    return artists.top_tracks_per_artist(read_catalog(spark, data_dir))


TOP_TRACKS_PER_ARTIST_SQL = f"""
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY streams DESC, track_name, track_id))::INT
       AS place, artist_name, track_id, track_name, streams,
       streams / nullif(sum(streams) OVER (PARTITION BY artist_id), 0) AS streams_share
FROM {MEASURED_LINKS_SQL} WHERE streams IS NOT NULL QUALIFY place <= 3
"""


def top_artists_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by streams for each release year."""
    return artists.top_artists_per_year(read_catalog(spark, data_dir))


TOP_ARTISTS_PER_YEAR_SQL = f"""
SELECT year(release_date)::INT AS release_year,
       (row_number() OVER (PARTITION BY release_year ORDER BY sum(streams) DESC, artist_name))::INT
       AS place, artist_id, artist_name, count(*) AS tracks, sum(streams)::BIGINT AS total_streams
FROM {MEASURED_LINKS_SQL} WHERE streams IS NOT NULL AND release_date IS NOT NULL
GROUP BY release_year, artist_id, artist_name QUALIFY place <= 10
"""


def artist_year_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's track count and streams by release year."""
    return artists.artist_year_history(read_catalog(spark, data_dir))


ARTIST_YEAR_HISTORY_SQL = f"""
SELECT *, (sum(total_streams) OVER career)::BIGINT AS running_streams,
       lag(release_year) OVER career AS previous_year,
       total_streams - lag(total_streams) OVER career AS streams_change
FROM (SELECT artist_id, year(release_date)::INT AS release_year, count(*) AS tracks,
             coalesce(sum(streams), 0)::BIGINT AS total_streams
      FROM {MEASURED_LINKS_SQL} WHERE release_date IS NOT NULL GROUP BY ALL)
WINDOW career AS (PARTITION BY artist_id ORDER BY release_year)
"""


def split_credit_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streams per artist, splitting each shared track evenly among its artists."""
    return artists.split_credit_streams(read_catalog(spark, data_dir))


SPLIT_CREDIT_STREAMS_SQL = f"""
SELECT artist_id, artist_name,
       coalesce(sum(streams) FILTER (team_size = 1), 0)::BIGINT AS solo_streams,
       coalesce(sum(streams) FILTER (team_size > 1), 0)::BIGINT AS shared_streams,
       sum(streams / team_size) AS split_streams
FROM (SELECT *, count(*) OVER (PARTITION BY track_id) AS team_size
      FROM {MEASURED_LINKS_SQL} WHERE streams IS NOT NULL)
GROUP BY ALL
"""


def artist_sound_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's average audio features, median BPM and most frequent musical key."""
    return artists.artist_sound_profile(read_catalog(spark, data_dir))


ARTIST_SOUND_PROFILE_SQL = f"""
SELECT artist_id, count(*) AS tracks,
       {", ".join(f"avg({name}) AS avg_{name}" for name in PERCENTAGES)},
       median(bpm) AS median_bpm,
       first(musical_key ORDER BY uses DESC, musical_key) FILTER (musical_key <> '') AS top_key
FROM (SELECT *, count(*) OVER (PARTITION BY artist_id, musical_key) AS uses
      FROM artist JOIN artist_track USING (artist_id) JOIN track USING (track_id)
      JOIN musical_attributes USING (track_id))
GROUP BY artist_id
"""


def artist_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total streams for each percentile bucket of artists."""
    return artists.artist_concentration(read_catalog(spark, data_dir))


ARTIST_CONCENTRATION_SQL = f"""
SELECT bucket::INT AS bucket, count(*) AS artists, sum(plays)::BIGINT AS total_streams,
       sum(plays) / nullif(sum(sum(plays)) OVER (), 0) AS streams_share,
       sum(sum(plays)) OVER (ORDER BY bucket) / nullif(sum(sum(plays)) OVER (), 0) AS running_share
FROM (SELECT total_streams AS plays,
             (row_number() OVER (ORDER BY total_streams DESC) - 1) * 100 // count(*) OVER () + 1
             AS bucket
      FROM ({ARTIST_TOTALS_SQL}) WHERE total_streams IS NOT NULL)
GROUP BY bucket
"""


def track_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tracks by streams, both overall and within their release year."""
    return tracks.track_ranking(read_catalog(spark, data_dir))


TRACK_RANKING_SQL = """
SELECT track_id, track_name, year(release_date)::INT AS release_year, streams,
       rank() OVER (ORDER BY streams DESC) AS overall_rank,
       if(release_year IS NULL, NULL, rank() OVER (PARTITION BY release_year ORDER BY streams DESC))
       AS year_rank,
       cume_dist() OVER (ORDER BY streams) AS share_at_or_below
FROM track JOIN streaming_metrics USING (track_id) WHERE streams IS NOT NULL
"""


def sound_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each audio feature by release year."""
    return tracks.sound_by_year(read_catalog(spark, data_dir))


SOUND_BY_YEAR_SQL = f"""
SELECT year(release_date)::INT AS release_year, feature, count(*) AS tracks,
       avg(level) AS mean_value, stddev_samp(level) AS stddev_value, median(level) AS median_value,
       sum(level::DOUBLE * streams) FILTER (streams > 0) / sum(streams) FILTER (streams > 0)
       AS weighted_mean
FROM (UNPIVOT musical_attributes ON {", ".join(SOUND_FEATURES)} INTO NAME feature VALUE level)
JOIN track USING (track_id) LEFT JOIN streaming_metrics USING (track_id)
WHERE release_date IS NOT NULL GROUP BY release_year, feature
"""


def key_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tracks, streams and audio features by musical key and mode, with subtotals."""
    return tracks.key_mode_summary(read_catalog(spark, data_dir))


KEY_MODE_SUMMARY_SQL = """
SELECT ['key_mode', 'key', 'mode', 'all'][grouping(musical_key, musical_mode) + 1] AS group_level,
       musical_key, musical_mode, count(*) AS tracks, sum(streams)::BIGINT AS total_streams,
       avg(danceability) AS avg_danceability, avg(energy) AS avg_energy
FROM (SELECT * REPLACE (coalesce(musical_key, '') AS musical_key,
                        coalesce(musical_mode, '') AS musical_mode) FROM musical_attributes)
LEFT JOIN streaming_metrics USING (track_id)
GROUP BY CUBE (musical_key, musical_mode) HAVING tracks > 0
"""


def team_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streams and the share of charted tracks by number of artists per track."""
    return tracks.team_size_summary(read_catalog(spark, data_dir))


TEAM_SIZE_SUMMARY_SQL = f"""
SELECT coalesce(n, 0) AS team_size, count(*) AS tracks, sum(streams)::BIGINT AS total_streams,
       median(streams) AS median_streams,
       count(*) FILTER ({" OR ".join(f"{name} > 0" for name in CHART_COUNTS)}) / count(*)
       AS charted_share
FROM track JOIN streaming_metrics USING (track_id)
LEFT JOIN (SELECT track_id, count(*) AS n FROM artist_track JOIN artist USING (artist_id)
           GROUP BY ALL) USING (track_id)
GROUP BY team_size
"""


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track overlap and Jaccard similarity for each pair of playlist or chart columns."""
    return tracks.platform_overlap(read_catalog(spark, data_dir))


PLATFORM_OVERLAP_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS outlet_a, '{b}' AS outlet_b, count(*) FILTER ({a} > 0) AS tracks_a,
           count(*) FILTER ({b} > 0) AS tracks_b,
           count(*) FILTER ({a} > 0 AND {b} > 0) AS tracks_both,
           tracks_both / nullif(count(*) FILTER ({a} > 0 OR {b} > 0), 0) AS jaccard
    FROM streaming_metrics
    """ for a, b in combinations(sorted(OUTLETS), 2))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations between measures."""
    return tracks.measure_correlations(read_catalog(spark, data_dir))


MEASURE_CORRELATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS measure_a, '{b}' AS measure_b, regr_count({a}, {b})::BIGINT AS tracks,
           nullif(corr({a}, {b}), 'NaN'::DOUBLE) AS correlation
    FROM streaming_metrics JOIN musical_attributes USING (track_id)
    """ for a, b in combinations(sorted(METRICS + SOUND_FEATURES), 2))
