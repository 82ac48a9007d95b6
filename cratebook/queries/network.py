"""Graph queries over the catalog's artist collaboration network."""

from pyspark.sql import DataFrame, SparkSession

from cratebook.graph import communities, cores, influence, pairs, reach, triangles
from cratebook.sources.tables import read_catalog

_EDGES_SQL = """
links AS (SELECT DISTINCT * FROM artist_track SEMI JOIN artist USING (artist_id)),
edges AS (
    SELECT DISTINCT mine.artist_id, theirs.artist_id AS other
    FROM links mine JOIN links theirs USING (track_id) WHERE mine.artist_id <> theirs.artist_id
),
degrees AS (
    SELECT artist_id, count(other) AS collaborators
    FROM artist LEFT JOIN edges USING (artist_id) GROUP BY ALL
)
"""


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared track count, total plays and release date range per collaborator pair."""
    return pairs.collaboration_pairs(read_catalog(spark, data_dir))


COLLABORATION_PAIRS_SQL = """
WITH links AS (SELECT DISTINCT * FROM artist_track SEMI JOIN artist USING (artist_id))
SELECT mine.artist_id, theirs.artist_id AS other_artist_id, count(*) AS shared_tracks,
       sum(streams)::BIGINT AS shared_streams, min(release_date) AS first_release,
       max(release_date) AS last_release
FROM links mine JOIN links theirs USING (track_id) JOIN track USING (track_id)
LEFT JOIN streaming_metrics USING (track_id)
WHERE mine.artist_id < theirs.artist_id GROUP BY ALL
"""


def collaboration_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's triangle count and local clustering coefficient."""
    return triangles.collaboration_triangles(read_catalog(spark, data_dir))


COLLABORATION_TRIANGLES_SQL = f"""
WITH {_EDGES_SQL},
rising AS (SELECT artist_id AS low, other AS high FROM edges WHERE artist_id < other),
corners AS (
    SELECT unnest([ab.low, bc.low, bc.high]) AS artist_id
    FROM rising ab JOIN rising bc ON ab.high = bc.low
    SEMI JOIN rising ac ON ac.low = ab.low AND ac.high = bc.high
)
SELECT degrees.artist_id, collaborators, count(corners.artist_id) AS triangles,
       triangles / nullif(collaborators * (collaborators - 1) / 2, 0) AS clustering
FROM degrees LEFT JOIN corners USING (artist_id) GROUP BY degrees.artist_id, collaborators
"""


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's connected component."""
    return reach.collaboration_components(read_catalog(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance from the artist with the most collaborators."""
    return reach.collaboration_distance(read_catalog(spark, data_dir))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collaborating artist's PageRank."""
    return influence.artist_influence(read_catalog(spark, data_dir))


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's k-core number."""
    return cores.collaboration_core(read_catalog(spark, data_dir))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run community detection and return each artist's community."""
    return communities.collaboration_communities(read_catalog(spark, data_dir))
