"""Entity resolution checks for false and missed matches on track titles and artist names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.functions.text import NAME_SEPARATOR, fold_all_marks, strip
from cratebook.operators.cleaning import extract_raw_credits, split_artists
from cratebook.operators.components import connected_components
from cratebook.operators.joins import lookup_join
from cratebook.operators.normalise import artist_key, title_key
from cratebook.operators.rejects import get_loadable_rows, too_long
from cratebook.schema import MAX_LENGTH
from cratebook.workspace import materialize


def title_collisions(rows: DataFrame) -> DataFrame:
    """Find titles for which a load would merge songs by different lead artists."""
    keyed_rows = get_loadable_rows(rows).select(
        "src_row", "track_name", "artist_names", title_key()
    )
    per_artist = (
        split_artists(keyed_rows)
        .groupBy("title_key", artist_key())
        .agg(
            F.min(F.struct("src_row", "track_name")).alias("first"),
            F.count_if(F.col("pos") == 0).alias("rows_led"),
        )
    )
    first_row = F.min("first")
    return (
        per_artist.groupBy("title_key")
        .agg(
            first_row["src_row"].alias("first_src_row"),
            first_row["track_name"].alias("track_name"),
            F.sum("rows_led").alias("n_rows"),
            F.count_if(F.col("rows_led") > 0).alias("lead_artists"),
            F.count("*").alias("pooled_artists"),
        )
        .filter(F.col("lead_artists") > 1)
        .drop("title_key")
    )


def artist_spellings(rows: DataFrame) -> DataFrame:
    """For artists with multiple spellings, map each one to the canonical name a load stores."""
    spellings = materialize(
        extract_raw_credits(rows)
        .filter(~too_long("artist_name"))
        .groupBy("artist_name")
        .agg(
            F.count("*").alias("credits"),
            F.min(F.struct("src_row", "pos")).alias("first_seen"),
        )
        .select("*", artist_key())
    )
    canonical_names = (
        spellings.groupBy("artist_key")
        .agg(
            F.max_by("artist_name", "first_seen").alias("stored_name"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    return lookup_join(spellings, canonical_names, "artist_key").select(
        F.col("artist_name").alias("spelling"),
        "stored_name",
        "credits",
        F.col("first_seen.src_row").alias("first_src_row"),
    )


def _add_wildcard_patterns(df: DataFrame, name: Column) -> DataFrame:
    """Explode each name into ``pattern`` hashes, one per wildcard insertion or substitution.

    Two names share a pattern if and only if their edit distance is at most one, so using it as a
    join key produces no unnecessary candidate pairs.
    """
    slot = F.col("slot")
    prefix = F.left(name, F.floor(slot / 2))
    suffix = F.substr(name, F.ceil(slot / 2) + 1)
    return (
        df.withColumn("slot", F.explode(F.sequence(F.lit(0), F.length(name) * 2)))
        .withColumn("pattern", F.xxhash64(F.length(prefix), prefix, suffix))
        .drop("slot")
    )


def misspelled_artists(rows: DataFrame, artist: DataFrame) -> DataFrame:
    """Pair each unmatched name with all stored artists at Levenshtein distance 1.

    Names are normalised before comparison. ``credits`` counts occurrences of the unmatched name.
    """
    stored_artists = artist.withColumn(
        "folded_stored_name", fold_all_marks("artist_name")
    )
    # Materialize to block pushdown of the length filter, which would normalise each name twice.
    name_counts = materialize(
        extract_raw_credits(rows)
        .groupBy(fold_all_marks("artist_name").alias("folded_name"))
        .agg(F.count("*").alias("credits"))
    )
    name = F.col("folded_name")
    stored_name = F.col("folded_stored_name")
    unmatched = name_counts.filter(
        F.length(name).between(1, MAX_LENGTH["artist_name"])
    ).join(stored_artists, name == stored_name, "left_anti")
    return (
        _add_wildcard_patterns(unmatched, name)
        # Force a sort-merge join: size estimates ignore the explode, risking a huge broadcast.
        .join(
            _add_wildcard_patterns(stored_artists, stored_name).hint("merge"), "pattern"
        )
        .filter(F.levenshtein(name, stored_name) == 1)
        .select("folded_name", "artist_id", "artist_name", "credits")
        .distinct()
    )


def split_shared_titles(rows: DataFrame) -> DataFrame:
    """Cluster rows with the same title into songs, linking them transitively by shared artists.

    Returns each loadable ``src_row`` with its ``song_id`` (the song's first row), ``song_rows``
    and ``title_songs``.
    """
    has_artist = F.exists(
        F.split("artist_names", NAME_SEPARATOR), lambda name: strip(name) != ""
    )
    loadable = materialize(
        get_loadable_rows(rows).select(
            "src_row",
            "artist_names",
            title_key(),
            F.when(~has_artist, F.col("src_row")).alias("lone_row"),
        )
    )
    # Collapse rows with the same title and credits into one node, and link it only to the first
    # node of each of its artists. This limits edges to one per credit, even for skewed titles.
    node_keys = ["title_key", "artist_names", "lone_row"]
    nodes = materialize(
        loadable.groupBy(node_keys).agg(
            F.min("src_row").alias("node"), F.count("*").alias("n_rows")
        )
    )
    credits = (
        split_artists(nodes)
        .filter(F.col("artist_name") != "")
        .select("node", "title_key", artist_key())
    )
    first_nodes = credits.groupBy("title_key", "artist_key").agg(
        F.min("node").alias("other")
    )
    edges = lookup_join(credits, first_nodes, ["title_key", "artist_key"])

    clustered = nodes.join(connected_components(edges), "node", "left")
    clustered = clustered.withColumn("song_id", F.coalesce("component", "node"))
    rows_per_song = clustered.groupBy("song_id").agg(F.sum("n_rows").alias("song_rows"))
    songs_per_title = clustered.groupBy("title_key").agg(
        F.count_if(F.col("song_id") == F.col("node")).alias("title_songs")
    )
    enriched = lookup_join(
        lookup_join(clustered, rows_per_song, "song_id"), songs_per_title, "title_key"
    )
    return lookup_join(loadable, enriched, node_keys).select(
        "src_row", "song_id", "song_rows", "title_songs"
    )
