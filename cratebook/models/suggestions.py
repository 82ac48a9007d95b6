"""Recommend new collaborators to artists.

Candidates come from *candidate groups* (the ``circle`` column): one artist's collaborators, a large
team plus its members' collaborators, artists with the same style, and all artists. A logistic
regression estimates the probability that two members of a group will collaborate. It is trained on
groups built from older releases, with pairs labelled by whether they collaborated later. A pair's
score is its maximum over all the groups it shares.

All pairs in each group are considered without being enumerated. For training, pair counts are
derived from histograms. For scoring, all members of a group rank its candidates in the same order,
so each artist scans the ranking only until there are enough new candidates. The scan continues past
the first few entries only if they are competitive with the best from the artist's other groups. The
result is identical to scoring all pairs.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.graph.teams import Network
from cratebook.models.linear import fit_probability
from cratebook.operators.joins import lookup_join, with_shuffle_hint, empty_dataframe
from cratebook.operators.ordering import number_rows
from cratebook.operators.views import join_artist_links
from cratebook.workspace import run_concurrently, materialize, scratch_scope

# Artists share a style if their means for these features fall into the same bins.
STYLE_FEATURES = ("danceability", "energy", "valence", "acousticness")
STYLE_BIN_WIDTH = 20

# Fraction of dated tracks, oldest first, that is treated as history during training.
HISTORY_FRACTION = 0.75

# Candidates fetched per group beyond ``top`` in the first pass. Does not affect the results.
EXTRA_CANDIDATES = 3

# Group-level and artist-level model features. Numeric features are log2 buckets.
_GROUP_FEATURES = ["kind", "breadth"]
_ARTIST_FEATURES = ["standing", "fame"]
_OTHER_ARTIST_FEATURES = [f"other_{name}" for name in _ARTIST_FEATURES]
_PAIR_KEY = ["artist_id", "other_artist_id"]


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(F.greatest(value.cast("double"), F.lit(0.0)) + 1))


def _build_artist_profiles(catalog: Catalog, members: DataFrame) -> DataFrame:
    """Compute each artist's ``style``, ``standing`` and ``fame``.

    ``standing`` and ``fame`` are log2 buckets of the collaborator count and total streams.
    """
    tracks = catalog.track.join(catalog.streaming_metrics, "track_id", "left").join(
        catalog.musical_attributes, "track_id", "left"
    )
    style_bins = [F.floor(F.avg(name) / STYLE_BIN_WIDTH) for name in STYLE_FEATURES]
    total_streams = F.sum(F.col("streams").cast("double")).alias("plays")
    artist_stats = (
        join_artist_links(catalog, tracks)
        .groupBy("artist_id")
        .agg(F.xxhash64(*style_bins).alias("style"), total_streams)
    )
    return (
        catalog.artist.join(artist_stats, "artist_id", "left")
        .join(members, "artist_id", "left")
        .fillna(0, ["ties", "allies"])
        .withColumns(
            {
                "standing": _log2_bucket(F.col("collaborators")),
                "fame": _log2_bucket(F.col("plays")),
            }
        )
        .select("artist_id", "style", "clan", "ties", "allies", *_ARTIST_FEATURES)
    )


def build_candidate_groups(
    catalog: Catalog, network: Network, edges: DataFrame
) -> DataFrame:
    """Return one row per group (``circle``) and member, with the group and artist features."""
    profiles = materialize(_build_artist_profiles(catalog, network.members(edges)))
    team_members = network.of_large_teams(
        network.seats.filter(network.is_large).select("track_id", "artist_id")
    )
    team_clans = (
        lookup_join(team_members, network.clans, "artist_id")
        .select("track_id", "clan")
        .distinct()
    )
    team_neighbours = lookup_join(edges, team_clans, "clan").select(
        "track_id", "other_artist_id"
    )
    members_by_kind = {
        "partners": edges.select("other_artist_id", "artist_id"),
        "team": team_members.union(team_neighbours).distinct(),
        "style": profiles.select("style", "artist_id"),
        "everyone": profiles.select(F.lit(0), "artist_id"),
    }
    members = empty_dataframe(
        df.toDF("centre", "artist_id").withColumn("kind", F.lit(kind))
        for kind, df in members_by_kind.items()
    ).select(F.xxhash64("kind", "centre").alias("circle"), "kind", "artist_id")
    group_sizes = members.groupBy("circle").agg(
        _log2_bucket(F.count("*")).alias("breadth")
    )
    members = lookup_join(members, with_shuffle_hint(group_sizes), "circle")
    return materialize(
        lookup_join(members, with_shuffle_hint(profiles.drop("style")), "artist_id")
    )


def _rename_as_other(groups: DataFrame) -> DataFrame:
    names = "artist_id", "clan", *_ARTIST_FEATURES
    return groups.select(
        "circle", *(F.col(name).alias(f"other_{name}") for name in names)
    )


def _count_pair_outcomes(groups: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Count the ``pairs`` for each combination of features and ``became_partners`` label."""
    feature_cols = [*_GROUP_FEATURES, *_ARTIST_FEATURES, *_OTHER_ARTIST_FEATURES]
    histograms = groups.groupBy("circle", *_GROUP_FEATURES, *_ARTIST_FEATURES).count()
    other_histograms = histograms.drop(*_GROUP_FEATURES).toDF(
        "circle", *_OTHER_ARTIST_FEATURES, "other_count"
    )
    pair_counts = lookup_join(
        histograms, with_shuffle_hint(other_histograms), "circle"
    ).selectExpr(*feature_cols, "double(count) * other_count AS n")

    # Find a pair's shared groups starting from the artist with fewer groups, to limit fan-out.
    group_counts = groups.groupBy("artist_id").agg(
        F.array(F.count("*"), "artist_id").alias("n_circles")
    )
    with_counts = lookup_join(new_pairs, group_counts, "artist_id")
    with_counts = lookup_join(
        with_counts,
        group_counts.toDF("other_artist_id", "other_circles"),
        "other_artist_id",
    )
    pair_groups = lookup_join(
        with_counts.filter("n_circles < other_circles"),
        with_shuffle_hint(groups),
        "artist_id",
    )
    shared_groups = lookup_join(
        pair_groups,
        with_shuffle_hint(_rename_as_other(groups)),
        ["circle", "other_artist_id"],
    )
    both_directions = F.stack(
        F.lit(2),
        *_ARTIST_FEATURES,
        *_OTHER_ARTIST_FEATURES,
        *_OTHER_ARTIST_FEATURES,
        *_ARTIST_FEATURES,
    )
    positives = shared_groups.select(
        *_GROUP_FEATURES,
        both_directions.alias(*_ARTIST_FEATURES, *_OTHER_ARTIST_FEATURES),
        F.lit(1).alias("hit"),
    )
    return (
        empty_dataframe([pair_counts, positives])
        .groupBy(feature_cols)
        .agg(F.sum("n").alias("n"), F.count("hit").cast("double").alias("hits"))
        .selectExpr(
            *feature_cols,
            "stack(2, true, hits, false, n - hits) AS (became_partners, pairs)",
        )
        .filter("pairs > 0")
    )


def _features() -> list[Column]:
    is_network_group = F.col("kind").isin("partners", "team")
    size_features = [
        F.col("breadth"),
        F.when(is_network_group, F.col("breadth")).otherwise(0),
    ]
    return [
        is_network_group,
        F.col("kind") == "team",
        *size_features,
        *map(F.col, _ARTIST_FEATURES + _OTHER_ARTIST_FEATURES),
    ]


def _join_top_candidates(
    queries: DataFrame, candidates: DataFrame, key: list[str], limit: Column
) -> DataFrame:
    """Join each query row to the top ``limit`` candidates for its key, ranked by ``appeal``."""
    queries = materialize(queries)
    matched = lookup_join(candidates, queries.select(key).distinct(), key, "left_semi")
    ranked = number_rows(
        matched, [*key, F.desc("appeal"), "other_artist_id"], "position"
    )
    position_ranges = ranked.groupBy(key).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    positions = F.explode(
        F.sequence("first", F.least("last", F.col("first") + limit - 1))
    )
    exploded = lookup_join(queries, position_ranges, key).withColumn(
        "position", positions
    )
    return lookup_join(exploded, ranked.drop(*key), "position").drop(
        "position", "first", "last"
    )


def _collect_top_entries(
    candidates: DataFrame, key: list[str], limit: int
) -> DataFrame:
    """Collect each key's top ``limit`` candidates by ``appeal`` into a sorted ``head`` array."""
    rank_window = Window.partitionBy(key).orderBy(F.desc("appeal"), "other_artist_id")
    entry = F.struct("position", "other_artist_id", *_OTHER_ARTIST_FEATURES)
    return (
        candidates.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(entry)).alias("head"))
    )


def _rank_unconnected_pairs(
    scored_pairs: DataFrame, edges: DataFrame, top: int
) -> DataFrame:
    """Return each artist's ``top`` unconnected candidates with max ``score`` and rank ``place``."""
    rank_window = Window.partitionBy("artist_id").orderBy(
        F.desc("score"), "other_artist_id"
    )
    return (
        scored_pairs.filter("artist_id != other_artist_id")
        .unionByName(edges.select(*_PAIR_KEY, F.lit(None).alias("score")))
        .groupBy(_PAIR_KEY)
        .agg(
            F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("is_tied")
        )
        .filter("NOT is_tied")
        .select(*_PAIR_KEY, "score", F.row_number().over(rank_window).alias("place"))
        .filter(F.col("place") <= top)
    )


def find_top_candidates(
    groups: DataFrame, network: Network, edges: DataFrame, score: Column, top: int
) -> DataFrame:
    """Return each artist's ``top`` candidates by ``score``, excluding existing collaborators.

    ``score`` must rank a group's candidates in the same order for all of its members.
    """
    baseline_features = groups.withColumns(
        {
            f"other_{name}": F.col(name)
            for name in ("artist_id", "clan", *_ARTIST_FEATURES)
        }
        | dict.fromkeys(_ARTIST_FEATURES, F.lit(0))
    )
    candidates = baseline_features.select(
        *_rename_as_other(groups).columns, score.alias("appeal")
    )

    # Exclude large-team collaborators (``allies``) once per clan, so that each member only has to
    # skip their own direct edges (``ties``).
    scan_limit = F.col("ties") + top + 1
    candidates_by_clan = candidates.withColumn("clan", F.lit(None).cast("bigint"))
    if network.has_clans:
        clans = groups.filter(F.isnotnull("clan")).groupBy("circle", "clan")
        clans = clans.agg(F.max(scan_limit + F.col("allies")).alias("depth"))
        clan_candidates = _join_top_candidates(
            clans, candidates, ["circle"], F.col("depth")
        ).drop("depth")
        eligible = lookup_join(
            clan_candidates, network.alliances, ["clan", "other_clan"], "left_anti"
        )
        candidates_by_clan = candidates_by_clan.unionByName(materialize(eligible))

    key = ["circle", "clan"]
    head_size = top + EXTRA_CANDIDATES
    score_cols = [*_PAIR_KEY, score.alias("score")]
    heads = materialize(_collect_top_entries(candidates_by_clan, key, head_size))
    head_pairs = lookup_join(groups, with_shuffle_hint(heads), key).select(
        "*", F.inline("head")
    )
    head_pairs = head_pairs.filter(F.col("position") <= scan_limit).select(score_cols)
    first_pass = materialize(_rank_unconnected_pairs(head_pairs, edges, top))

    # The last head entry's score is an upper bound for the remaining entries, so most groups can
    # be pruned before the second pass.
    cutoffs = first_pass.filter(F.col("place") == top).selectExpr(
        "artist_id", "score AS bar"
    )
    meets_cutoff = F.isnull("bar") | (score >= F.col("bar"))
    last_entries = heads.select(*key, F.inline("head")).filter(
        F.col("position") == head_size
    )
    queries = lookup_join(
        lookup_join(groups.filter(scan_limit > head_size), last_entries, key),
        cutoffs,
        "artist_id",
        "left",
    )
    queries = queries.filter(meets_cutoff).select(*groups.columns, "bar")
    second_pass = (
        _join_top_candidates(queries, candidates_by_clan, key, scan_limit)
        .filter(meets_cutoff)
        .select(score_cols)
    )
    return _rank_unconnected_pairs(
        first_pass.drop("place").unionByName(second_pass), edges, top
    ).selectExpr(
        "artist_id", "place", "other_artist_id AS suggested_artist_id", "score"
    )


def _filter_older_releases(catalog: Catalog) -> Catalog:
    cutoff = catalog.track.agg(
        F.percentile_approx("release_date", HISTORY_FRACTION)
    ).first()[0]
    older_tracks = catalog.track.filter(F.col("release_date") <= F.lit(cutoff))
    links = lookup_join(catalog.artist_track, older_tracks, "track_id", "left_semi")
    return replace(catalog, track=older_tracks, artist_track=links)


def suggest_collaborators(catalog: Catalog, top: int = 5) -> DataFrame:
    """Recommend up to ``top`` new collaborators for each artist, ranked by probability.

    Returns ``artist_id, place, suggested_artist_id`` and the predicted probability as ``score``.
    The model is trained on new direct edges only, since joining a large team does not reflect a
    choice of collaborator.
    """

    def build_model_inputs(source: Catalog) -> tuple[DataFrame, Network, DataFrame]:
        network = Network.of(source)
        edges = materialize(network.ties())
        return (
            build_candidate_groups(source, network, edges),
            network,
            edges.select("artist_id", "other_artist_id"),
        )

    with scratch_scope(catalog.spark) as keep:
        (groups, network, edges), (past_groups, _, past_edges) = run_concurrently(
            catalog.spark,
            lambda: build_model_inputs(catalog),
            lambda: build_model_inputs(_filter_older_releases(catalog)),
        )
        outcomes = _count_pair_outcomes(
            past_groups, edges.join(past_edges, edges.columns, "left_anti")
        )
        score = fit_probability(
            outcomes, F.col("became_partners"), _features(), 0.0, F.col("pairs")
        )
        return keep(find_top_candidates(groups, network, edges, score, top))
