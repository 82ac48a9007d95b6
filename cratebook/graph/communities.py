"""Artist community detection by Louvain-style modularity optimization.

A *unit* is a set of artists that moves between communities as one node. Each unit has a
``strength`` (weighted degree), a ``group`` (community) and a credit count per track (``seats``).
Units with identical credits on large-team tracks share a ``lineup`` hash, so their edge weight to
a group over those tracks is computed once per lineup.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.functions.exact import order_independent_hash
from cratebook.graph.reach import label_groups
from cratebook.graph.teams import Network
from cratebook.operators.components import connected_components
from cratebook.operators.joins import lookup_join, with_shuffle_hint, empty_dataframe
from cratebook.workspace import (
    run_concurrently,
    materialize,
    materialize_measured,
    scratch_scope,
)

# Convergence threshold on the gain from one sweep in each direction, which lets every unit move.
TOLERANCE = 0.005


def _find_strongest_neighbours(network: Network) -> DataFrame:
    """Link each artist to the neighbour with the most shared tracks, breaking ties by lowest id."""
    shared_tracks = F.col("small_tracks") + F.zeroifnull("large_tracks")
    pairs = network.with_alliance(network.small_pairs())
    # Outside these pairs, a clan's members have equal weight. Keep two, as one may be a self-loop.
    by_id = Window.partitionBy("clan").orderBy("artist_id")
    lowest_two = network.clans.withColumn("place", F.row_number().over(by_id)).filter(
        "place <= 2"
    )
    by_weight = Window.partitionBy("clan").orderBy(F.desc("large_tracks"), "other")
    candidates = lookup_join(
        network.alliances, lowest_two.toDF("other", "other_clan", "place"), "other_clan"
    )
    candidates = candidates.withColumn("place", F.row_number().over(by_weight)).filter(
        "place <= 2"
    )
    return (
        pairs.select("artist_id", "other_artist_id", shared_tracks)
        .union(
            lookup_join(network.clans, candidates, "clan").select(
                "artist_id", "other", "large_tracks"
            )
        )
        .toDF("node", "other", "weight")
        .filter(F.col("node") != F.col("other"))
        .groupBy("node")
        .agg(F.min(F.struct(-F.col("weight"), "other"))["other"].alias("other"))
    )


class _Seating(NamedTuple):
    """Per-track credit counts by ``unit`` and by ``lineup``, and the unit-to-lineup mapping."""

    network: Network
    of_units: DataFrame
    of_lineups: DataFrame
    lineups: DataFrame

    @classmethod
    def of(cls, network: Network, unit_credits: DataFrame) -> "_Seating":
        large_credits = unit_credits.filter(network.is_large)
        lineups = large_credits.groupBy("unit").agg(
            order_independent_hash("track_id", "seats").alias("lineup")
        )
        lineups = network.of_large_teams(lineups)
        lineup_credits = (
            lookup_join(large_credits, lineups, "unit")
            .select("lineup", "track_id", "seats")
            .distinct()
        )
        return cls(
            network, unit_credits, network.of_large_teams(lineup_credits), lineups
        )


class _Grouping:
    """An assignment of units to groups, with per-track group credit counts and total modularity.

    Uses shuffle joins, as broadcasts would send whole tables through the driver on every sweep.
    """

    def __init__(self, units: DataFrame, credit_tables: _Seating):
        self.units = materialize(units)
        self._seating = credit_tables
        assigned = lookup_join(
            credit_tables.of_units,
            with_shuffle_hint(self.units.select("unit", "group")),
            "unit",
        )
        group_credits = assigned.groupBy("track_id", "group").agg(
            F.sum("seats").alias("present")
        )
        volumes = self.units.groupBy("group").agg(
            F.sum("strength").cast("double").alias("volume")
        )
        credit_count = F.col("present").cast("double")
        (group_credits, internal_metrics), (volumes, volume_metrics) = run_concurrently(
            units.sparkSession,
            lambda: materialize_measured(
                group_credits, weight=F.sum(credit_count * (credit_count - 1))
            ),
            lambda: materialize_measured(
                volumes, weight=F.sum("volume"), squares=F.sum(F.col("volume") ** 2)
            ),
        )
        self._presence = with_shuffle_hint(
            group_credits.withColumnRenamed("group", "target")
        )
        self._volumes = with_shuffle_hint(volumes.withColumnRenamed("group", "target"))
        self._weight = volume_metrics["weight"] or 1.0
        expected_weight = (volume_metrics["squares"] or 0.0) / self._weight
        self.modularity = (
            (internal_metrics["weight"] or 0.0) - expected_weight
        ) / self._weight

    def _ties(self) -> DataFrame:
        """Return the total edge weight from each unit to each candidate ``target`` group.

        Every group on a shared track is considered. Among groups linked to a unit with equal weight
        through large teams only, the lowest-volume one other than its own is best, so the rest are
        pruned before the join to units.
        """
        network, unit_credits, lineup_credits, lineups = self._seating
        weight = F.col("seats") * F.col("present")
        large_weights = lookup_join(lineup_credits, self._presence, "track_id").groupBy(
            "lineup", "target"
        )
        large_weights = network.of_large_teams(
            large_weights.agg(F.sum(weight).alias("large_tie"))
        )
        by_volume = Window.partitionBy("lineup", "large_tie").orderBy(
            "volume", "target"
        )
        top_targets = lookup_join(large_weights, self._volumes, "target")
        top_targets = top_targets.withColumn(
            "place", F.row_number().over(by_volume)
        ).filter("place <= 2")

        small_credits = lookup_join(
            unit_credits.filter(~network.is_large), self._presence, "track_id"
        )
        candidates = empty_dataframe(
            [
                small_credits.select("unit", "target", weight.alias("tie")),
                self.units.selectExpr("unit", "group AS target", "-self_tie AS tie"),
                lookup_join(lineups, top_targets, "lineup").selectExpr(
                    "unit", "target", "0L AS tie"
                ),
            ]
        )
        edge_weights = candidates.groupBy("unit", "target").agg(
            F.sum("tie").alias("tie")
        )
        edge_weights = lookup_join(
            edge_weights, with_shuffle_hint(lineups), "unit", "left"
        )
        edge_weights = lookup_join(
            edge_weights, with_shuffle_hint(large_weights), ["lineup", "target"], "left"
        )
        return edge_weights.select(
            "unit", "target", (F.col("tie") + F.zeroifnull("large_tie")).alias("tie")
        )

    def swept(self, seed: int, to_lower_hash: bool) -> "_Grouping":
        """Run one sweep, moving units to the group with the highest modularity gain.

        Groups are ordered by a seeded hash. A sweep moves units only to lower hashes or only to
        higher ones, which prevents two units from swapping groups.
        """
        is_current_group = F.col("target") == F.col("group")
        volume = F.col("volume") - F.when(
            is_current_group, F.col("strength")
        ).otherwise(0)
        gain = F.col("tie") - F.col("strength") * volume / self._weight
        salt = F.lit(str(seed))
        can_move = (
            F.xxhash64("best", salt) < F.xxhash64("group", salt)
        ) == to_lower_hash
        reassigned = (
            lookup_join(
                lookup_join(self._ties(), self._volumes, "target"),
                with_shuffle_hint(self.units),
                "unit",
            )
            .groupBy(self.units.columns)
            .agg(
                F.max(F.struct(gain, is_current_group, "target"))["target"].alias(
                    "best"
                )
            )
            .withColumn(
                "group", F.when(can_move, F.col("best")).otherwise(F.col("group"))
            )
        )
        return _Grouping(reassigned.drop("best"), self._seating)


def _optimize_modularity(units: DataFrame, credit_tables: _Seating) -> DataFrame:
    """Sweep in both directions until convergence, discarding sweeps that lower modularity."""
    self_weights = credit_tables.of_units.groupBy("unit").agg(
        F.expr("sum(seats * seats) AS self_tie")
    )
    best = _Grouping(units.join(with_shuffle_hint(self_weights), "unit"), credit_tables)
    for seed in count():
        previous_modularity = best.modularity
        for to_lower_hash in (True, False):
            best = max(
                best,
                best.swept(seed, to_lower_hash),
                key=lambda grouping: grouping.modularity,
            )
        if best.modularity - previous_modularity < TOLERANCE:
            return best.units.select("unit", "group")


def collaboration_communities(catalog: Catalog) -> DataFrame:
    """Return every artist with the id and size of their community.

    Artists are first clustered with their strongest neighbour. Whole clusters and then individual
    artists are reassigned until the weighted modularity converges.
    """
    with scratch_scope(catalog.spark) as keep:
        network = Network.of(catalog)
        clusters = connected_components(_find_strongest_neighbours(network)).toDF(
            "artist_id", "unit"
        )
        clusters = with_shuffle_hint(clusters)
        artists = materialize(network.strengths().join(clusters, "artist_id"))

        by_cluster = lookup_join(network.seats, clusters, "artist_id").groupBy(
            "unit", "track_id", "team_size"
        )
        cluster_units = artists.groupBy("unit").agg(F.sum("strength").alias("strength"))
        merged = _optimize_modularity(
            cluster_units.withColumn("group", F.col("unit")),
            _Seating.of(
                network, materialize(by_cluster.agg(F.count("*").alias("seats")))
            ),
        )
        artist_credits = network.seats.selectExpr(
            "*", "artist_id AS unit", "1 AS seats"
        )
        assigned = lookup_join(artists, with_shuffle_hint(merged), "unit")
        refined = _optimize_modularity(
            assigned.selectExpr("artist_id AS unit", "strength", "group"),
            _Seating.of(network, artist_credits),
        )
        return keep(
            label_groups(
                catalog.artist, refined.toDF("artist_id", "group"), "community"
            )
        )
