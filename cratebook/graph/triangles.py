"""Exact triangle counts and clustering coefficients.

Each edge is either explicit (``Network.ties``) or implied by adjacent clans
(``Network.alliances``). Triangles of three explicit edges are enumerated. All others are counted
by formula on a contracted graph in which each clan is a single node.
"""

from itertools import chain, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratebook.catalog import Catalog
from cratebook.functions.exact import safe_divide
from cratebook.graph.teams import Network
from cratebook.operators.joins import lookup_join, empty_dataframe
from cratebook.workspace import materialize, scratch_scope


def _enumerate_triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle ``a, b, c`` in the symmetric edge list ``node, other``.

    Each triangle is emitted once, from its lowest-degree node (Schank and Wagner, 2005). Nodes
    collect only their higher-degree neighbours. With m edges in total, no node has more than
    sqrt(2m) such neighbours, and the highest-degree node has none.
    """
    degree_ranks = edges.groupBy("node").agg(
        F.struct(F.count("*").alias("n"), "node").alias("standing")
    )
    ranked = lookup_join(
        lookup_join(edges, degree_ranks, "node"),
        degree_ranks.toDF("other", "higher"),
        "other",
    )
    adjacency = (
        ranked.filter("standing < higher").groupBy("node").agg(F.collect_list("other"))
    )
    oriented_edges = adjacency.toDF("a", "above_a").withColumn(
        "b", F.explode("above_a")
    )
    common_neighbour = F.explode(F.array_intersect("above_a", "above_b"))
    return lookup_join(oriented_edges, adjacency.toDF("b", "above_b"), "b").select(
        "a", "b", common_neighbour.alias("c")
    )


def _make_node_id(prefix: str, column: str, alias: str = "node") -> Column:
    return F.concat(F.lit(prefix), F.col(column).cast("string")).alias(alias)


def _build_group_graph(network: Network, artist_edges: DataFrame) -> DataFrame:
    """Build the clan-to-clan and artist-to-clan edges ``node, other`` of the contracted graph.

    ``partners`` is the number of neighbours in ``other`` per artist in ``node``, set where it is
    the same for all. ``bridges`` counts the explicit edges between clans that are not ``allied``.
    """
    clan = _make_node_id("clan", "clan")
    other_clan = _make_node_id("clan", "other_clan", "other")
    clan_edges = network.alliances.filter("clan != other_clan").select(
        clan,
        other_clan,
        F.col("other_size").alias("partners"),
        F.lit(True).alias("allied"),
    )
    artist_to_clan = artist_edges.groupBy(
        _make_node_id("artist", "artist_id"), other_clan
    ).agg(F.count("*").alias("partners"))
    bridges = artist_edges.groupBy(clan, other_clan).agg(F.count("*").alias("bridges"))
    edges = empty_dataframe(
        [
            clan_edges,
            artist_to_clan,
            artist_to_clan.selectExpr("other AS node", "node AS other"),
            bridges,
        ]
    )
    return materialize(edges.dropna(subset=["node", "other"]))


def _count_doubled_group_triangles(
    network: Network, artist_edges: DataFrame
) -> DataFrame:
    """Return partial counts of the triangles that have at least one implied edge.

    Summing ``twice`` by ``node`` gives double the count for each of that node's artists.
    """
    edges = _build_group_graph(network, artist_edges)
    orderings = F.stack(F.lit(6), *chain(*permutations("abc"))).alias(
        "node", "other", "third"
    )
    clan_edges = edges.filter("allied").selectExpr("node AS other", "other AS third")
    third_counts = edges.selectExpr(
        "node", "other AS third", "partners AS mutual"
    ).dropna()
    triangles = lookup_join(
        _enumerate_triangles(edges.select("node", "other")).select(orderings),
        clan_edges,
        clan_edges.columns,
    )
    triangles = materialize(lookup_join(triangles, third_counts, ["node", "third"]))
    mutual_counts = triangles.groupBy("node", "other").agg(
        F.sum("mutual").alias("mutual")
    )

    # Per artist pair on an edge, count triangles whose third node has an implied edge to ``other``.
    triangles_per_pair = F.zeroifnull("mutual") + F.zeroifnull(F.col("partners") - 1)
    edge_triangles = materialize(
        edges.join(mutual_counts, ["node", "other"], "left").withColumn(
            "closing", triangles_per_pair
        )
    )
    intra_clan_degrees = network.alliances.filter("clan = other_clan").selectExpr(
        "clan", "other_size - 1 AS mates"
    )
    implied_degrees = network.alliances.groupBy("clan").agg(
        (F.sum("other_size") - 1).alias("allies")
    )
    source_nodes = F.explode(
        F.array(_make_node_id("artist", "artist_id"), _make_node_id("clan", "clan"))
    ).alias("node")
    endpoints = artist_edges.select(
        source_nodes, _make_node_id("clan", "other_clan", "other"), "other_artist_id"
    )
    partial_counts = [
        edge_triangles.selectExpr("node", "partners * closing"),
        intra_clan_degrees.join(implied_degrees, "clan").select(
            _make_node_id("clan", "clan"), F.expr("mates * (2 * allies - mates - 1)")
        ),
        lookup_join(triangles, edges, ["node", "other"]).select("third", "bridges"),
        lookup_join(endpoints, edge_triangles, ["node", "other"]).select(
            _make_node_id("artist", "other_artist_id"), F.expr("2 * closing")
        ),
    ]
    return empty_dataframe(df.toDF("node", "twice") for df in partial_counts)


def collaboration_triangles(catalog: Catalog) -> DataFrame:
    """Return each artist's ``collaborators``, ``triangles`` and ``clustering`` coefficient."""
    with scratch_scope(catalog.spark) as keep:
        network = Network.of(catalog)
        artist_edges = materialize(network.ties())
        members = materialize(network.members(artist_edges))
        triangles = _enumerate_triangles(
            artist_edges.selectExpr("artist_id AS node", "other_artist_id AS other")
        )
        doubled_counts = triangles.selectExpr(
            "explode(array(a, b, c)) AS artist_id", "2L AS twice"
        )
        if network.has_clans:
            node_counts = (
                _count_doubled_group_triangles(network, artist_edges)
                .groupBy("node")
                .agg(F.sum("twice").alias("twice"))
            )
            nodes = F.explode(
                F.array(
                    _make_node_id("artist", "artist_id"), _make_node_id("clan", "clan")
                )
            )
            member_counts = lookup_join(
                members.withColumn("node", nodes), node_counts, "node"
            )
            doubled_counts = doubled_counts.union(
                member_counts.select("artist_id", "twice")
            )
        totals = doubled_counts.groupBy("artist_id").agg(
            F.expr("sum(twice) div 2 AS triangles")
        )
        max_triangles = F.expr("collaborators * (collaborators - 1) div 2")
        return keep(
            catalog.artist.join(members, "artist_id", "left")
            .join(totals, "artist_id", "left")
            .select("artist_id", "collaborators", "triangles")
            .fillna(0)
            .withColumn("clustering", safe_divide(F.col("triangles"), max_triangles))
        )
