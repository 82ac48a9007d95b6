"""Test graph algorithms against brute-force reference implementations."""

import random
from collections import Counter
from dataclasses import dataclass

import pytest

from cratebook import Catalog
from cratebook.graph import communities, cores, influence, reach, triangles
from cratebook.sources.tables import read_catalog
from tests import brute_force
from tests.helpers import assert_same_rows, create_catalog, collect_rows, table


@dataclass
class Network:
    catalog: Catalog
    weights: dict[int, Counter]


def create_edge_case_catalog(spark):
    """Create a catalog that covers graph edge cases.

    Includes a hub, large overlapping cliques, a path, disconnected components, isolated nodes,
    unknown artists and duplicate artist-track links.
    """
    rng = random.Random(3)
    lineups = [[0, n] for n in range(1, 40)] + [[n, n - 1] for n in range(-5, 1)]
    lineups += [range(30, 150), range(30, 150), range(120, 230), range(220, 330)]
    lineups += [[*range(325, 430), 31], [40, 41, 160, 161, 225, 450]]
    lineups += [
        rng.sample(range(0, 460, 4), rng.choice([2, 2, 3, 6])) for _ in range(90)
    ]
    lineups += [
        [500, 501],
        [501, 500, 500],
        [502, 999],
        [503, 999],
        [504, 504],
        [2**62, 505],
    ]
    return create_catalog(
        spark,
        artist=[(n, f"Artist {n}") for n in [*range(-6, 510), 2**62]],
        artist_track=[
            (artist, track) for track, lineup in enumerate(lineups) for artist in lineup
        ],
    )


@pytest.fixture(scope="module", params=["awkward", "stored", "soloists"])
def net(spark, small_dir, request):
    catalog = {
        "awkward": lambda: create_edge_case_catalog(spark),
        "stored": lambda: read_catalog(spark, small_dir),
        "soloists": lambda: create_catalog(
            spark, artist=[(4, "a"), (2, "b")], artist_track=[(4, 1)]
        ),
    }[request.param]()
    artist_ids = [row[0] for row in collect_rows(catalog.artist)]
    return Network(
        catalog,
        brute_force.build_collaboration_graph(
            artist_ids, collect_rows(catalog.artist_track)
        ),
    )


def with_group_sizes(group_by_node):
    sizes = Counter(group_by_node.values())
    return [(node, group, sizes[group]) for node, group in group_by_node.items()]


def test_connected_components(net):
    expected = with_group_sizes(brute_force.connected_components(net.weights))
    assert_same_rows(
        collect_rows(reach.collaboration_components(net.catalog)), expected
    )


def test_shortest_paths(net):
    source = min(net.weights, key=lambda a: (-len(net.weights[a]), a))
    hops = brute_force.shortest_path_lengths(source, net.weights)
    expected = [
        (
            a,
            hops.get(a),
            min(
                (b for b in neighbours if a in hops and hops[b] < hops[a]), default=None
            ),
        )
        for a, neighbours in net.weights.items()
    ]
    assert_same_rows(collect_rows(reach.collaboration_distance(net.catalog)), expected)


def test_influence_matches_weighted_degree_and_pagerank(net):
    rows = collect_rows(influence.artist_influence(net.catalog))
    assert all(
        weighted_degree == net.weights[artist].total()
        for artist, weighted_degree, _ in rows
    )
    scores = {artist: score for artist, _, score in rows}
    assert scores == pytest.approx(brute_force.pagerank(net.weights), rel=0.01)


def test_core_numbers(net):
    core_numbers = brute_force.core_numbers(net.weights)
    expected = [
        (a, len(neighbours), core_numbers[a]) for a, neighbours in net.weights.items()
    ]
    assert_same_rows(collect_rows(cores.collaboration_core(net.catalog)), expected)


def test_triangles(net):
    expected = [
        (
            a,
            (degree := len(net.weights[a])),
            count,
            count / (degree * (degree - 1) / 2) if degree > 1 else None,
        )
        for a, count in brute_force.count_triangles(net.weights).items()
    ]
    assert_same_rows(
        collect_rows(triangles.collaboration_triangles(net.catalog)), expected
    )


def test_communities_stay_within_components_and_meet_baseline_modularity(net):
    rows = collect_rows(communities.collaboration_communities(net.catalog))
    labels = {artist: community for artist, community, _ in rows}
    components = brute_force.connected_components(net.weights)
    assert_same_rows(rows, with_group_sizes(labels))
    assert all(labels[a] <= a and labels[labels[a]] == labels[a] for a in net.weights)
    assert all(components[a] == components[labels[a]] for a in net.weights)
    baseline = brute_force.modularity(
        net.weights, brute_force.strongest_neighbor_components(net.weights)
    )
    assert brute_force.modularity(net.weights, labels) >= baseline
