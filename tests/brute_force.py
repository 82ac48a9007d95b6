"""Python reference implementations of jobs that SQL can't express. Slow, but easy to verify."""

import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np


def normalise_name(name):
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()


def build_collaboration_graph(artists, links):
    """Return the number of tracks that each artist shares with each collaborator."""
    artists_by_track = defaultdict(set)
    weights = {artist: Counter() for artist in artists}
    for artist, track in links:
        if artist in weights:
            artists_by_track[track].add(artist)
    for track_artists in artists_by_track.values():
        for a, b in permutations(track_artists, 2):
            weights[a][b] += 1
    return weights


def shortest_path_lengths(source, neighbours):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def connected_components(neighbours):
    """Map each node to the smallest node id in its connected component."""
    components = {}
    for node in sorted(neighbours):
        if node not in components:
            components |= dict.fromkeys(shortest_path_lengths(node, neighbours), node)
    return components


def core_numbers(neighbours):
    remaining = {node: set(adjacent) for node, adjacent in neighbours.items()}
    cores, k = {}, 0
    while remaining:
        node = min(remaining, key=lambda n: len(remaining[n]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return cores


def count_triangles(neighbours):
    return {
        node: sum(b in neighbours[a] for a, b in combinations(adjacent, 2))
        for node, adjacent in neighbours.items()
    }


def pagerank(weights):
    index = {
        node: i for i, node in enumerate(node for node in weights if weights[node])
    }
    coefficients = np.eye(len(index))
    for a in index:
        weighted_degree = weights[a].total()
        for b, weight in weights[a].items():
            coefficients[index[b], index[a]] -= 0.85 * weight / weighted_degree
    return dict(zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15))))


def modularity(weights, communities):
    volumes, internal_weight = Counter(), 0
    for a, edges in weights.items():
        volumes[communities[a]] += edges.total()
        internal_weight += sum(
            weight for b, weight in edges.items() if communities[a] == communities[b]
        )
    total_weight = volumes.total() or 1
    return (
        internal_weight / total_weight
        - sum(volume**2 for volume in volumes.values()) / total_weight**2
    )


def strongest_neighbor_components(weights):
    neighbours = {node: set() for node in weights}
    for a, edges in weights.items():
        if edges:
            b = min(edges, key=lambda neighbour: (-edges[neighbour], neighbour))
            neighbours[a].add(b)
            neighbours[b].add(a)
    return connected_components(neighbours)


def roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
