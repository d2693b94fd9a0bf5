"""Compare graph queries that cannot be expressed in SQL with brute-force implementations."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from castgraph.plans import distances, structure
from tests.brute_force import catalogue
from tests.running import parametrize_query

DATASETS = ("sample", "awkward", "sparse", "bare")


@parametrize_query(distances.shortest_path_chains, *DATASETS)
def test_paths_are_shortest_and_follow_shared_titles(outcome):
    graph = catalogue(outcome.data_dir)
    expected = {p: d for p, d in graph.distances(graph.origin, 6).items() if d}
    assert {
        person: values[0] for person, values in outcome.by_key().items()
    } == expected
    for person, distance, path, titles in outcome.rows:
        assert (path[0], path[-1], len(titles)) == (graph.origin, person, distance)
        for pair, title in zip(pairwise(path), titles, strict=True):
            assert set(pair) <= set(graph.casts[title])


@parametrize_query(distances.diameter_bounds, *DATASETS)
def test_diameter_bounds_are_valid_and_differ_by_at_most_two(outcome):
    graph = catalogue(outcome.data_dir)
    origin_distances = graph.distances(graph.origin)
    diameter = max(max(graph.distances(person).values()) for person in origin_distances)
    [(num_people, eccentricity, lower, upper)] = outcome.rows
    assert (num_people, eccentricity) == (
        len(origin_distances),
        max(origin_distances.values()),
    )
    assert lower <= diameter <= upper <= lower + 2


@parametrize_query(structure.cut_people, *DATASETS)
def test_articulation_points_count_people_disconnected_by_removal(outcome):
    graph = catalogue(outcome.data_dir)
    reachable = set(graph.distances(graph.origin)) - {graph.origin}
    disconnected_counts = {
        p: len(reachable) - len(graph.distances(graph.origin, without=p))
        for p in reachable
    }
    assert outcome.by_key() == {
        person: n for person, n in disconnected_counts.items() if n
    }


@parametrize_query(structure.strongest_tie_forest, *DATASETS)
def test_maximum_spanning_forest_matches_kruskal(outcome):
    adjacency = catalogue(outcome.data_dir).links
    components = {person: {person} for person in adjacency}
    expected = []
    for neg_weight, a, b in sorted(
        (-weight, a, b)
        for a in adjacency
        for b, weight in adjacency[a].items()
        if a < b
    ):
        if components[a] is not components[b]:
            expected.append((a, b, -neg_weight))
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    assert sorted(outcome.rows) == sorted(expected)


@parametrize_query(structure.core_numbers, *DATASETS)
def test_core_numbers_match_minimum_degree_peeling(outcome):
    adjacency = catalogue(outcome.data_dir).links
    remaining = {person: set(neighbours) for person, neighbours in adjacency.items()}
    expected = {}
    core = 0
    while remaining:
        person = min(remaining, key=lambda p: len(remaining[p]))
        core = max(core, len(remaining[person]))
        expected[person] = (len(adjacency[person]), core)
        for neighbour in remaining.pop(person):
            remaining[neighbour].remove(person)
    assert outcome.by_key() == expected


@parametrize_query(structure.person_pagerank, *DATASETS)
def test_pagerank_is_within_one_percent_of_exact_solution(outcome):
    graph = catalogue(outcome.data_dir)
    n = len(graph.links)
    adjacency = graph.adjacency().reshape(n, n)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15) / n
    )
    assert outcome.by_key() == pytest.approx(dict(zip(graph.links, expected)), rel=0.01)


@parametrize_query(structure.anchor_betweenness, "awkward", "bare")
def test_betweenness_sums_fractions_of_shortest_paths_through_person(outcome):
    graph = catalogue(outcome.data_dir)
    expected = dict.fromkeys(graph.links, 0.0)
    for anchor in graph.anchors:
        path_counts = graph.chain_counts(anchor)
        for person in set(path_counts) - {anchor}:
            remaining_counts = graph.chain_counts(anchor, without=person)
            expected[person] += sum(
                1 - remaining_counts[p] / path_counts[p]
                for p in path_counts
                if p != person
            )
    assert outcome.by_key() == pytest.approx(expected)


@parametrize_query(structure.collaboration_communities, *DATASETS, "medium")
def test_communities_are_connected_and_labelled_by_min_person_id(outcome):
    graph = catalogue(outcome.data_dir)
    assert set(outcome.by_key()) == set(graph.links)
    members = defaultdict(set)
    for person, community, size in outcome.rows:
        members[community, size].add(person)
    for (community, size), people in members.items():
        assert (community, size) == (min(people), len(people))
        assert people <= set(graph.distances(community))


@parametrize_query(structure.collaboration_communities, "medium")
def test_modularity_is_at_least_70_percent_of_upper_bound(outcome):
    community_by_person = {person: community for person, community, _ in outcome.rows}
    assert catalogue(outcome.data_dir).modularity(community_by_person) >= 0.7


@parametrize_query(structure.collaboration_communities, "sample", "awkward", "sparse")
def test_modularity_is_close_to_greedy_agglomerative_baseline(outcome):
    graph = catalogue(outcome.data_dir)
    edge_fractions = graph.adjacency()
    edge_fractions /= edge_fractions.sum()
    greedy_labels = np.arange(len(edge_fractions))
    while True:
        gains = np.triu(
            edge_fractions
            - np.outer(edge_fractions.sum(axis=0), edge_fractions.sum(axis=0)),
            1,
        )
        a, b = np.unravel_index(gains.argmax(), gains.shape)
        if gains[a, b] <= 0:
            break
        edge_fractions[a] += edge_fractions[b]
        edge_fractions[:, a] += edge_fractions[:, b]
        edge_fractions[b] = edge_fractions[:, b] = 0
        greedy_labels[greedy_labels == b] = a
    actual = graph.modularity(
        {person: community for person, community, _ in outcome.rows}
    )
    assert actual >= 0.85 * graph.modularity(dict(zip(graph.links, greedy_labels)))
