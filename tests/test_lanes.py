"""Tests for multi-source BFS on a path graph, where distance is the difference in person IDs."""

from itertools import combinations_with_replacement

import pytest

from castgraph.operators.graph import build_graph
from castgraph.operators.lanes import LANES_PER_BATCH, distances_from_each
from castgraph.operators.requests import pair_distances
from tests.samples import make_df

PEOPLE = range(2 * LANES_PER_BATCH + 10)


@pytest.fixture(scope="module")
def chain(spark):
    appearances = [
        (person - offset, f"Film {person}")
        for person in PEOPLE[1:]
        for offset in (0, 1)
    ]
    return build_graph(make_df(spark, appearances, "person_id BIGINT, title STRING"))


def test_distances_are_correct_across_multiple_source_batches(chain):
    actual = distances_from_each(chain, chain.people(), max_hops=2).collect()
    assert sorted(actual) == [
        (a, b, abs(a - b)) for a in PEOPLE for b in PEOPLE if abs(a - b) <= 2
    ]


@pytest.mark.parametrize("max_hops", [3, 6])
def test_pair_distances_are_correct_regardless_of_endpoint_frequency(
    spark, chain, max_hops
):
    requested_ids = [*PEOPLE, 999]
    pairs = [
        (a, b) for a, b in combinations_with_replacement(requested_ids, 2) if b - a < 9
    ]
    distances_df = pair_distances(
        chain, make_df(spark, pairs, "person_a BIGINT, person_b BIGINT"), max_hops
    )
    assert sorted(distances_df.collect()) == [
        (a, b, b - a) for a, b in pairs if b - a <= max_hops
    ]
