"""Tests for iterative graph metrics on large overlapping casts split across tasks."""

import random

import numpy as np
import pytest

from castgraph.defaults import ORIGIN_NAME
from castgraph.operators import centrality
from castgraph.plans import structure
from tests.brute_force import catalogue
from tests.samples import write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    rng = random.Random(4)
    large_casts = [
        range(0, 90),
        range(20, 130),
        range(50, 120),
        [*range(10), *range(70, 150)],
    ]
    casts = large_casts + [
        rng.sample(range(220), rng.randint(2, 6)) for _ in range(120)
    ]
    appearances = [
        (person, str(title)) for title, cast in enumerate(casts) for person in cast
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowds"),
        appearances=[
            (credit_id, *appearance) for credit_id, appearance in enumerate(appearances)
        ],
        people=[(0, ORIGIN_NAME, 1)],
        anchors=[(-1,), (15,), (25,), (25,), (140,)],
    )


def test_core_numbers_match_sequential_peeling(shuffling_spark, tables):
    links = catalogue(tables).links
    remaining = {person: set(neighbors) for person, neighbors in links.items()}
    expected = []
    core = 0
    while remaining:
        person = min(remaining, key=lambda p: len(remaining[p]))
        core = max(core, len(remaining[person]))
        expected.append((person, len(links[person]), core))
        for neighbor in remaining.pop(person):
            remaining[neighbor].remove(person)
    assert sorted(structure.core_numbers(shuffling_spark, tables).collect()) == sorted(
        expected
    )


def test_betweenness_accumulates_across_source_batches(spark, tables, monkeypatch):
    monkeypatch.setattr(centrality, "_SOURCES_PER_BATCH", 3)
    data = catalogue(tables)
    expected = dict.fromkeys(data.links, 0.0)
    for anchor in data.anchors:
        path_counts = data.chain_counts(anchor)
        for person in set(path_counts) - {anchor}:
            bypass_counts = data.chain_counts(anchor, without=person)
            expected[person] += sum(
                1 - bypass_counts[p] / path_counts[p]
                for p in path_counts
                if p != person
            )
    assert dict(structure.anchor_betweenness(spark, tables).collect()) == pytest.approx(
        expected
    )


def test_pagerank_is_within_one_percent(shuffling_spark, tables):
    data = catalogue(tables)
    n, adjacency = len(data.links), data.adjacency()
    exact = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15) / n
    )
    scores = dict(structure.person_pagerank(shuffling_spark, tables).collect())
    assert scores == pytest.approx(dict(zip(data.links, exact)), rel=0.01)
