"""Test that repeat-pair queries are exact and scale linearly on large overlapping casts."""

import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pytest

from castgraph.operators.components import strongest_tie_forest
from castgraph.operators.graph import build_graph
from castgraph.operators.links import Links
from castgraph.operators.network import yearly_growth
from castgraph.operators.partners import (
    recurring_trios,
    similar_filmographies,
    top_collaborators,
)
from castgraph.operators.relaxation import tie_strength_distances
from castgraph.operators.repeats import RepeatPairs
from tests.running import staged_counts
from tests.samples import make_df

CAST_SCHEMA = "person_id BIGINT, title STRING, release_year INT"
ORIGIN = 25

_rng = random.Random(9)
CASTS = [range(0, 90), range(20, 130), range(50, 120), [*range(10), *range(70, 150)]]
CASTS += [sorted(_rng.sample(range(155), _rng.randint(2, 7))) for _ in range(60)]
CASTS += CASTS[-5:]
YEARS = [2000 + index % 3 for index in range(len(CASTS))]
SHARED_TITLE_COUNTS = Counter(pair for cast in CASTS for pair in combinations(cast, 2))


def costs_from_origin(graph):
    return tie_strength_distances(graph, ORIGIN)


QUERIES = [
    costs_from_origin,
    strongest_tie_forest,
    recurring_trios,
    similar_filmographies,
    top_collaborators,
    yearly_growth,
]


@pytest.fixture(scope="module", params=["spark", "shuffling_spark"])
def found(request):
    """Run the queries concurrently and return their sorted rows, keyed by query."""
    rows = [
        (person, str(n), YEARS[n]) for n, cast in enumerate(CASTS) for person in cast
    ]
    graph = build_graph(
        make_df(request.getfixturevalue(request.param), rows, CAST_SCHEMA)
    )
    assert Links(graph).twins
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        results = pool.map(lambda query: sorted(query(graph).collect()), QUERIES)
        return dict(zip(QUERIES, results))


def test_top_collaborators(found):
    neighbors = defaultdict(list)
    for (a, b), shared in SHARED_TITLE_COUNTS.items():
        neighbors[a].append((-shared, b))
        neighbors[b].append((-shared, a))
    assert found[top_collaborators] == [
        (person, rank, neighbor, -negated_count)
        for person in sorted(neighbors)
        for rank, (negated_count, neighbor) in enumerate(
            sorted(neighbors[person])[:3], 1
        )
    ]


def test_strongest_tie_forest(found):
    component, forest = list(range(155)), []
    for a, b in sorted(
        SHARED_TITLE_COUNTS, key=lambda pair: (-SHARED_TITLE_COUNTS[pair], pair)
    ):
        if component[a] != component[b]:
            component = [
                component[a] if label == component[b] else label for label in component
            ]
            forest.append((a, b, SHARED_TITLE_COUNTS[a, b]))
    assert found[strongest_tie_forest] == sorted(forest)


def test_tie_strength_distances(found):
    costs, previous_costs = {ORIGIN: 0.0}, None
    while costs != previous_costs:
        previous_costs = dict(costs)
        for pair, shared in SHARED_TITLE_COUNTS.items():
            for src, dst in (pair, pair[::-1]):
                if src in costs:
                    costs[dst] = min(
                        costs.get(dst, float("inf")), costs[src] + 1 / shared
                    )
    reached = {
        person: cost for person, cost in found[costs_from_origin] if cost is not None
    }
    assert reached == pytest.approx(costs)


def test_similar_filmographies(found):
    title_counts = Counter(person for cast in CASTS for person in cast)
    assert [row[:3] for row in found[similar_filmographies]] == sorted(
        (a, b, shared)
        for (a, b), shared in SHARED_TITLE_COUNTS.items()
        if min(title_counts[a], title_counts[b]) >= 3
        and 3 * shared >= title_counts[a] + title_counts[b]
    )


def test_recurring_trios(found):
    trios = Counter(trio for cast in CASTS for trio in combinations(cast, 3))
    assert found[recurring_trios] == sorted(
        (*trio, n) for trio, n in trios.items() if n >= 3
    )


def test_yearly_growth(found):
    seen_pairs, expected = set(), []
    for year in sorted(set(YEARS)):
        casts = (
            cast for cast, release_year in zip(CASTS, YEARS) if release_year == year
        )
        pairs = {pair for cast in casts for pair in combinations(cast, 2)}
        expected.append((year, len(pairs - seen_pairs), len(pairs & seen_pairs)))
        seen_pairs |= pairs
    assert [
        (r.year, r.new_links, r.repeated_links) for r in found[yearly_growth]
    ] == expected


def test_repeat_pairs_avoid_quadratic_expansion_of_repeated_large_cast(spark):
    cast_size = 50_000
    large_casts_df = spark.range(cast_size).selectExpr(
        "id", "stack(2, 'Crowd', 2000, 'Sequel', 2001)"
    )
    trio_df = make_df(
        spark, [(person, "Trio", 1999) for person in (7, 8, -1)], CAST_SCHEMA
    )
    with staged_counts() as counts:
        graph = build_graph(trio_df.union(large_casts_df))
        repeats = RepeatPairs(Links(graph))
        assert repeats.leading(1).count() == cast_size
        thresholds_df = graph.people().selectExpr("person_id", "3 AS need")
        assert repeats.meeting(thresholds_df).collect() == [(7, 8, 3)]
        pairs_by_year = dict(repeats.by_year().groupBy("year").sum("pairs").collect())
    total_pairs = cast_size * (cast_size - 1) // 2
    assert pairs_by_year == {1999: 1, 2000: total_pairs, 2001: total_pairs}
    assert max(counts) <= graph.size
