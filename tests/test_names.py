"""Tests for fuzzy name matching and person deduplication. All names and typos are synthetic."""

import unicodedata
from itertools import product

from castgraph.learning.duplicates import compute_merged_distances
from castgraph.operators.graph import build_graph
from castgraph.operators.names import within_one_edit
from castgraph.plans import lookups, models
from castgraph.sources.tables import SCHEMAS
from tests.brute_force import catalogue, edit_distance, read_rows
from tests.running import parametrize_query
from tests.samples import make_df


def normalize_name(name):
    return unicodedata.normalize("NFC", name).lower().strip(" ")


@parametrize_query(lookups.suggest_request_names, "sample", "awkward", "bare")
def test_name_suggestions_match_brute_force(outcome):
    names = {
        p: row["person_name"] for p, row in catalogue(outcome.data_dir).people.items()
    }
    requests = read_rows(outcome.data_dir, "distance_requests")
    requested_names = {
        row[column] for row in requests for column in ("from_name", "to_name")
    }
    expected = {}
    for name in requested_names - {None, *names.values()}:
        edits, person = min(
            (edit_distance(normalize_name(name), normalize_name(n)), p)
            for p, n in names.items()
        )
        expected[name] = (person, edits) if edits <= 1 else (None, None)
    assert outcome.by_key() == expected


def test_within_one_edit_finds_all_pairs_with_multibyte_characters(spark):
    letters = "a\xe9\u4e2d\U0001d49c"
    texts = [
        "".join(word) for size in range(5) for word in product(letters, repeat=size)
    ]
    texts_df = make_df(spark, [(text,) for text in texts], "one STRING")
    pairs = (
        (left, right, edit_distance(left, right))
        for left, right in product(texts, texts)
    )
    actual = within_one_edit(texts_df, texts_df.toDF("other")).collect()
    assert sorted(actual) == sorted(pair for pair in pairs if pair[2] <= 1)


def test_deduplication_requires_similar_name_and_common_collaborator(spark):
    names = {
        1: "Origin",
        2: "Friend",
        3: "Müller, Ann",
        4: " MÜLLER,  ANN",
        5: "Müler, Ann",
        6: "Müller, Ann",
        7: "Lee, Bo (I)",
        8: "Lee, Bo (II)",
        9: "Stranger",
        10: "Faraway",
    }
    casts = [[1, 3], [2, 3, 7], [2, 4, 8], [2, 5], [5, 10], [6, 9]]
    appearances = [
        (person, str(title)) for title, cast in enumerate(casts) for person in cast
    ]
    graph = build_graph(make_df(spark, appearances, "person_id BIGINT, title STRING"))
    people_df = make_df(
        spark, [(*entry, 1) for entry in names.items()], SCHEMAS["people"]
    )
    actual = {
        row.person_id: row
        for row in compute_merged_distances(graph, people_df, origin=1).collect()
    }
    merged = {
        person: row.canonical_id for person, row in actual.items() if row.entries > 1
    }
    assert merged == {3: 3, 4: 3, 5: 3}
    assert [actual[person].distance for person in (5, 10, 6)] == [1, 2, None]


@parametrize_query(models.resolve_duplicate_people, "sample", "bare")
def test_deduplication_keeps_all_people_and_never_increases_distance(outcome):
    data = catalogue(outcome.data_dir)
    actual = outcome.by_key()
    assert set(actual) == set(data.people)
    for person, original_distance in data.distances(data.origin, 6).items():
        assert person not in actual or actual[person][-1] <= original_distance
    for name, _, canonical_id, *_ in actual.values():
        normalized_names = (
            " ".join(normalize_name(text).split())
            for text in (name, actual[canonical_id][0])
        )
        assert edit_distance(*normalized_names) <= 2
