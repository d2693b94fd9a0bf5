"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from castgraph.llm import prefix_join, shingle_sets
from castgraph.llm.jaccard import JaccardJoin
from castgraph.llm.shingle_sets import Similarity
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    row_counts,
    generate_text,
    table,
    with_edge_case_rows,
    words_of,
)


def shingles(text, width):
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_jaccard(rows, similarity):
    """Return the shingle sets, each similar pair's Jaccard index, and each row's component."""
    doc_shingles = [shingles(text, similarity.width) for _, text in rows]
    similar_pairs = {}
    components = [{i} for i in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(doc_shingles[left] & doc_shingles[right])
        jaccard = Fraction(
            overlap, len(doc_shingles[left]) + len(doc_shingles[right]) - overlap or 1
        )
        if jaccard >= Fraction(str(similarity.threshold)):
            similar_pairs[left, right] = float(jaccard)
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    return doc_shingles, similar_pairs, components


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters, including chained edits, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for cluster_id, (num_words, num_variants) in enumerate(
        [(12, 8), (60, 60), (150, 25), (8000, 3)]
    ):
        members = [generate_text(cluster_id, num_words).split()]
        for _ in range(num_variants):
            words = list(rng.choice(members[:1] * 3 + members))
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
            members.append(words)
        texts += map(" ".join, members)
    texts += [
        f"{generate_text(50, 60)} {generate_text(60 + extra_words, extra_words)}"
        for extra_words in range(12)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("session", "similarity", "crowded"),
    [
        ("spark", Similarity(3, 0.9), False),
        ("spark", Similarity(1, 0.5), True),
        ("shuffling_spark", Similarity(5, 0.8), True),
    ],
)
def test_join_matches_brute_force(request, monkeypatch, session, similarity, crowded):
    if crowded:
        monkeypatch.setattr(prefix_join, "BLOCK_SHINGLES", 4000)
        monkeypatch.setattr(shingle_sets, "HOT_FREQUENCY", 0)
    rows = with_edge_case_rows(generate_near_duplicates(similarity.width))
    docs_df = table(request.getfixturevalue(session), rows)
    join = JaccardJoin(docs_df, similarity)
    doc_shingles, similar_pairs, components = brute_force_jaccard(rows, similarity)
    ranked_df = docs_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    ranked_rows = ranked_df.select("doc_id", "text").collect()

    def get_representative(indices):
        return min((rows[i] for i in indices), key=ranked_rows.index)

    degrees = Counter(itertools.chain(*similar_pairs))
    assert row_counts(join.components()) == Counter(
        (doc_id, len(doc_shingles[i]), get_representative(components[i])[0], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    )
    assert row_counts(join.deduplicated()) == {
        (*get_representative(members), *CONFLICTING_COLUMNS): 1
        for members in components
    }

    representative_ids = [
        get_representative(
            [j for j, other_set in enumerate(doc_shingles) if other_set == shingle_set]
            if shingle_set
            else [i]
        )[0]
        for i, shingle_set in enumerate(doc_shingles)
    ]
    assert row_counts(join.representatives()) == Counter(
        zip((row[0] for row in rows), representative_ids)
    )
    assert row_counts(join.pairs()) == {
        (*sorted([representative_ids[left], representative_ids[right]]), jaccard): 1
        for (left, right), jaccard in similar_pairs.items()
        if jaccard < 1
    }


def test_similarity_threshold_is_inclusive(spark):
    rows = [(count, " ".join(map(str, range(count)))) for count in (100, 90, 80)]
    components_df = JaccardJoin(table(spark, rows), Similarity(1, 0.9)).components()
    assert sorted(components_df.collect()) == [
        (80, 80, 80, 0),
        (90, 90, 90, 1),
        (100, 100, 90, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(table(spark, []))
    assert join.components().collect() == join.deduplicated().collect() == []


def test_identical_partitions_do_not_double_count_shingles(spark):
    texts = F.posexplode(
        F.lit(
            [
                generate_text(1, 100),
                generate_text(1, 99),
                generate_text(1, 60) + " " + generate_text(2, 60),
            ]
        )
    )
    docs_df = spark.range(3, numPartitions=3).select(texts.alias("doc_id", "text"))
    expected = {(0, 96, 0, 5): 3, (1, 95, 0, 5): 3, (2, 116, 2, 2): 3}
    assert row_counts(JaccardJoin(docs_df).components()) == expected
