"""Tests that top-k results are exact regardless of how many candidates are excluded."""

from pyspark.sql import functions as F

from castgraph.operators.shortlists import MAX_LIST_SIZE, top_k_excluding
from tests.samples import make_df


def test_top_k_skips_excluded_candidates_for_any_exclusion_list_size(shuffling_spark):
    exclusions = {
        0: [],
        1: [1, 4],
        2: range(1, 30),
        3: [*range(-2 * MAX_LIST_SIZE, 0), 1],
        4: range(40),
    }
    rankings_df = shuffling_spark.range(1, 41).selectExpr(
        "id AS position", "id AS candidate_id", "0 AS list"
    )
    readers_df = make_df(
        shuffling_spark, [(reader, 0) for reader in exclusions], "reader INT, list INT"
    )
    excluded_pairs = [
        (reader, candidate)
        for reader, candidates in exclusions.items()
        for candidate in candidates
    ]
    excluded_df = make_df(
        shuffling_spark, excluded_pairs, "reader INT, candidate_id BIGINT"
    )

    def is_not_self(entry):
        return entry.candidate_id != F.col("reader")

    result_df = top_k_excluding(
        readers_df, rankings_df, "reader", ["list"], excluded_df, 2, is_not_self
    )
    expected = [
        (0, 1),
        (0, 2),
        (1, 2),
        (1, 3),
        (2, 30),
        (2, 31),
        (3, 2),
        (3, 4),
        (4, 40),
    ]
    assert sorted(result_df.select("reader", "candidate_id").collect()) == expected
