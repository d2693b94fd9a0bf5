"""Test that merge rules score the same whether collaborators are materialized or looked up."""

from castgraph.learning import merge_rules
from castgraph.operators.graph import build_graph
from tests.samples import make_df


def test_merge_rule_scores_include_large_and_small_casts(spark):
    casts = {"A": range(10, 5010), "B": [10, 11, 12], "C": [1, 2], "D": [1, 2]}
    appearances = [(person, title) for title, cast in casts.items() for person in cast]
    graph = build_graph(make_df(spark, appearances, "person_id BIGINT, title STRING"))
    names = [(1, "Name (I)"), (10, "Name (II)")]
    people_df = make_df(spark, names, "person_id BIGINT, person_name STRING")
    scores_df = merge_rules.score_merge_rules(graph, people_df, most_common=3).where(
        "disjoint_titles"
    )
    actual_df = scores_df.select("min_common", "true_merges", "false_merges")
    assert sorted(actual_df.collect()) == [(0, 2, 4), (1, 2, 0), (2, 1, 0), (3, 0, 0)]
