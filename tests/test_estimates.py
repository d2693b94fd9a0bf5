"""Tests that estimates match exact counts within their stated error bounds."""

import numpy as np
import pytest

from castgraph.operators.graph import build_graph
from castgraph.operators.triangles import transitivity

DATASETS = ("sample", "awkward", "sparse", "bare")


def assert_mostly_close(actual: dict, expected: dict, abs_tol: float) -> None:
    assert set(actual) == set(expected)
    is_close = [
        actual[key] == pytest.approx(expected[key], rel=0.1, abs=abs_tol)
        for key in expected
    ]
    assert sum(is_close) >= 0.95 * len(is_close)


def test_counts_all_triangles_in_large_sparse_graph(spark):
    path_df = spark.range(1000, 301_000).selectExpr(
        "concat('C', id)", "explode(array(id, id + 1))"
    )
    # Each vertex has its own larger primary title, so these triangles span three primary titles.
    vertices_df = spark.range(300)
    edges_df = vertices_df.selectExpr(
        "concat('S', id)", "explode(array(id, id - id % 3 + (id + 1) % 3))"
    )
    primary_titles_df = vertices_df.selectExpr(
        "concat('H', id)", "explode(array(id, -1 - id, -1001 - id))"
    )
    graph = build_graph(
        path_df.union(edges_df).union(primary_titles_df).toDF("title", "person_id")
    )
    assert transitivity(graph).first().triangles == 100 + 300
