"""Test that each query with a DuckDB reference statement returns exactly the same result."""

import pytest

from castgraph.plans import (
    distances,
    distances_sql,
    lists,
    lists_sql,
    lookups,
    lookups_sql,
    network,
    network_sql,
    steps,
    steps_sql,
    structure,
    structure_sql,
)
from tests.comparison import assert_matches_sql

DATASETS = ("sample", "awkward", "bare")
MODULES = [
    (lists, lists_sql, DATASETS),
    (network, network_sql, DATASETS),
    (distances, distances_sql, (*DATASETS, "sparse")),
    (structure, structure_sql, DATASETS),
    (lookups, lookups_sql, (*DATASETS, "sparse")),
    (steps, steps_sql, ("sample", "awkward")),
]
CASES = [
    pytest.param(
        (query, dataset), getattr(sql_module, name.upper()), id=f"{name}-{dataset}"
    )
    for query_module, sql_module, datasets in MODULES
    for name, query in vars(query_module).items()
    if callable(query) and hasattr(sql_module, name.upper())
    for dataset in datasets
]


@pytest.mark.parametrize(("outcome", "sql"), CASES, indirect=["outcome"])
def test_query_matches_reference_sql(outcome, sql):
    assert_matches_sql(outcome, sql)
