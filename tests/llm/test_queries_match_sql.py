"""Tests that corpus queries expressible in SQL match their DuckDB reference queries."""

import duckdb
import pytest

from castgraph.llm import queries, queries_sql
from castgraph.llm.tables import SCHEMAS
from tests.llm.samples import get_corpus_dir


@pytest.mark.parametrize(
    "name",
    ["jaccard_components", "archived_pages", "quality_verdicts", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, name):
    data_dir = get_corpus_dir("sf0.01")
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(getattr(queries_sql, name.upper()))
    actual = duckdb.connect().from_arrow(
        getattr(queries, name)(spark, data_dir).toArrow()
    )
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert sorted(actual.fetchall()) == sorted(expected.fetchall())
