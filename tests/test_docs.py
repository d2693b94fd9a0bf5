"""Tests that the documentation stays in sync with the available queries."""

import re
from pathlib import Path

from castgraph import cli


def test_documented_queries_match_registered_queries():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    _, queries = catalogue.split("## `castgraph.plans.", 1)
    assert sorted(re.findall(r"^\| `(\w+)` \|", queries, re.MULTILINE)) == sorted(
        cli.QUERIES
    )
