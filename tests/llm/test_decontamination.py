"""Tests for suffix arrays and benchmark decontamination against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castgraph.llm.decontamination import find_contamination, remove_contaminated
from castgraph.llm.suffix_array import sort_suffixes
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    row_counts,
    generate_text,
    table,
    with_edge_case_rows,
)

_ITEMS_SCHEMA = "item_id LONG, text STRING"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_ngram_overlap(text, items, ngram_size):
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words(item)
        width = min(len(item), ngram_size)
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(doc_words) - width + 1):
            if tuple(doc_words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=200))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert sort_suffixes(np.array(symbols, np.uint64)).tolist() == expected


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 0], ids=["broadcast", "streamed"]
)
def test_contamination_matches_brute_force_ngram_search(spark, max_broadcast_bytes):
    rng = random.Random(3)

    def make_random_text(count):
        return " ".join(rng.choices(["a", "B,", "b", "é", "É", "c-1"], k=count))

    items = [(item_id, make_random_text(item_id)) for item_id in range(2, 14)]
    items += [
        items[5],
        (5, make_random_text(9)),
        (None, "one two"),
        (20, None),
        (21, " ?! "),
    ]
    items += [(22, "same " * 8)]
    rows = with_edge_case_rows(
        [make_random_text(count) for count in range(1, 60)] + [make_random_text(20_000)]
    )
    actual = find_contamination(
        table(spark, rows),
        table(spark, items, _ITEMS_SCHEMA),
        5,
        500,
        max_broadcast_bytes,
    ).collect()
    assert Counter((*row[:3], tuple(row.item_ids)) for row in actual) == Counter(
        (doc_id, *reference_ngram_overlap(text, items, 5)) for doc_id, text in rows
    )


def test_matches_are_maximal_and_do_not_cross_document_boundaries(spark):
    item_words = [f"w{i}" for i in range(30)]
    rows = [
        (
            1,
            "Quote: "
            + ", ".join(item_words[4:21]).upper()
            + " and "
            + " ".join(item_words[20:]),
        ),
        (2, " ".join(item_words[:9])),
        (3, " ".join(item_words[9:18])),
        (4, generate_text(1, 50)),
        (5, None),
    ]
    docs_df = table(spark, rows).coalesce(1)
    benchmark_df = table(spark, [(7, " ".join(item_words))], _ITEMS_SCHEMA)
    matches = dict(
        find_contamination(docs_df, benchmark_df).select("doc_id", "matches").collect()
    )
    assert matches[1] == [(1, 17, "7", 4), (19, 10, "7", 20)]
    assert row_counts(remove_contaminated(docs_df, benchmark_df)) == {
        (*row, *CONFLICTING_COLUMNS): 1 for row in rows[1:]
    }


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = table(spark, [(1, "some text")])
    benchmark_df = table(spark, [(1, "some text")], _ITEMS_SCHEMA)
    assert remove_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert find_contamination(table(spark, []), benchmark_df).collect() == []
