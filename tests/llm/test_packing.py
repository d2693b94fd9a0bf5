"""Tests for best-fit sequence packing: bin selection and lossless document chunking."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castgraph.llm import queries
from castgraph.llm.packing import OpenBins, assemble_sequences, pack_documents
from castgraph.llm.tokenization import DocumentEncoder, get_tokenizer_path
from tests.llm.samples import (
    row_counts,
    get_corpus_dir,
    load_reference_tokenizer,
    generate_text,
    table,
    with_edge_case_rows,
)

_TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, get_tokenizer_path(_TOKENIZER), end_id=0)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=10), st.integers(1, 4))
def test_selects_best_fit_bin_and_closes_fullest_bin_first(lengths, max_open):
    bins = OpenBins(20, max_open)
    open_fills = []
    fill_by_bin = Counter()
    for length in lengths:
        best_fill = max((fill for fill in open_fills if fill + length <= 20), default=0)
        if best_fill:
            open_fills.remove(best_fill)
        elif len(open_fills) == max_open and length < 20:
            open_fills.remove(max(open_fills))
        if best_fill + length < 20:
            open_fills.append(best_fill + length)
        bin_id, offset = bins.place(length)
        assert offset == best_fill == fill_by_bin[bin_id]
        fill_by_bin[bin_id] += length


def test_packing_preserves_all_tokens_and_leaves_no_gaps(spark, encoder):
    boundary_texts = ["a" + " a" * 62, "a" + " a" * 63, "a" + " a" * 126]
    rows = with_edge_case_rows(
        [generate_text(n, n) for n in range(1, 40)]
        + boundary_texts
        + [generate_text(0, 20_000)]
    )
    pieces_df = pack_documents(table(spark, rows), encoder, capacity=64, open_bins=5)

    tokenizer = load_reference_tokenizer(_TOKENIZER)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "").ids + [0], "<u4")
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(stop - 64, 0)
            expected[
                doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()
            ] += 1
    assert (
        row_counts(pieces_df, "doc_id", "piece", "start", "length", "ids") == expected
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    token_counts = Counter()
    for row in pieces_df.coalesce(1).collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        token_counts[row.sequence_id] += row.length
    assert all(
        len(ids) == 4 * token_counts[sequence_id] <= 4 * 64
        for sequence_id, ids in sequences.items()
    )


def test_empty_input_returns_no_rows(spark, encoder):
    assert pack_documents(table(spark, []), encoder).count() == 0


def test_sequence_count_is_near_optimal(spark):
    pieces = queries.packed_pieces(spark, get_corpus_dir("sf0.01")).collect()
    min_sequences = math.ceil(sum(row.length for row in pieces) / 2048)
    assert len({row.sequence_id for row in pieces}) <= 1.005 * min_sequences
