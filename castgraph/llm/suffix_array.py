"""Word-level suffix array for finding exact matches in one shard of texts."""

from typing import NamedTuple

import numpy as np

from castgraph.llm.arrays import (
    bisect,
    bounded_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from castgraph.llm.words import Words

_QUERY_SENTINEL = np.iinfo(np.uint64).max
_OCCURRENCE_BATCH_SIZE = 1 << 20


class Matches(NamedTuple):
    """Runs of ``length`` words common to a text and a query, with the start offset in each."""

    text: np.ndarray
    text_start: np.ndarray
    query: np.ndarray
    query_start: np.ndarray
    length: np.ndarray


class SuffixArray:
    """The sorted suffixes of a collection of texts. Each text ends in a unique sentinel."""

    def __init__(self, texts: Words) -> None:
        terminated = texts.ended_by(np.arange(len(texts.counts), dtype=np.uint64))
        self._symbols = terminated.hashes
        self._offsets = terminated.offsets
        self._suffixes = sort_suffixes(self._symbols)

    def longest_matches(self, queries: Words, min_length: int) -> Matches:
        """Return all maximal matches that span at least ``min_length`` words or a whole query."""
        terminated = queries.ended_by(_QUERY_SENTINEL)
        seed_lengths = np.clip(queries.counts, 1, min_length)
        suffix_counts = queries.counts - seed_lengths + 1
        query_ids = offsets_to_parent_indices(lengths_to_offsets(suffix_counts))
        starts = concat_ranges(terminated.offsets[:-1], suffix_counts)

        low, high = self._search(terminated.hashes, starts, seed_lengths[query_ids])
        span_ids, positions = self._match_starts(
            terminated.hashes[starts - 1], low, high
        )
        query_ids, starts = query_ids[span_ids], starts[span_ids]
        lengths = seed_lengths[query_ids]
        active = np.arange(len(positions))
        while len(active):
            text_ends, query_ends = (
                base[active] + lengths[active] for base in (positions, starts)
            )
            active = active[self._symbols[text_ends] == terminated.hashes[query_ends]]
            lengths[active] += 1
        text_ids = np.searchsorted(self._offsets, positions, "right") - 1
        text_starts = positions - self._offsets[text_ids]
        query_starts = starts - terminated.offsets[query_ids]
        return Matches(text_ids, text_starts, query_ids, query_starts, lengths)

    def _search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes that begin with each span of ``symbols``."""
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self._suffixes))
        active = np.arange(len(starts))
        for depth in range(lengths.max(initial=0)):
            active = active[(low[active] < high[active]) & (depth < lengths[active])]
            targets = symbols[starts[active] + depth]
            low[active], high[active] = self._narrow(
                low[active], high[active], depth, targets
            )
        return low, high

    def _narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def get_symbol(rank: np.ndarray) -> np.ndarray:
            return self._symbols.take(
                self._suffixes.take(rank, mode="clip") + depth, mode="clip"
            )

        lower_bound = bisect(low, high, lambda rank: get_symbol(rank) < targets)
        return lower_bound, bisect(
            lower_bound, high, lambda rank: get_symbol(rank) <= targets
        )

    def _match_starts(
        self, prev_symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the span index and position of each occurrence that cannot be extended left."""
        counts = high - low
        parts = [np.empty((2, 0), np.int64)]
        for batch in bounded_slices(counts, _OCCURRENCE_BATCH_SIZE):
            span_ids = batch.start + offsets_to_parent_indices(
                lengths_to_offsets(counts[batch])
            )
            positions = self._suffixes[concat_ranges(low[batch], counts[batch])]
            parts.append(
                np.stack([span_ids, positions])[
                    :, self._symbols[positions - 1] != prev_symbols[span_ids]
                ]
            )
        span_ids, positions = np.concatenate(parts, axis=1)
        return span_ids, positions


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    n_symbols = len(symbols)
    suffixes = np.arange(n_symbols)
    unsorted = np.arange(n_symbols)
    ranks = np.empty(n_symbols, np.int64)
    keys, step = symbols, 1
    while len(unsorted):
        order = np.argsort(keys)
        suffixes[unsorted] = starts = suffixes[unsorted][order]
        group_offsets = find_run_offsets(keys[order])
        sizes = np.diff(group_offsets)
        ranks[starts] = group_ranks = np.repeat(unsorted[group_offsets[:-1]], sizes)
        is_tied = np.repeat(sizes > 1, sizes)
        keys = group_ranks[is_tied] * n_symbols + ranks[starts[is_tied] + step]
        unsorted, step = unsorted[is_tied], 2 * step
    return suffixes
