"""Set similarity join within one tile: a bounded number of sets, indexed by their prefix shingles.

Uses the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008). Two sets can match only if their prefixes
share a shingle. Each candidate pair is evaluated once, at its first common shingle, and must pass
the length, positional and suffix filters before its overlap is computed.
"""

import numpy as np

from castgraph.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    sums,
)
from castgraph.llm.shingle_sets import Similarity, ceil_fraction

# The suffix filter splits both sets into this many segments at the same pivot shingles.
_SUFFIX_PARTS = 4


class PrefixIndex:
    """An inverted index over set prefixes.

    ``shingles`` concatenates each set's sorted shared shingles, and ``sizes`` holds the full set
    sizes. Only pairs whose first common shingle is in ``owned`` are reported; other tiles handle
    the rest.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        owned: np.ndarray,
        similarity: Similarity,
    ) -> None:
        unique_shingles, self._codes = np.unique(shingles, return_inverse=True)
        self._offsets, self._sizes = offsets, sizes
        self._share_of_both = similarity.share_of_both
        self._is_owned = np.isin(unique_shingles, owned)
        self._holders = offsets_to_parent_indices(offsets)
        self._by_holder = self._holders * len(unique_shingles) + self._codes

        self._prefix_lengths = (
            np.diff(offsets) - ceil_fraction(similarity.share_of_each, sizes) + 1
        )
        postings = concat_ranges(offsets[:-1], self._prefix_lengths)
        self._postings = postings[np.argsort(self._codes[postings], kind="stable")]
        self._by_code = (
            self._codes[self._postings] * len(sizes) + self._holders[self._postings]
        )

        # Store each set as the non-zero words of a bitmap. Near-duplicates occupy few, dense words.
        word_starts = find_run_offsets(self._holders, self._codes >> 6)[:-1]
        bits = np.uint64(1) << (self._codes & 63).astype(np.uint64)
        self._words = self._codes[word_starts] >> 6
        self._masks = np.bitwise_or.reduceat(bits, word_starts)
        self._word_offsets = np.searchsorted(word_starts, offsets)

    def links(self, probe: int, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the matches for set ``probe`` among the first ``n_sets`` sets, and their overlaps."""
        candidates, probe_pos, candidate_pos = self._first_common_shingles(
            probe, n_sets
        )
        min_overlap = ceil_fraction(
            self._share_of_both, self._sizes[candidates] + self._sizes[probe]
        )
        length_bound = np.minimum(self._sizes[candidates], self._sizes[probe])
        ends = self._offsets[1:]
        position_bound = np.minimum(
            ends[probe] - probe_pos, ends[candidates] - candidate_pos
        )
        remaining = np.flatnonzero(
            self._is_owned[self._codes[probe_pos]]
            & (length_bound >= min_overlap)
            & (position_bound >= min_overlap)
        )
        suffix_bound = self._suffix_bound(
            probe, candidates[remaining], probe_pos[remaining], candidate_pos[remaining]
        )
        remaining = remaining[suffix_bound >= min_overlap[remaining]]
        overlaps = self._overlaps(probe, candidates[remaining])
        is_match = overlaps >= min_overlap[remaining]
        return candidates[remaining][is_match], overlaps[is_match]

    def _first_common_shingles(self, probe: int, n_sets: int) -> tuple[np.ndarray, ...]:
        """Find sets whose prefix intersects the probe's, and the first match's position in both."""
        prefix = self._offsets[probe] + np.arange(self._prefix_lengths[probe])
        keys = self._codes[prefix] * len(self._sizes)
        low, high = np.searchsorted(self._by_code, [keys, keys + n_sets])
        candidate_pos = self._postings[concat_ranges(low, high - low)]
        probe_pos = np.repeat(prefix, high - low)
        first_match = np.full(n_sets, len(candidate_pos))
        np.minimum.at(
            first_match, self._holders[candidate_pos], np.arange(len(candidate_pos))
        )
        candidates = np.flatnonzero(first_match < len(candidate_pos))
        return (
            candidates,
            probe_pos[first_match[candidates]],
            candidate_pos[first_match[candidates]],
        )

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Compute an upper bound on overlap by summing the smaller size of each segment pair."""
        start, end = self._offsets[probe : probe + 2]
        pivots = (
            start
            + (end - start) * np.arange(1, _SUFFIX_PARTS)[:, None] // _SUFFIX_PARTS
        )
        candidate_pivots = np.searchsorted(
            self._by_holder, candidates * len(self._is_owned) + self._codes[pivots]
        )
        probe_splits = np.vstack(
            [probe_pos, np.maximum(pivots, probe_pos), np.full_like(probe_pos, end)]
        )
        candidate_splits = np.vstack(
            [
                candidate_pos,
                np.maximum(candidate_pivots, candidate_pos),
                self._offsets[candidates + 1],
            ]
        )
        return np.minimum(
            np.diff(probe_splits, axis=0), np.diff(candidate_splits, axis=0)
        ).sum(axis=0)

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_slice = slice(*self._word_offsets[probe : probe + 2])
        bitmap = np.zeros(len(self._is_owned) // 64 + 1, np.uint64)
        bitmap[self._words[probe_slice]] = self._masks[probe_slice]
        word_counts = (
            self._word_offsets[candidates + 1] - self._word_offsets[candidates]
        )
        word_indices = concat_ranges(self._word_offsets[candidates], word_counts)
        word_overlaps = np.bitwise_count(
            bitmap[self._words[word_indices]] & self._masks[word_indices]
        )
        return sums(word_overlaps, lengths_to_offsets(word_counts))
