"""Vectorized tokenization of UTF-8 text batches into 64-bit word hashes.

Tokenization uses a byte translation table that maps separators to a space and may normalize other
ASCII characters. Non-ASCII bytes are always treated as part of a word.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from castgraph.llm.arrays import (
    hash_columns,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

WHITE_SPACE = rb"[\x20\x09-\x0D]"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer spans are hashed individually, which is cheaper than extra passes over the batch.
_SHORT_SPAN_BYTES = 32


def build_translation_table(
    separators: bytes = WHITE_SPACE, lower_case: bool = True
) -> bytes:
    """Build a table that optionally lowercases A-Z, then maps ``separators`` matches to spaces."""
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if lower_case else table)


@dataclass(frozen=True)
class Words:
    """A ragged array of word hashes. The hashes of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of hashes in each text."""
        return np.diff(self.offsets)

    def ended_by(self, markers: np.ndarray | int) -> "Words":
        """Return a copy with an end marker appended to each text's sequence."""
        hashes = np.insert(self.hashes, self.offsets[1:], markers)
        return Words(hashes, lengths_to_offsets(self.counts + 1))

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each n-gram of ``width`` words, and per-text n-gram offsets."""
        counts = np.maximum(self.counts - (width - 1), 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def windows(self, width: int) -> "Words":
        """Hash every n-gram of ``width`` words within each text."""
        starts, offsets = self.window_starts(width)
        return Words(
            hash_columns(*(self.hashes[shift:][starts] for shift in range(width))),
            offsets,
        )

    def equal_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sort indices that group equal hashes of the same text, and the group offsets."""
        salts = hash_columns(np.arange(len(self.counts), dtype=np.uint64))
        keys = self.hashes + np.repeat(salts, self.counts)
        order = np.argsort(keys)
        return order, find_run_offsets(keys[order])

    def is_copy(self) -> np.ndarray:
        """Return a mask of duplicate hashes within each text, leaving one occurrence unmarked."""
        order, group_offsets = self.equal_groups()
        is_duplicate = np.ones(len(self.hashes), bool)
        is_duplicate[order[group_offsets[:-1]]] = False
        return is_duplicate


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Tokenize each text into word hashes using a byte translation table."""
    data, offsets = from_binary_array(texts)
    # Pad every text with a space on both sides so that word starts and ends alternate.
    padded = np.insert(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets, _SPACE
    )
    in_word = padded != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_starts = offsets + np.arange(len(offsets))
    return Words(
        hash_spans(padded, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunk(rows: np.ndarray | slice, offset: int) -> np.ndarray:
        return (
            uint64_view[starts[rows] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - offset, 8)]
        )

    hashes = hash_columns(lengths.astype(np.uint64), read_chunk(slice(None), 0))
    rows = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN_BYTES))
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        hashes[rows] = mix64(hashes[rows] + read_chunk(rows, offset))
        rows = rows[lengths[rows] > offset + 8]
    rows = np.flatnonzero(lengths > _SHORT_SPAN_BYTES)
    spans = zip(starts[rows].tolist(), (starts[rows] + lengths[rows]).tolist())
    hashes[rows] = [xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans]
    return hashes
