"""Encode texts with a ``tokenizers`` file, caching token ids to avoid re-tokenising repeated words.

Most tokenizers never merge across the boundary between a word and the whitespace or punctuation
after it. Texts are split into segments at these boundaries, only cache misses are passed to the
library, and the ids are reassembled. The result is identical to tokenising the whole text.
Tokenizers that depend on context across these boundaries are detected at load time and receive
unsplit texts.
"""

import itertools
import os
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from castgraph.llm.arrays import (
    to_binary_array,
    hash_columns,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")

# Each worker caches this many segments, each under 24 bytes with up to 10 ids (65 MB at most).
_SLOTS, _KEY_BYTES, _SLOT_IDS = 1 << 20, 24, 10
_BYTES_PER_CALL = 4096
_PROBE_TEXT = (
    " It's  a test of the\tcuts,\nwith 12 345 items.\n\n  Café (x) \r\n'll end. \n"
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes texts as token ids, appending ``end_id`` to each and adding no other special tokens.

    The tokenizer file is read once and broadcast. With ``specials_as_text``, special token strings
    that appear in a text are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ) -> None:
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id
        self._specials_as_text = specials_as_text

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        token_ids, offsets = _load_tokenizer(
            self._definition.value, self._specials_as_text
        ).encode(texts)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """Tokenizer wrapper with a direct-mapped cache keyed by each segment's raw bytes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._keys = np.zeros((_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((_SLOTS, _SLOT_IDS), id_type)
        self._counts = np.zeros(_SLOTS, np.uint8)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe, _ = _split_texts(
            pa.array([" a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])]),
            between_words=True,
        )
        split_result, merged_result = (
            self._tokenize(probe, allow_merge) for allow_merge in (False, True)
        )
        self._may_cut = all(map(np.array_equal, split_result, merged_result))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments, text_offsets = _split_texts(texts, self._may_cut)
        dict_encoded = segments.dictionary_encode()
        token_ids, starts, counts = self._look_up(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        counts = counts[codes]
        return (
            token_ids[concat_ranges(starts[codes], counts)],
            lengths_to_offsets(counts)[text_offsets],
        )

    def _look_up(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each distinct segment's start offset and token count."""
        keys, fits_key = _to_fixed_width_keys(segments)
        slots = (hash_columns(*keys.T) % _SLOTS).astype(np.intp)
        is_cached = fits_key & (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        new_ids, new_counts = self._tokenize(segments.take(misses), self._may_cut)
        token_ids = np.concatenate(
            [new_ids, self._ids[slots[hits]].ravel()], dtype=ID_TYPE
        )
        starts, counts = np.empty((2, len(segments)), np.int64)
        starts[misses], counts[misses] = lengths_to_offsets(new_counts)[:-1], new_counts
        starts[hits] = len(new_ids) + _SLOT_IDS * np.arange(len(hits))
        counts[hits] = self._counts[slots[hits]]

        cacheable = misses[
            fits_key[misses] & (new_counts > 0) & (new_counts <= _SLOT_IDS)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        self._ids[target_slots] = token_ids.take(
            starts[to_cache, None] + np.arange(_SLOT_IDS), mode="clip"
        )
        return token_ids, starts, counts

    def _tokenize(
        self, segments: pa.Array, allow_merge: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise without the cache, returning concatenated ids and per-segment token counts.

        With ``allow_merge``, adjacent segments that meet at a valid split boundary are merged into
        a single tokenizer call, which is faster.
        """
        data, offsets = from_binary_array(segments)
        char_offsets = lengths_to_offsets(
            pc.utf8_length(segments.cast(pa.string())).to_numpy()
        )
        boundaries = offsets[1:-1]
        is_merged = np.zeros(len(offsets), bool)
        if allow_merge:
            same_chunk = (
                boundaries // _BYTES_PER_CALL == offsets[:-2] // _BYTES_PER_CALL
            )
            is_merged[1:-1] = (
                _is_space_or_newline(data[boundaries])
                & _follows_word(data, boundaries)
                & same_chunk
            )
        token_ids = []
        counts = np.empty(len(segments), np.int64)
        for start, stop in itertools.pairwise(np.flatnonzero(~is_merged).tolist()):
            text = str(data[offsets[start] : offsets[stop]], "utf-8")
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            token_ids += encoding.ids
            token_starts = (
                np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
                + char_offsets[start]
            )
            first_token_indices = np.searchsorted(
                token_starts, char_offsets[start:stop]
            )
            counts[start:stop] = np.diff(first_token_indices, append=len(token_starts))
        return np.array(token_ids, ID_TYPE), counts


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str, specials_as_text: bool) -> _CachingTokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return _CachingTokenizer(tokenizer)


def _split_texts(texts: pa.Array, between_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty segments of all texts and the index of each text's first segment."""
    data, offsets = from_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if between_words:
        whitespace_positions = np.flatnonzero(_is_space_or_newline(data))
        is_boundary[whitespace_positions[_follows_word(data, whitespace_positions)]] = (
            True
        )
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_letter = (data[before_punctuation] | 0x20) - ord("a") < 26
        is_boundary[before_punctuation[is_letter] + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _follows_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace.

    In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    third_last, second_last, last = (padded[shift:][positions] for shift in range(3))
    return (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _to_fixed_width_keys(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each segment's bytes and length into a uint64 row; also return a mask of those that fit."""
    data, offsets = from_binary_array(segments)
    sizes = np.diff(offsets)
    fits_key = sizes < _KEY_BYTES
    keys = np.zeros((len(sizes), _KEY_BYTES), np.uint8)
    keys[:, -1] = sizes * fits_key
    keys[np.arange(_KEY_BYTES, dtype=np.uint8) < keys[:, -1:]] = data[
        np.repeat(fits_key, sizes)
    ]
    return keys.view(np.uint64), fits_key
