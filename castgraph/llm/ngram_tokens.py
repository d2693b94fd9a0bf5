"""Encode texts as token ids using an n-gram model's vocabulary."""

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.llm.arrays import to_list_array, hash_columns, offsets_to_parent_indices
from castgraph.llm.hash_arrays import ShardedHashMap
from castgraph.llm.lookups import decode_counts, look_up_by_shuffle
from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.texts import sanitise_text, slice_text_batches
from castgraph.llm.words import Words, build_translation_table, split_words
from castgraph.tasks import Batches, map_batches
from castgraph.workspace import Stage

# Id 0 is reserved for out-of-vocabulary words.
START_ID, FIRST_WORD_ID = 1, 2

_ALPHABET = build_translation_table()
_END_HASH = 0


def split_tokens(texts: pa.Array) -> Words:
    """Tokenise each text into word hashes and append the end token's hash."""
    return split_words(texts, _ALPHABET).ended_by(_END_HASH)


class KnownTokens:
    """A batch of texts as one ``stream`` of ids, with ``order - 1`` start tokens before each text.

    ``places`` holds each non-padding token's index in the stream, and ``seen`` its training count.
    """

    def __init__(self, offsets: np.ndarray, entries: np.ndarray, order: int) -> None:
        ids, self.seen = entries
        self.offsets = offsets
        self.places = np.arange(len(ids)) + (order - 1) * (
            offsets_to_parent_indices(offsets) + 1
        )
        self.stream = np.full(
            len(ids) + (order - 1) * (len(offsets) - 1), START_ID, np.uint64
        )
        self.stream[self.places] = ids

    @classmethod
    def of_texts(
        cls, texts: pa.Array, vocabulary: ShardedHashMap, order: int
    ) -> "KnownTokens":
        """Encode texts using a vocabulary that is memory-mapped on every worker."""
        tokens = split_tokens(texts)
        return cls(tokens.offsets, vocabulary.look_up_repeated(tokens.hashes), order)

    @classmethod
    def of_row(
        cls, row: dict[str, Any], vocabulary: ShardedHashMap, order: int
    ) -> "KnownTokens":
        """Deserialise a row produced by :func:`encode_batches`."""
        offsets = np.frombuffer(row["offsets"], np.int64)
        return cls(offsets, decode_counts(row["counts"], vocabulary), order)

    def ngram_hashes(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position in the stream."""
        return hash_columns(
            *(np.roll(self.stream, lag) for lag in reversed(range(length)))
        )


def encode_batches(docs: DataFrame, vocabulary: ShardedHashMap) -> Stage:
    """Encode documents with a shuffle-based lookup, which supports a vocabulary of any size.

    Returns one row per ``batch`` of documents, with the document ids in ``ids``.
    """

    def tokenise_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            tokens = split_tokens(batch["text"])
            arrays = {
                "offsets": [tokens.offsets.tobytes()],
                "hashes": [tokens.hashes.tobytes()],
            }
            yield pa.record_batch(
                {"ids": to_list_array(batch["doc_id"], [0, len(batch)]), **arrays}
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text())
    tokenised = map_batches(
        texts, tokenise_batches, "ids ARRAY<BIGINT>, offsets BINARY, hashes BINARY"
    )
    hashed = materialise_and_free_shuffles(
        tokenised.withColumn("batch", F.monotonically_increasing_id())
    )
    entries = look_up_by_shuffle(
        hashed, vocabulary, lambda row: np.frombuffer(row["hashes"], "u8")
    )
    encoded = materialise_and_free_shuffles(
        hashed.rows.drop("hashes").join(entries, "batch")
    )
    hashed.discard()
    return encoded
