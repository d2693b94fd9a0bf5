"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition is packed in one streaming pass, with no shuffle. A chunk is assigned to the open
sequence with the least free space that can hold it. If none has room, a new sequence is opened,
first closing the fullest one if the open limit is reached (Csirik and Johnson, 2001). Only
documents longer than a sequence are split.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from castgraph.llm.texts import sanitise_text, slice_text_batches
from castgraph.llm.tokenization import DocumentEncoder
from castgraph.tasks import Batches, map_batches

_CHUNKS_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)
# Low bits of a sequence id that hold its index in the partition; the rest hold the partition id.
_NUMBER_BITS = 33


class OpenBins:
    """A best-fit bin packer with at most ``max_open`` open bins.

    Free space is indexed by a bitset: bit ``n`` is set if an open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin id and the item's offset."""
        if candidate_bits := self._spaces >> length:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self._open == self._max_open and length < self._capacity:
                self._take(_lowest_set_bit(self._spaces))
            free_space, bin_id = self._capacity, self._made
            self._made += 1
        if free_space > length:
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_by_space[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self._open += 1


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 2048,
    open_bins: int = 4096,
) -> DataFrame:
    """Encode ``text`` and assign each chunk to a sequence of at most ``capacity`` token ids.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` within the
    document, ``length``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as
    little-endian unsigned 32-bit integers. A long document's first chunk holds the remainder, and
    all later chunks are full. Within a batch, chunks are packed longest first, ties in input order.

    A null or empty text yields one chunk containing the end token. Null ids are passed through, and
    duplicate rows are each packed. A retried task repacks its whole partition; no sequence spans
    two partitions.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")

    def pack_partition(batches: Batches) -> Batches:
        bins = OpenBins(capacity, open_bins)
        for batch in slice_text_batches(batches):
            token_ids, offsets = encoder(batch["text"])
            doc_indices, chunk_indices, starts, lengths = _split_into_chunks(
                np.diff(offsets), capacity
            )
            sort_indices = np.argsort(-lengths, kind="stable")
            assignments = np.empty((len(sort_indices), 2), np.int64)
            assignments[sort_indices] = [
                bins.place(size) for size in lengths[sort_indices].tolist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "sequence_id": (batch["part"][0].as_py() << _NUMBER_BITS)
                    + assignments[:, 0],
                    "offset": assignments[:, 1],
                    "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
                }
            )

    partition_id = F.spark_partition_id().alias("part")
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text(), partition_id)
    return map_batches(texts, pack_partition, _CHUNKS_SCHEMA)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Combine chunks into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark document boundaries, which a trainer uses to build its attention mask.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_chunks(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Return each chunk's document index, its index and start in that document, and its length."""
    chunk_offsets = lengths_to_offsets(-(-lengths // capacity))
    doc_indices = offsets_to_parent_indices(chunk_offsets)
    chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
    ends = (lengths[doc_indices] - 1) % capacity + 1 + chunk_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    return doc_indices, chunk_indices, starts, ends - starts


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
