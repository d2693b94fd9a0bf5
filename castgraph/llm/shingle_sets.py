"""Convert documents to sets of word shingles, sorted in one global order, rarest shingle first.

Documents with equal sets are processed once, keyed by the set's 64-bit digest and size. A shingle
that occurs in only one set cannot contribute to any overlap, so after counting, a set is reduced to
its size and its *shared* shingles. Most sets have too few of those to match, and are pruned.

Counting shuffles *postings* by shingle and then back by set. A posting holds a shingle, its
frequency class once known, and its source batch and row, and takes about nine bytes. Each set also
emits one *header*, which holds its size, and its digest in place of a shingle.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.arrays import (
    to_list_array,
    to_struct_array,
    distinct,
    mix64,
    narrowed,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    sums,
)
from castgraph.llm.blocks import (
    BLOCKS,
    BUCKET_ENTRIES,
    Columns,
    bucket_count,
    map_buckets,
    partition_into_blocks,
)
from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.texts import sanitise_text, slice_text_batches, text_udf
from castgraph.llm.words import Words, build_translation_table, split_words
from castgraph.tasks import Batches, map_batches
from castgraph.workspace import Stage

# Shingles in more sets than this are salted across all buckets instead of being counted in one.
HOT_FREQUENCY = BUCKET_ENTRIES // 8

_ALPHABET = build_translation_table()
# Sample one in this many occurrences to detect hot shingles. They affect the plan, not the result.
_PROBE_EVERY = 1024
_MOST_HOT_SHINGLES = 1_000_000
# This many consecutive rows of a batch are shuffled back to one bucket, sharing the batch id.
_ROWS_TOGETHER = 128
_SUMMARY = "digest BIGINT, size BIGINT, probes ARRAY<BIGINT>"


@dataclass(frozen=True)
class Similarity:
    """The Jaccard ``threshold`` at which two documents' ``width``-word shingle sets match."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def share_of_each(self) -> Fraction:
        """The minimum overlap of matching sets, as a fraction of either set's size."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def share_of_both(self) -> Fraction:
        """The overlap necessary and sufficient for a match, as a fraction of the summed sizes."""
        return self.share_of_each / (1 + self.share_of_each)


def ceil_fraction(share: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Compute ``ceil(share * sizes)`` in integer arithmetic to avoid rounding errors."""
    return -(-share.numerator * sizes.astype(np.int64) // share.denominator)


def row_key() -> Column:
    """Build a key that distinguishes rows with different texts, even if they share a ``doc_id``."""
    return F.struct("doc_id", F.xxhash64(sanitise_text()).alias("content")).alias("key")


def summarise_sets(docs: DataFrame, width: int) -> Stage:
    """Stage each row's ``key`` and ``set`` key. The ``shingles`` metric sums the set sizes."""
    summary = text_udf(partial(_summarise_texts, width), _SUMMARY)(sanitise_text())
    summaries = docs.select(row_key(), summary.alias("summary")).select(
        "key", F.struct("summary.digest", "summary.size").alias("set"), "summary.probes"
    )
    return materialise_and_free_shuffles(summaries, shingles=F.sum("set.size"))


def build_ranked_sets(
    docs: DataFrame, summaries: Stage, similarity: Similarity
) -> DataFrame:
    """Return the sorted shared ``shingles`` of each distinct ``set`` that has enough to match.

    A shingle is an integer whose top byte grows with the logarithm of its frequency, followed by 56
    bits of its hash, so ascending order is rarest first. Duplicate sets count once per task.
    """
    buckets = bucket_count(docs.sparkSession, summaries.metrics["shingles"] or 0)
    emit = partial(
        _emit_postings,
        similarity.width,
        _broadcast_hot_shingles(summaries.rows),
        buckets,
    )
    by_shingle = map_batches(docs.select(sanitise_text()), emit, BLOCKS)
    by_set = map_buckets(
        by_shingle, buckets, 5, partial(_filter_shared_shingles, buckets), BLOCKS
    )
    assemble = partial(_assemble_sets, similarity.share_of_each)
    sets = map_buckets(
        by_set, buckets, 4, assemble, "digest LONG, size LONG, shingles ARRAY<LONG>"
    )
    return sets.select(
        F.struct("digest", "size").alias("set"), "shingles"
    ).dropDuplicates(["set"])


def _compute_shingles(texts: pa.Array, width: int) -> tuple[Words, np.ndarray]:
    """Return each text's distinct shingles and digest. Short texts are padded to one shingle."""
    words = split_words(texts, _ALPHABET)
    padding = np.maximum(width - words.counts, 0) * (words.counts > 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    windows = Words(padded, lengths_to_offsets(words.counts + padding)).windows(width)
    is_first = ~windows.is_copy()
    sets = Words(
        windows.hashes[is_first], lengths_to_offsets(sums(is_first, windows.offsets))
    )
    return sets, sums(sets.hashes.view(np.int64), sets.offsets).view(np.uint64)


def _summarise_texts(width: int, texts: pa.Array) -> pa.Array:
    sets, digests = _compute_shingles(texts, width)
    is_sampled = (
        mix64(sets.hashes + np.repeat(digests, sets.counts)) % _PROBE_EVERY == 0
    )
    samples = to_list_array(
        sets.hashes[is_sampled].view(np.int64),
        lengths_to_offsets(sums(is_sampled, sets.offsets)),
    )
    return to_struct_array(
        digest=digests.view(np.int64), size=sets.counts, probes=samples
    )


def _broadcast_hot_shingles(summaries: DataFrame) -> Broadcast:
    """Broadcast a capped, sorted array of hot shingles and their estimated frequency classes."""
    frequency = (F.count_distinct("set") * _PROBE_EVERY).alias("frequency")
    top_shingles = (
        summaries.select("set", F.explode("probes").alias("shingle"))
        .groupBy("shingle")
        .agg(frequency)
        .where(F.col("frequency") > HOT_FREQUENCY)
        .orderBy(F.desc("frequency"), "shingle")
        .limit(_MOST_HOT_SHINGLES)
        .toArrow()
    )
    shingles = top_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    classes = _frequency_class(top_shingles["frequency"].to_numpy())
    return summaries.sparkSession.sparkContext.broadcast(
        (shingles[order], classes[order])
    )


def _emit_postings(
    width: int, hot: Broadcast, buckets: int, batches: Batches
) -> Batches:
    """Deduplicate sets within the task and partition their postings by shingle for counting."""
    hot_shingles, hot_classes = hot.value
    seen: set[tuple[int, int]] = set()
    for batch in slice_text_batches(batches):
        sets, digests = _compute_shingles(batch["text"], width)
        row_by_set = {
            set_key: row
            for row, set_key in enumerate(zip(digests.tolist(), sets.counts.tolist()))
        }
        is_new = np.zeros(len(digests), bool)
        is_new[[row for set_key, row in row_by_set.items() if set_key not in seen]] = (
            True
        )
        seen.update(row_by_set)
        emit_mask = np.repeat(is_new, sets.counts)
        shingles = np.concatenate([digests[is_new], sets.hashes[emit_mask]])
        rows = narrowed(
            np.concatenate(
                [
                    np.flatnonzero(is_new),
                    offsets_to_parent_indices(sets.offsets)[emit_mask],
                ]
            )
        )
        sizes = np.pad(narrowed(sets.counts[is_new]), (0, emit_mask.sum()))
        # The batch id is a content hash, so a retried task cannot mix up two batches.
        batch_ids = np.full(len(rows), xxhash.xxh3_64_intdigest(digests), np.uint64)

        classes = np.zeros(len(shingles), np.uint8)
        partition_keys = shingles
        if len(hot_shingles):
            hot_indices = np.searchsorted(hot_shingles, shingles) % len(hot_shingles)
            classes = hot_classes[hot_indices] * (hot_shingles[hot_indices] == shingles)
            partition_keys = shingles + digests[rows] * (classes > 0)
        yield partition_into_blocks(
            partition_keys, buckets, [shingles, sizes, rows, batch_ids, classes]
        )


def _filter_shared_shingles(buckets: int, _: int, columns: Columns) -> pa.RecordBatch:
    """Count each shingle's postings, and return the headers and the shared shingles."""
    shingles, sizes, rows, batch_ids, hot_classes = columns
    _, inverse, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    classes = np.where(
        hot_classes > 0, hot_classes, _frequency_class(frequencies)[inverse]
    )
    selected = np.flatnonzero((classes > 0) | (sizes > 0))
    shingles, sizes, rows, batch_ids = (
        column[selected].astype(np.uint64) for column in columns[:4]
    )
    ranked = np.where(
        sizes > 0, shingles, classes[selected].astype(np.uint64) << 56 | shingles >> 8
    )
    return partition_into_blocks(
        batch_ids + rows // _ROWS_TOGETHER, buckets, [ranked, sizes, rows, batch_ids]
    )


def _assemble_sets(share: Fraction, _: int, columns: Columns) -> pa.RecordBatch:
    """Group postings by set and deduplicate them, as tasks with identical batches repeat them."""
    ranked, sizes, rows, batch_ids = columns
    batch_indices = distinct(batch_ids)[1].astype(np.int64)
    set_ids, set_indices = distinct(batch_indices << 32 | rows.astype(np.int64))
    digests, set_sizes = np.zeros((2, len(set_ids)), np.int64)
    headers = np.flatnonzero(sizes)
    digests[set_indices[headers]], set_sizes[set_indices[headers]] = (
        ranked[headers],
        sizes[headers],
    )

    min_overlap = ceil_fraction(share, set_sizes)
    postings = np.flatnonzero(
        (np.bincount(set_indices) > min_overlap)[set_indices] & (sizes == 0)
    )
    postings = postings[np.lexsort([ranked[postings], set_indices[postings]])]
    postings = postings[find_run_offsets(set_indices[postings], ranked[postings])[:-1]]
    counts = np.bincount(set_indices[postings], minlength=len(set_ids))
    is_candidate = counts >= min_overlap
    shingles = ranked[postings[np.repeat(is_candidate, counts)]].astype(np.int64)
    return pa.record_batch(
        {
            "digest": digests[is_candidate],
            "size": set_sizes[is_candidate],
            "shingles": to_list_array(
                shingles, lengths_to_offsets(counts[is_candidate])
            ),
        }
    )


def _frequency_class(frequencies: np.ndarray) -> np.ndarray:
    """Bin frequencies on a log scale: 0 for a shingle in one set, plus 3 per doubling."""
    return np.minimum(3 * np.log2(frequencies), 127).astype(np.uint8)
