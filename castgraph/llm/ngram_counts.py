"""Train the n-gram model by counting every n-gram in every document, without pruning.

All Kneser-Ney statistics are sums, so training uses one shuffle per order, keyed by the full
n-gram, with map-side pre-aggregation. This avoids skew from frequent words or contexts. Each bucket
is written as a shard of its order's table and emits its n-grams' suffix and context counts to the
next lower order.
"""

import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.arrays import (
    hash_columns,
    distinct,
    narrowed,
    find_run_offsets,
    sums,
)
from castgraph.llm.blocks import (
    BLOCKS,
    Columns,
    bucket_count,
    map_buckets,
    partition_into_blocks,
)
from castgraph.llm.hash_arrays import (
    MAX_MAPPED_BYTES,
    ShardedHashMap,
    distribute_if_small,
)
from castgraph.llm.ngram_model import NgramModel
from castgraph.llm.ngram_tokens import (
    FIRST_WORD_ID,
    KnownTokens,
    encode_batches,
    split_tokens,
)
from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.texts import sanitise_text, slice_text_batches
from castgraph.sources.filesystem import create_folder
from castgraph.tasks import Batches, map_batches, iter_rows

# Used when an order's counts are too sparse or irregular to estimate valid discounts.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_CONTEXT_FIGURES = 4
# Bytes of text per distinct word in a batch; a low estimate, used only to size buckets.
_BYTES_PER_NEW_WORD = 16


def train_ngram_model(
    docs: DataFrame, path: str, order: int = 3, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> NgramModel:
    """Train an n-gram model on the ``text`` column and write it to the new folder ``path``.

    A null or empty text contributes only its end token, and duplicate rows are each counted. The
    model uses about five bytes per distinct n-gram. ``docs`` is scanned three times. A vocabulary
    of up to ``max_mapped_bytes`` is memory-mapped on every worker; a larger one requires a shuffle.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    folder = create_folder(spark, path)
    texts = docs.select(sanitise_text())
    vocabulary, n_tokens, n_types = _count_words(texts, folder)

    shards = bucket_count(spark, n_tokens)
    widths = [1 + _CONTEXT_FIGURES] * (order - 1) + [1]
    tables = [
        _create_hash_map(spark, f"{folder}/order-{k}", shards, w)
        for k, w in enumerate(widths, 1)
    ]
    blocks = _emit_ngrams(texts, vocabulary, order, shards, max_mapped_bytes)
    for length, table in reversed(list(enumerate(tables, 1))):
        write_shard = partial(_write_ngram_shard, table, length)
        blocks = map_buckets(blocks, shards, length + table.width, write_shard, BLOCKS)
    materialise_and_free_shuffles(blocks).discard()

    counts_of_counts, totals = _compute_counts_of_counts(spark, tables)
    discounts = [
        estimate_discounts(*counts[1:5].tolist()) for counts in counts_of_counts
    ]
    empty_context = [
        totals[0].sum(),
        counts_of_counts[0, 1],
        counts_of_counts[0, 2],
        counts_of_counts[0, 3:].sum(),
    ]
    model = NgramModel(
        vocabulary, tables, discounts, [*map(int, empty_context)], n_tokens, n_types
    )
    model.save(spark, folder)
    return model


def estimate_discounts(*ngrams: int) -> list[float]:
    """Estimate one order's three discounts from the numbers of n-grams with counts 1 to 4."""
    if not all(ngrams):
        return FALLBACK_DISCOUNTS
    ratio = ngrams[0] / (ngrams[0] + 2 * ngrams[1])
    discounts = [k - (k + 1) * ratio * ngrams[k] / ngrams[k - 1] for k in (1, 2, 3)]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _create_hash_map(
    spark: SparkSession, prefix: str, shards: int, width: int
) -> ShardedHashMap:
    """Create a hash map in a uniquely named folder, since executors may fetch it by basename."""
    return ShardedHashMap(
        create_folder(spark, f"{prefix}-{uuid.uuid4().hex}"), shards, width
    )


def _count_words(texts: DataFrame, folder: str) -> tuple[ShardedHashMap, int, int]:
    """Build the vocabulary and return it with the total and distinct token counts."""
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = bucket_count(spark, total_bytes // _BYTES_PER_NEW_WORD)
    vocabulary = _create_hash_map(spark, f"{folder}/vocabulary", shards, 2)

    def emit_word_counts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            hashes, inverse_indices = distinct(split_tokens(batch["text"]).hashes)
            yield partition_into_blocks(
                hashes, shards, [hashes, np.bincount(inverse_indices)]
            )

    def write_vocabulary_shard(number: int, columns: Columns) -> pa.RecordBatch:
        hashes = columns[0].astype(np.uint64)
        (hashes,), (counts,) = _sum_by_key(hashes, [hashes], columns[1:])
        # Give frequent words small ids, which compress well, without a global sort.
        ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
        vocabulary.write_shard(
            number, hashes, [FIRST_WORD_ID + ranks * shards + number, counts]
        )
        return pa.record_batch({"tokens": [int(counts.sum())], "types": [len(counts)]})

    shard_counts = map_buckets(
        map_batches(texts, emit_word_counts, BLOCKS),
        shards,
        2,
        write_vocabulary_shard,
        "tokens LONG, types LONG",
    )
    stage = materialise_and_free_shuffles(
        shard_counts, tokens=F.sum("tokens"), types=F.sum("types")
    )
    stage.discard()
    return vocabulary, stage.metrics["tokens"], stage.metrics["types"]


def _emit_ngrams(
    texts: DataFrame,
    vocabulary: ShardedHashMap,
    order: int,
    shards: int,
    max_mapped_bytes: int,
) -> DataFrame:
    def count_ngrams(tokens: KnownTokens) -> pa.RecordBatch:
        stream = narrowed(tokens.stream)
        ngrams = [stream[tokens.places - lag] for lag in reversed(range(order))]
        columns = _pre_aggregate(ngrams, [np.ones(len(tokens.places), np.uint8)])
        return partition_into_blocks(hash_columns(*columns[:order]), shards, columns)

    def emit_from_texts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield count_ngrams(KnownTokens.of_texts(batch["text"], vocabulary, order))

    def emit_from_encoded_rows(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            yield count_ngrams(KnownTokens.of_row(row, vocabulary, order))

    if distribute_if_small(texts.sparkSession, [vocabulary], max_mapped_bytes):
        return map_batches(texts, emit_from_texts, BLOCKS)
    encoded = encode_batches(texts.withColumn("doc_id", F.lit(None)), vocabulary)
    return map_batches(encoded.rows, emit_from_encoded_rows, BLOCKS)


def _write_ngram_shard(
    table: ShardedHashMap, length: int, number: int, columns: Columns
) -> pa.RecordBatch:
    """Write one shard of n-grams and return their contributions to the next lower order."""
    ngrams, stats = _sum_by_key(
        hash_columns(*columns[:length]), columns[:length], columns[length:]
    )
    table.write_shard(number, hash_columns(*ngrams), stats)
    if length == 1:
        return partition_into_blocks(np.empty(0, np.uint64), table.shards, [])
    is_observed = stats[0] > 0  # A run of start tokens only occurs as a context.
    ngrams, count = [ids[is_observed] for ids in ngrams], stats[0][is_observed]
    *suffixes, continuation_counts = _pre_aggregate(
        ngrams[1:], [np.ones(len(count), np.uint8)]
    )
    contexts = _pre_aggregate(ngrams[:-1], [count, count == 1, count == 2, count >= 3])
    suffixes += [
        continuation_counts,
        *np.zeros((_CONTEXT_FIGURES, len(continuation_counts)), np.uint8),
    ]
    contexts.insert(length - 1, np.zeros(len(contexts[0]), np.uint8))
    lower_order = [
        np.concatenate(parts) for parts in zip(suffixes, contexts, strict=True)
    ]
    return partition_into_blocks(
        hash_columns(*lower_order[: length - 1]), table.shards, lower_order
    )


def _pre_aggregate(ngrams: Columns, figures: Columns) -> list[np.ndarray]:
    """Sum ``figures`` by n-gram within a task, sorting by the first id so it compresses well."""
    sort_keys = ngrams[0].astype(np.uint64) << 32 | hash_columns(*ngrams) >> 32
    ngrams, figures = _sum_by_key(sort_keys, ngrams, figures)
    return [*ngrams, *figures]


def _sum_by_key(
    sort_keys: np.ndarray, keys: Columns, figures: Columns
) -> tuple[Columns, Columns]:
    """Sort by ``sort_keys`` and sum ``figures`` over consecutive entries with equal ``keys``."""
    sort_indices = np.argsort(sort_keys)
    keys = [column[sort_indices] for column in keys]
    group_offsets = find_run_offsets(*keys)
    totals = [narrowed(sums(column[sort_indices], group_offsets)) for column in figures]
    return [column[group_offsets[:-1]] for column in keys], totals


def _compute_counts_of_counts(
    spark: SparkSession, tables: list[ShardedHashMap]
) -> np.ndarray:
    """Return the number of n-grams and their summed counts by order and count bin (5 means 5+)."""

    def read_histograms(batches: Batches) -> Batches:
        for shard in iter_rows(batches):
            for level, table in enumerate(tables):
                (count, *_), n_ngrams = table.histogram(shard["id"])
                levels = np.full_like(count, level)
                yield pa.record_batch(
                    {"level": levels, "count": count, "ngrams": n_ngrams}
                )

    schema = "level LONG, count LONG, ngrams LONG"
    grouped = map_batches(
        spark.range(tables[0].shards), read_histograms, schema
    ).groupBy("level", F.least("count", F.lit(5)))
    aggregated = grouped.agg(F.sum("ngrams"), F.sum(F.col("count") * F.col("ngrams")))
    stats = np.zeros((2, len(tables), 6), np.int64)
    for level, count, n_ngrams, total in aggregated.collect():
        stats[:, level, count] = n_ngrams, total
    return stats
