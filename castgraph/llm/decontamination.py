"""Detect and remove training documents that contain benchmark text.

The corpus is read in shards of whole documents. A suffix array is built for each shard, every
suffix of every benchmark item is looked up by binary search, and each hit is extended to the
longest exact match. The corpus is read once and never shuffled, so duplicates and frequent passages
add no overhead. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Callable
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.arrays import to_list_array, to_struct_array, sums
from castgraph.llm.suffix_array import SuffixArray
from castgraph.llm.texts import SLICE_BYTES, sanitise_text, slice_text_batches, text_udf
from castgraph.llm.words import build_translation_table, split_words
from castgraph.sources.filesystem import open_file
from castgraph.tasks import Batches
from castgraph.workspace import stage

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 32 << 20

_ALPHABET = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_MATCH_TYPE = (
    "STRUCT<start: BIGINT, length: BIGINT, item_id: STRING, item_start: BIGINT>"
)
_CONTAMINATION_SCHEMA = f"n_words BIGINT, n_hit BIGINT, matches ARRAY<{_MATCH_TYPE}>"
_EMPTY_ITEMS_BATCH = pa.record_batch(
    {"item_id": pa.array([], "string"), "text": pa.array([], "string")}
)
_ROW_OVERHEAD_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SLICE_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the overlap between each document and the benchmark items ``(item_id, text)``.

    A match is at least ``window`` consecutive words of an item, or all words of a shorter item.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match),
    ``item_ids`` (distinct, as sorted strings) and ``matches``. Each match has a ``start`` and
    ``length`` in words, an ``item_id`` and an ``item_start``.

    Null and empty texts in either input have no words and never match. An item with a null id still
    matches, but is omitted from ``item_ids``; duplicate items count once. Null and duplicate
    ``doc_id`` values are preserved. A benchmark larger than ``max_broadcast_bytes`` is not
    broadcast: tasks stream it in batches from the shared folder.
    """
    contamination = _build_contamination_column(
        benchmark, window, shard_bytes, max_broadcast_bytes
    )
    annotated_df = docs.select("doc_id", contamination.alias("found"))
    item_ids = F.array_sort(F.array_distinct(F.array_compact("found.matches.item_id")))
    return annotated_df.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        item_ids.alias("item_ids"),
        "found.matches",
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SLICE_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`find_contamination` finds no match."""
    return docs.where(
        _build_contamination_column(
            benchmark, window, shard_bytes, max_broadcast_bytes
        )["n_hit"]
        == 0
    )


def _build_contamination_column(
    benchmark: DataFrame, window: int, shard_bytes: int, max_broadcast_bytes: int
) -> Column:
    if window < 1:
        raise ValueError("window must be positive")
    read_items = _distribute_benchmark(benchmark, max_broadcast_bytes)
    search_udf = text_udf(
        lambda texts: _search(texts, read_items(), window),
        _CONTAMINATION_SCHEMA,
        shard_bytes,
    )
    return search_udf(sanitise_text())


def _distribute_benchmark(
    benchmark: DataFrame, max_broadcast_bytes: int
) -> Callable[[], Batches]:
    """Broadcast or stage the benchmark and return a function that reads all items from any task."""
    distinct_df = benchmark.select(
        F.col("item_id").cast("string"), sanitise_text()
    ).distinct()
    row_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + _ROW_OVERHEAD_BYTES
    staged_items = stage(distinct_df, bytes=F.sum(row_bytes))
    if (staged_items.metrics["bytes"] or 0) <= max_broadcast_bytes:
        table = staged_items.rows.toArrow().combine_chunks()
        broadcast_table = benchmark.sparkSession.sparkContext.broadcast(table)
        staged_items.discard()
        return lambda: iter(broadcast_table.value.to_batches())
    paths = [unquote(path) for path in staged_items.rows.inputFiles()]

    def stream_items() -> Batches:
        for path in paths:
            with open_file(path) as file:
                yield from pq.ParquetFile(file).iter_batches(4096, use_threads=False)

    return stream_items


def _search(texts: pa.Array, items: Batches, window: int) -> pa.Array:
    words = split_words(texts, _ALPHABET)
    index = SuffixArray(words)
    match_batches = [
        _match_block(index, batch, window) for batch in slice_text_batches(items)
    ]
    matches = pa.concat_batches(
        match_batches or [_match_block(index, _EMPTY_ITEMS_BATCH, window)]
    )
    matches = matches.sort_by([(name, "ascending") for name in matches.column_names])
    doc_indices, starts, lengths = (
        matches[name].to_numpy() for name in ("doc", "start", "length")
    )

    shard_starts = words.offsets[doc_indices] + starts
    size = len(words.hashes) + 1
    coverage_deltas = np.bincount(shard_starts, minlength=size) - np.bincount(
        shard_starts + lengths, minlength=size
    )
    match_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return to_struct_array(
        n_words=words.counts,
        n_hit=sums(np.cumsum(coverage_deltas[:-1]) > 0, words.offsets),
        matches=to_list_array(
            matches.drop_columns("doc").to_struct_array(), match_offsets
        ),
    )


def _match_block(
    index: SuffixArray, items: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    matches = index.longest_matches(split_words(items["text"], _ALPHABET), window)
    return pa.record_batch(
        {
            "doc": matches.text,
            "start": matches.text_start,
            "length": matches.length,
            "item_id": items["item_id"].take(matches.query),
            "item_start": matches.query_start,
        }
    )
