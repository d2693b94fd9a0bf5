"""Lookups in a map too large to replicate to every worker, by shuffling hashes to their shards.

A *batches* table has a unique ``batch`` id and columns that each hold an array serialised as bytes.
"""

import itertools
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from castgraph.llm.arrays import mix64, find_run_offsets
from castgraph.llm.blocks import BLOCKS, Columns, map_buckets, partition_into_blocks
from castgraph.llm.hash_arrays import ShardedHashMap
from castgraph.tasks import Batches, map_batches, iter_rows
from castgraph.workspace import Stage

_LOOKUP_RESULT_SCHEMA = pa.schema({"batch": pa.int64(), "counts": pa.binary()})


def look_up_by_shuffle(
    batches: Stage,
    hash_map: ShardedHashMap,
    get_hashes: Callable[[dict[str, Any]], np.ndarray],
) -> DataFrame:
    """Return the ``counts`` for the hashes of each ``batch``, to be read with :func:`decode_counts`.

    Every batch must request at least one hash. Each task opens only the shards assigned to it.
    """
    num_buckets = max(batches.count, 1)

    def build_requests(record_batches: Batches) -> Batches:
        for row in iter_rows(record_batches):
            hashes = get_hashes(row)
            batch_ids = np.full(len(hashes), row["batch"], np.uint64)
            yield partition_into_blocks(
                hashes, hash_map.shards, [hashes, batch_ids, np.arange(len(hashes))]
            )

    def look_up_in_shard(shard_id: int, columns: Columns) -> pa.RecordBatch:
        hashes, batch_ids, positions = (column.astype(np.uint64) for column in columns)
        return partition_into_blocks(
            mix64(batch_ids),
            num_buckets,
            [batch_ids, positions, *hash_map.look_up_in(shard_id, hashes)],
        )

    requests = map_batches(batches.rows, build_requests, BLOCKS)
    results = map_buckets(requests, hash_map.shards, 3, look_up_in_shard, BLOCKS)
    ordered_results = map_buckets(
        results,
        num_buckets,
        2 + hash_map.width,
        _restore_lookup_order,
        "batch LONG, counts BINARY",
    )
    # Force a sort-merge join: Spark would broadcast based on the compressed size, but the rows are
    # far larger in memory.
    return ordered_results.hint("merge")


def decode_counts(encoded: bytes, hash_map: ShardedHashMap) -> np.ndarray:
    """Decode one batch's counts into the format returned by :meth:`ShardedHashMap.look_up`."""
    return np.frombuffer(encoded, np.int64).reshape(hash_map.width, -1)


def _restore_lookup_order(_: int, columns: Columns) -> pa.RecordBatch:
    batch_ids, positions, *counts = columns
    order = np.lexsort([positions, batch_ids])
    batch_ids, counts = batch_ids[order], np.array(
        [column[order] for column in counts], np.int64
    )
    rows = [
        {"batch": int(batch_ids[start]), "counts": counts[:, start:stop].tobytes()}
        for start, stop in itertools.pairwise(find_run_offsets(batch_ids))
    ]
    return pa.RecordBatch.from_pylist(rows, _LOOKUP_RESULT_SCHEMA)
