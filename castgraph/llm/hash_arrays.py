"""A read-only map from 64-bit hashes to rows of counts, as sorted arrays that workers memory-map.

Each shard is one file of NumPy arrays. Its hashes are sorted; their leading bits index a directory
with one slot per 8 to 16 hashes, and only the next 32 bits are stored. The false positive rate is
therefore about one in 400 million lookups, regardless of the size of the map. Most rows of counts
are duplicates, so they are dictionary-encoded: each hash stores only an index into a palette of
distinct rows, as one byte for the most frequent rows and in an overflow list for the rest.
"""

import itertools
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from castgraph.llm.arrays import (
    bisect,
    hash_columns,
    distinct,
    narrowed,
    lengths_to_offsets,
    find_run_offsets,
)
from castgraph.llm.blocks import Columns
from castgraph.sources.filesystem import (
    create_file,
    resolve_hadoop_path,
    to_local_path,
    open_file,
)

MAX_MAPPED_BYTES = 8 << 30

_MAX_MAPPED_SHARDS = 16_384
_OVERFLOW_CODE = 255


class _Shard(NamedTuple):
    palette: np.ndarray
    directory: np.ndarray
    remainders: np.ndarray
    rare_places: np.ndarray
    rare_codes: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class ShardedHashMap:
    """A map stored in ``folder``, with ``width`` counts per hash, sharded by ``hash % shards``."""

    folder: str
    shards: int
    width: int

    def write_shard(self, number: int, hashes: np.ndarray, counts: Columns) -> None:
        """Write one shard from its sorted, distinct hashes and their count columns."""
        row_hashes, codes = distinct(hash_columns(*map(narrowed, counts)))
        codes = np.argsort(np.argsort(-np.bincount(codes), kind="stable"))[codes]
        palette = np.empty((self.width, len(row_hashes)), np.int64)
        for palette_column, column in zip(palette, counts, strict=True):
            palette_column[codes] = column
        overflow_indices = np.flatnonzero(codes >= _OVERFLOW_CODE)
        prefix_bits = max(len(hashes).bit_length() - 4, 1)
        slots, remainders = _split_hashes(hashes, prefix_bits)
        directory = lengths_to_offsets(np.bincount(slots, minlength=1 << prefix_bits))
        # Write wider dtypes first to keep every array aligned.
        shard = _Shard(
            palette if palette.max(initial=0) >> 32 else palette.astype(np.uint32),
            *(
                array.astype(np.uint32)
                for array in (
                    directory,
                    remainders,
                    overflow_indices,
                    codes[overflow_indices],
                )
            ),
            np.minimum(codes, _OVERFLOW_CODE).astype(np.uint8),
        )
        with create_file(f"{self.folder}/{_shard_file_name(number)}") as stream:
            for array in shard:
                npy.write_array(stream, array, version=(1, 0))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count columns for ``hashes``, with zeros for missing hashes.

        This opens all shards, so use it only on maps accepted by :func:`distribute_if_small`.
        """
        shard_ids = narrowed(hashes % self.shards)
        order = np.argsort(shard_ids, kind="stable")
        hashes = hashes[order]
        shard_ids = shard_ids[order]
        counts = np.zeros((self.width, len(hashes)), np.int64)
        for start, stop in itertools.pairwise(find_run_offsets(shard_ids)):
            shard = _get_cached_shard(self.folder, int(shard_ids[start]))
            counts[:, start:stop] = _search(shard, hashes[start:stop])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return counts.take(inverse_order, axis=1)

    def look_up_repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Like :meth:`look_up`, but faster when ``hashes`` contains many duplicates."""
        hashes, inverse_indices = distinct(hashes)
        return self.look_up(hashes).take(inverse_indices, axis=1)

    def look_up_in(self, number: int, hashes: np.ndarray) -> np.ndarray:
        """Like :meth:`look_up`, but for hashes in a single shard. Works on maps of any size."""
        return _search(_open_shard(self.folder, number), hashes)

    def histogram(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows of counts, as columns, and the number of hashes per row."""
        shard = _open_shard(self.folder, number)
        codes = np.concatenate(
            [shard.codes[shard.codes < _OVERFLOW_CODE], shard.rare_codes]
        )
        return shard.palette.astype(np.int64), np.bincount(codes)


def distribute_if_small(
    spark: SparkSession, maps: Sequence[ShardedHashMap], max_bytes: int
) -> bool:
    """Return whether the maps are small enough for every worker to memory-map all of them.

    If so, maps that are not on a mounted filesystem are copied to the workers.
    """
    locations = (resolve_hadoop_path(spark, hash_map.folder) for hash_map in maps)
    total_bytes = sum(
        filesystem.getContentSummary(folder).getLength()
        for filesystem, folder in locations
    )
    if (
        total_bytes > max_bytes
        or sum(hash_map.shards for hash_map in maps) > _MAX_MAPPED_SHARDS
    ):
        return False
    for hash_map in maps:
        if not to_local_path(hash_map.folder):
            spark.sparkContext.addFile(hash_map.folder, recursive=True)
    return True


def _search(shard: _Shard, hashes: np.ndarray) -> np.ndarray:
    if not len(shard.codes):
        return np.zeros((len(shard.palette), len(hashes)), shard.palette.dtype)
    slots, query_remainders = _split_hashes(
        hashes, (len(shard.directory) - 1).bit_length() - 1
    )
    low, high = (shard.directory[slots + offset].astype(np.intp) for offset in (0, 1))
    positions = bisect(
        low,
        high,
        lambda mid: shard.remainders.take(mid, mode="clip") < query_remainders,
    )
    found = (positions < high) & (
        shard.remainders.take(positions, mode="clip") == query_remainders
    )
    codes = shard.codes.take(positions, mode="clip").astype(np.intp)
    overflow = np.flatnonzero(found & (codes == _OVERFLOW_CODE))
    codes[overflow] = shard.rare_codes[
        shard.rare_places.searchsorted(positions[overflow].astype(np.uint32))
    ]
    return shard.palette.take(codes, axis=1) * found


def _split_hashes(
    hashes: np.ndarray, prefix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 64 - prefix_bits).astype(np.intp), (
        hashes >> 32 - prefix_bits
    ).astype(np.uint32)


def _shard_file_name(number: int) -> str:
    return f"shard-{number:06d}.bin"


@lru_cache(maxsize=_MAX_MAPPED_SHARDS)
def _get_cached_shard(folder: str, number: int) -> _Shard:
    if not to_local_path(folder):
        folder = f"file:{SparkFiles.get(os.path.basename(folder))}"
    return _open_shard(folder, number)


def _open_shard(folder: str, number: int) -> _Shard:
    """Memory-map a shard, or read it into memory if its filesystem does not support mapping."""
    uri = f"{folder}/{_shard_file_name(number)}"
    local_path = to_local_path(uri)
    arrays = []
    with pa.memory_map(local_path) if local_path else open_file(uri) as file:
        for _ in _Shard._fields:
            npy.read_magic(file)
            shape, _, dtype = npy.read_array_header_1_0(file)
            buffer = file.read_buffer(math.prod(shape) * dtype.itemsize)
            arrays.append(np.frombuffer(buffer, dtype).reshape(shape))
    return _Shard(*arrays)
