"""Shuffle large numbers of small entries, such as one per corpus word, in compressed blocks.

Spark's per-row overhead is several times the size of such an entry. Each task instead emits one row
per *bucket*, holding all its entries for that bucket as unsigned integer columns. The bucket count
scales with the data so that each bucket fits in a worker's memory.

With very many buckets, a batch would have only an entry or two for each, so a batch is split into
at most ``FAN_OUT`` blocks. Beyond that, each block covers a *span* of consecutive buckets, and an
additional shuffle merges the blocks of each span and subdivides them, as in a radix sort.
"""

import itertools
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.arrays import narrowed, find_run_offsets
from castgraph.operators.joins import shuffle_partitions
from castgraph.tasks import Batches, map_batches, iter_rows, ship_package

BLOCKS = "bucket INT, block BINARY"
BUCKET_ENTRIES = 1 << 20
FAN_OUT = 2048

Columns = Sequence[np.ndarray]

_LEAST_BUCKET_ENTRIES = 1 << 14
_HEADER = struct.Struct("<IB")


def bucket_count(spark: SparkSession, entries: int) -> int:
    """Choose a bucket count that bounds bucket size and, given enough data, uses all partitions."""
    parallelism = min(shuffle_partitions(spark), entries // _LEAST_BUCKET_ENTRIES)
    return max(parallelism, -(-entries // BUCKET_ENTRIES), 1)


def partition_into_blocks(
    keys: np.ndarray, num_buckets: int, columns: Columns
) -> pa.RecordBatch:
    """Build ``BLOCKS`` rows routing entries to bucket ``key % num_buckets``, preserving order."""
    return _split_by_span(
        keys % num_buckets, _plan_shuffle_spans(num_buckets)[0], columns
    )


def map_buckets(
    blocks: DataFrame,
    num_buckets: int,
    width: int,
    func: Callable[[int, Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``func`` with the ID and ``width`` columns of every bucket, including empty ones."""
    ship_package()

    def process_bucket(rows: pa.Table) -> pa.Table:
        decompressor = zstandard.ZstdDecompressor()
        parts = [
            _deserialise_block(block, decompressor)
            for block in rows["block"].drop_null().to_pylist()
        ]
        columns = [
            np.concatenate(part)
            for part in zip([np.empty(0, np.uint8)] * width, *parts)
        ]
        del parts
        return pa.table(func(rows["bucket"][0].as_py(), columns))

    spark = blocks.sparkSession
    for span, next_span in itertools.pairwise(_plan_shuffle_spans(num_buckets)):
        by_span = _repartition_spans(blocks, -(-num_buckets // span))
        blocks = map_batches(
            by_span, partial(_subdivide_blocks, span, next_span), BLOCKS
        )
    placeholder_rows = spark.range(num_buckets, numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    num_partitions = min(num_buckets, shuffle_partitions(spark))
    repartitioned = blocks.union(placeholder_rows).repartitionById(
        num_partitions, "bucket"
    )
    return repartitioned.groupBy("bucket").applyInArrow(process_bucket, schema)


def _plan_shuffle_spans(num_buckets: int) -> list[int]:
    """Return the buckets per block for each shuffle. Each span divides the previous, down to 1."""
    num_shuffles = next(n for n in itertools.count(1) if FAN_OUT**n >= num_buckets)
    fan_out = next(n for n in itertools.count(1) if n**num_shuffles >= num_buckets)
    return [fan_out**remaining for remaining in reversed(range(num_shuffles))]


def _split_by_span(
    targets: np.ndarray, span: int, columns: Columns, first_id: int = 0
) -> pa.RecordBatch:
    """Build one block per span, numbered from ``first_id``.

    If ``span > 1``, each entry's bucket offset within its span is appended as the last column.
    """
    if span > 1:
        targets, columns = targets // span, [*columns, targets % span]
    targets = narrowed(targets)
    order = np.argsort(targets, kind="stable")
    offsets = find_run_offsets(targets[order])
    planes = [_to_byte_planes(narrowed(column)[order]) for column in columns]
    compressor = zstandard.ZstdCompressor(level=1)
    bounds = itertools.pairwise(offsets.tolist())
    blocks = [_serialise_block(planes, slice(*rows), compressor) for rows in bounds]
    span_ids = first_id + targets[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch({"bucket": span_ids, "block": pa.array(blocks, pa.binary())})


def _repartition_spans(blocks: DataFrame, num_spans: int) -> DataFrame:
    """Repartition by span, salting the key to use all shuffle partitions.

    The salt comes from the source partition ID rather than the block's bytes, which can differ when
    a task is retried. This sends each entry to the same partition on every attempt.
    """
    num_partitions = shuffle_partitions(blocks.sparkSession)
    num_salts = -(-num_partitions // num_spans)
    partition_id = (
        F.col("bucket") * num_salts + F.spark_partition_id() % num_salts
    ) % num_partitions
    repartitioned = blocks.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return repartitioned.drop("task").sortWithinPartitions("bucket")


def _subdivide_blocks(span: int, finer: int, batches: Batches) -> Batches:
    for span_id, rows in itertools.groupby(
        iter_rows(batches), lambda row: row["bucket"]
    ):
        for *columns, bucket_offsets in _merge_blocks(row["block"] for row in rows):
            yield _split_by_span(
                bucket_offsets.astype(np.uint32),
                finer,
                columns,
                span_id * (span // finer),
            )


def _merge_blocks(blocks: Iterator[bytes]) -> Iterator[Columns]:
    """Deserialise the blocks and yield their entries in chunks of about ``BUCKET_ENTRIES``."""
    decompressor = zstandard.ZstdDecompressor()
    parts, num_entries = [], 0
    for block in blocks:
        parts.append(_deserialise_block(block, decompressor))
        num_entries += len(parts[-1][0])
        if num_entries >= BUCKET_ENTRIES:
            yield [np.concatenate(part) for part in zip(*parts)]
            parts, num_entries = [], 0
    if parts:
        yield [np.concatenate(part) for part in zip(*parts)]


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    """Split integers narrower than 64 bits into one row per byte position.

    High bytes compress much better when stored separately from low bytes.
    """
    if column.itemsize == 8:
        return column[None]
    return np.ascontiguousarray(column.view(np.uint8).reshape(-1, column.itemsize).T)


def _serialise_block(
    columns: list[np.ndarray], rows: slice, compressor: zstandard.ZstdCompressor
) -> bytes:
    item_sizes = bytes(len(planes) * planes.itemsize for planes in columns)
    parts = [_HEADER.pack(rows.stop - rows.start, len(columns)), item_sizes]
    stream = compressor.compressobj(size=(rows.stop - rows.start) * sum(item_sizes))
    for plane in itertools.chain(*columns):
        parts += [
            stream.compress(plane[rows]),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def _deserialise_block(
    block: bytes, decompressor: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    num_entries, width = _HEADER.unpack_from(block)
    payload_start = _HEADER.size + width
    data = np.frombuffer(decompressor.decompress(block[payload_start:]), np.uint8)
    columns = []
    for item_size in block[_HEADER.size : payload_start]:
        column_bytes = data[: item_size * num_entries]
        data = data[item_size * num_entries :]
        if item_size < 8:
            column_bytes = np.stack(
                column_bytes.reshape(item_size, num_entries), axis=1
            ).ravel()
        columns.append(column_bytes.view(f"u{item_size}"))
    return columns
