"""Read and write a tokenised corpus as compact binary shards, sorted by ascending ``doc_id``.

A dataset is a folder of shard files plus a Parquet table, ``manifest``, which is written last and
lists each shard with its offset in the global token stream. Shard layout (little-endian):

================  ===========================================================================
blocks            concatenated token ids of all documents, encoded by :mod:`castgraph.llm.pfor`
block index       int64: start offset of each block, then the end offset of the last block
document offsets  int64: token offset of each document, then the total token count
document ids      int64, then a null mask of one byte per document (1 means null)
footer            int64 number of blocks, int64 number of documents, ``CGPFOR01``
================  ===========================================================================
"""

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castgraph.llm import pfor
from castgraph.llm.arrays import to_binary_array, bounded_slices, lengths_to_offsets
from castgraph.llm.staging import materialise_and_free_shuffles
from castgraph.llm.texts import sanitise_text, slice_text_batches
from castgraph.llm.tokenization import ID_TYPE, DocumentEncoder
from castgraph.sources.filesystem import (
    create_file,
    qualify_path,
    create_folder,
    open_file,
)
from castgraph.tasks import Batches, map_batches, iter_rows

_MAGIC = b"CGPFOR01"
_FOOTER = struct.Struct("<qq8s")
_SHARDS_SCHEMA = "shard BIGINT, file STRING, n_documents BIGINT, n_tokens BIGINT"
_READ_BATCH_TOKENS = 1 << 21


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    percentile: float = pfor.DEFAULT_PERCENTILE,
) -> None:
    """Tokenise ``text`` and write one shard per ``doc_id`` range to the new folder ``path``.

    A null or empty text produces only the end token. Null ids sort first, ties on ``doc_id`` are
    broken by a hash of the text, and duplicate rows are kept. Empty input gives an empty manifest.
    """
    folder = create_folder(docs.sparkSession, path)

    def write_partition(batches: Batches) -> Batches:
        slices = slice_text_batches(batches)
        for shard_id, shard_batches in itertools.groupby(
            slices, lambda batch: batch["shard"][0].as_py()
        ):
            file_name = f"part-{shard_id:06d}.pfor"
            with create_file(f"{folder}/{file_name}") as stream:
                totals = _write_shard(stream, shard_batches, encoder, percentile)
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "file": file_name, **totals}]
            )

    sorted_docs = (
        docs.select("doc_id", sanitise_text(), F.xxhash64(sanitise_text()).alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(
            F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("shard")
        )
    )
    shards = materialise_and_free_shuffles(
        map_batches(sorted_docs, write_partition, _SHARDS_SCHEMA)
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.rows.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    shards.discard()


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    folder = qualify_path(spark, path)
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")

    def read_partition(batches: Batches) -> Batches:
        for shard in iter_rows(batches):
            with open_file(f"{folder}/{shard['file']}") as file:
                yield from TokenShard(file).documents(shard["start"])

    shards = manifest.repartition(max(manifest.count(), 1))
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return map_batches(shards, read_partition, schema)


class TokenShard:
    """Random-access shard reader that reads only the blocks containing the requested tokens."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        n_index_values = (n_blocks + 1) + (n_documents + 1) + n_documents
        index_size = 8 * n_index_values + n_documents
        index = file.read_at(index_size, footer_offset - index_size)
        self._block_starts, self.offsets, doc_ids = np.split(
            np.frombuffer(index, "<i8", n_index_values),
            [n_blocks + 1, n_index_values - n_documents],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_index_values)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in this shard."""
        start_block = start // pfor.BLOCK_SIZE
        stop_block = -(-stop // pfor.BLOCK_SIZE)
        block_offsets = self._block_starts[start_block : stop_block + 1]
        data = np.frombuffer(
            self._file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        return pfor.decode(data, block_offsets[:-1] - block_offsets[0])[
            start % pfor.BLOCK_SIZE :
        ][: stop - start]

    def documents(self, base_offset: int) -> Batches:
        """Yield all documents in batches bounded by token count."""
        for row_slice in bounded_slices(np.diff(self.offsets), _READ_BATCH_TOKENS):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[row_slice],
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        self.read(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


def _write_shard(
    stream: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    percentile: float,
) -> dict[str, int]:
    doc_id_chunks = []
    doc_lengths = []
    block_sizes = []

    def write_blocks(token_ids: np.ndarray) -> None:
        data, sizes = pfor.encode(token_ids, percentile)
        stream.write(data)
        block_sizes.append(sizes)

    pending_ids = np.empty(0, ID_TYPE)
    for batch in batches:
        token_ids, offsets = encoder(batch["text"])
        doc_id_chunks.append(
            pa.concat_arrays([batch["doc_id"]])
        )  # Copy so the texts can be freed.
        doc_lengths.append(np.diff(offsets))
        token_ids = np.concatenate([pending_ids, token_ids])
        full_blocks, pending_ids = np.split(
            token_ids, [len(token_ids) - len(token_ids) % pfor.BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(pending_ids)

    block_offsets, offsets = (
        lengths_to_offsets(np.concatenate(sizes))
        for sizes in (block_sizes, doc_lengths)
    )
    doc_ids = pa.concat_arrays(doc_id_chunks)
    index_values = np.concatenate(
        [block_offsets, offsets, doc_ids.fill_null(0).to_numpy()], dtype="<i8"
    )
    stream.write(
        index_values.tobytes()
        + doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()
    )
    stream.write(_FOOTER.pack(len(block_offsets) - 1, len(doc_ids), _MAGIC))
    return {"n_documents": len(doc_ids), "n_tokens": int(offsets[-1])}
