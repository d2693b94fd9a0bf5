"""Readers for credit list files, which contain multi-line text records separated by blank lines.

Spark lists the files and distributes their byte ranges to tasks, which split them into records.
Spark's built-in text source is unsuitable: it misaligns delimiters when an input split starts
inside a run of three or more line feeds.
"""

import re
from collections.abc import Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castgraph.sources.filesystem import glob_paths, open_file
from castgraph.tasks import Batches, map_batches

RECORD_DELIMITER = "\n\n"
UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

SPLIT_BYTES_SETTING = "spark.castgraph.listSplitBytes"
DEFAULT_SPLIT_BYTES = 16 << 20

_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
_PEEK_BYTES = 1 << 16
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def scan_records(
    spark: SparkSession,
    path: str,
    delimiter: str = RECORD_DELIMITER,
    encoding: str = UTF_8,
) -> DataFrame:
    """Read a file, folder or glob into one row per record, with ``record_text`` and ``file_name``.

    Delimiters are matched left to right, regardless of how a large uncompressed file is split
    across tasks. One leading byte-order mark is stripped. Compressed files are decompressed on
    read, and a corrupt archive fails the job. Partition folders (``key=value``) add a column;
    files under ``text_encoding=ISO-8859-1`` are decoded as Latin-1, overriding ``encoding``.

    List files whose names start with ``_`` or ``.`` are rejected because Spark would skip them.
    """
    return _decode_records(scan_raw_records(spark, path, delimiter), encoding)


def scan_raw_records(
    spark: SparkSession, path: str, delimiter: str = RECORD_DELIMITER, filler: str = ""
) -> DataFrame:
    """Read like :func:`scan_records`, returning binary ``record``, ``file_name`` and ``path``.

    Any characters in ``filler`` may appear between the characters of the delimiter.
    """
    _reject_hidden_list_files(spark, path)
    files = spark.read.format("binaryFile").load(path)
    partition_depth = len(files.columns) - len(_BINARY_FILE_SCHEMA.split(","))
    for depth in range(partition_depth + 1):
        _reject_hidden_list_files(
            spark, path + "/*=*" * depth + "/[_.]*.list{,.gz,.bz2,.zst}"
        )
    records = _split_files(files, delimiter, filler)
    return (
        _repartition_evenly(records)
        if any(map(_detect_codec, files.inputFiles()))
        else records
    )


def stream_records(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    delimiter: str = RECORD_DELIMITER,
    encoding: str = UTF_8,
) -> DataFrame:
    """Stream the same rows as :func:`scan_records` from files as they arrive in ``folder``.

    Names starting with ``_`` or ``.`` are ignored, so upload with either prefix and then rename.
    """
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", files_per_batch
    )
    files = reader.schema(_BINARY_FILE_SCHEMA).load(folder)
    return _decode_records(
        _repartition_evenly(_split_files(files, delimiter)), encoding
    )


def decode_bytes(raw_bytes: Column, encoding: str) -> Column:
    """Decode a binary column to text. Invalid UTF-8 sequences are replaced with U+FFFD."""
    if encoding.upper() == UTF_8:
        return F.make_valid_utf8(raw_bytes.cast("string"))
    return F.decode(raw_bytes, encoding)


def _decode_records(records: DataFrame, encoding: str) -> DataFrame:
    text = decode_bytes(F.col("record"), encoding)
    if "text_encoding" in records.columns:
        is_latin_1 = F.col("text_encoding") == LATIN_1
        text = F.when(is_latin_1, decode_bytes(F.col("record"), LATIN_1)).otherwise(
            text
        )
    return records.withColumn("record_text", text).drop("record", "path")


def _reject_hidden_list_files(spark: SparkSession, pattern: str) -> None:
    for path in map(PurePosixPath, glob_paths(spark, pattern)):
        name = path.stem if _detect_codec(path.name) else path.name
        if name.startswith(("_", ".")) and name.endswith(".list"):
            raise ValueError(f"Spark would skip {path}; rename it or move it away.")


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition evenly so an archive decompressed by one task can be cleaned in parallel."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _split_files(files: DataFrame, delimiter: str, filler: str = "") -> DataFrame:
    if not delimiter:
        raise ValueError("The record delimiter must not be empty.")
    split_bytes = int(
        files.sparkSession.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES))
    )
    is_compressed = F.regexp_extract("path", r"\.[^./]*\z", 0).isin(*_CODECS)
    max_offset = F.when(is_compressed, 0).otherwise(F.col("length") - 1)
    splits = (
        files.where("length > 0")
        .withColumn("file_name", F.substring_index("path", "/", -1))
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), max_offset, F.lit(split_bytes)))
        )
        .drop("modificationTime", "length", "content")
    )
    splitter = RecordSplitter(delimiter.encode(), filler.encode())

    def read_splits(batches: Batches) -> Batches:
        for batch in batches:
            split_starts = zip(batch["path"].to_pylist(), batch["_start"].to_pylist())
            for row_index, (path, start) in enumerate(split_starts):
                for records in splitter.read(path, start, start + split_bytes):
                    split_metadata = batch.take(pa.repeat(row_index, len(records)))
                    yield split_metadata.append_column(
                        "record", pa.array(records, pa.binary())
                    )

    schema = StructType(list(splits.schema)).add("record", "binary")
    return map_batches(_repartition_evenly(splits), read_splits, schema).drop("_start")


class RecordSplitter:
    """Splits a file's byte ranges into records, assigning each record to exactly one range."""

    def __init__(
        self, delimiter: bytes, filler: bytes, chunk_bytes: int = 8 << 20
    ) -> None:
        self._chunk_bytes = chunk_bytes
        filler_re = b"[%s]*" % re.escape(filler) if filler else b""
        self._pattern = re.compile(
            filler_re.join(re.escape(bytes([byte])) for byte in delimiter)
        )
        self._own_bytes = delimiter + filler

    def read(self, path: str, start: int, stop: int) -> Iterator[list[bytes]]:
        """Yield batches of records for a byte range, reading in chunks of bounded size."""
        with open_file(path) as file:
            if codec := _detect_codec(path):
                stream = pa.CompressedInputStream(file, codec)
            else:
                begin = self._record_start(file, start)
                end = self._record_start(file, stop)
                stream = file.get_stream(begin, end - begin)
            bom = BYTE_ORDER_MARK.encode()
            remainder = b"" if start else stream.read(len(bom)).removeprefix(bom)
            while chunk := stream.read(self._chunk_bytes):
                *records, remainder = self._pattern.split(remainder + chunk)
                yield records
            *records, remainder = self._pattern.split(remainder)
            yield records + [remainder] if remainder else records

    def _record_start(self, file: pa.NativeFile, offset: int) -> int:
        """Return the record boundary between the range starting at ``offset`` and the previous one.

        Delimiter alignment is unambiguous only after a byte that cannot be part of a delimiter.
        """
        if not 0 < offset < file.size():
            return min(offset, file.size())
        stream = file.get_stream(offset, file.size() - offset)
        is_aligned = False
        buffer = b""
        while chunk := stream.read(min(self._chunk_bytes, _PEEK_BYTES)):
            offset += len(chunk)
            buffer += chunk if is_aligned else chunk.lstrip(self._own_bytes)
            if match := self._pattern.search(buffer):
                return offset - len(buffer) + match.end()
            is_aligned = is_aligned or bool(buffer)
            buffer = buffer[len(buffer.rstrip(self._own_bytes)) :]
        return offset


def _detect_codec(path: str) -> str | None:
    return _CODECS.get(PurePosixPath(path).suffix)
