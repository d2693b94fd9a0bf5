"""Parse and serialise WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

PAGE_ID_FIELD = "Page-ID"
BLANK_LINE = b"\r\n\r\n"

_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_FIELD_LINES_PATTERN = rb"WARC/1\.[01]\r\n((?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)*+)"
_HEADER_PATTERN = re.compile(_FIELD_LINES_PATTERN + rb"\r\n")
_PARTIAL_HEADER_PATTERN = re.compile(_FIELD_LINES_PATTERN + rb"[^\n]*+|[^\n]{,9}")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})[ \t]*\r$", re.I | re.MULTILINE
)
_FIELD_PATTERN = re.compile(r"^([^\s:]+):(.*)\r$", re.MULTILINE)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A record's raw ``header``, content ``block`` and next record offset (``successor``)."""

    header: bytes
    block: bytes
    successor: int

    @property
    def fields(self) -> dict[str, str]:
        """Header values keyed by lowercase field name."""
        unfolded = _LINE_FOLD_PATTERN.sub(" ", self.header.decode(errors="replace"))
        return {
            name.lower(): value.strip()
            for name, value in _FIELD_PATTERN.findall(unfolded)
        }


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialise a record, omitting None fields, and compress it unless ``gzip_level`` is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def base32(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


class ArchiveSplit:
    """Reader for the byte range ``[start, stop)`` of an archive. Records may extend past ``stop``."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self._file = file
        self._start = start
        self._stop = stop
        self._size = file.size()
        self._compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._buffer = file.read_at(stop - start + _READ_CHUNK_BYTES, start)

    def magic_offsets(self) -> Iterator[int]:
        """Yield the offset of every magic byte match in the split, including inside payloads."""
        magic = _GZIP_MAGIC if self._compressed else _MAGIC
        position = -1
        while (
            0
            <= (position := self._buffer.find(magic, position + 1))
            < self._stop - self._start
        ):
            yield self._start + position

    def record_at(self, offset: int, with_block: bool) -> Record | None:
        """Parse the record at ``offset``, or return None if there is no well-formed record there.

        The content block is retained only if ``with_block`` is true.
        """
        try:
            return (self._member_at if self._compressed else self._plain_at)(
                offset, with_block
            )
        except (zlib.error, EOFError):
            return None

    def _plain_at(self, offset: int, with_block: bool) -> Record | None:
        if not (parsed_header := _read_header(self._chunks(offset))):
            return None
        header, content_length, _ = parsed_header
        block_start = offset + header.end()
        if self._read(block_start + content_length, len(BLANK_LINE)) != BLANK_LINE:
            return None
        block = self._read(block_start, content_length) if with_block else b""
        return Record(header[1], block, block_start + content_length + len(BLANK_LINE))

    def _member_at(self, offset: int, with_block: bool) -> Record | None:
        decompressor, next_offset = zlib.decompressobj(_GZIP_WBITS), offset

        def decompress_chunks() -> Iterator[bytes]:
            nonlocal next_offset
            for compressed_chunk in self._chunks(offset):
                yield decompressor.decompress(compressed_chunk)
                next_offset += len(compressed_chunk) - len(decompressor.unused_data)
                if decompressor.eof:
                    return
            raise EOFError

        chunks = decompress_chunks()
        if not (parsed_header := _read_header(chunks)):
            return None
        header, content_length, remainder = parsed_header
        block_chunks, bytes_read = [remainder], len(remainder)
        for chunk in chunks:
            bytes_read += len(chunk)
            if with_block:
                block_chunks.append(chunk)
        if bytes_read != content_length + len(BLANK_LINE):
            return None
        return Record(
            header[1],
            b"".join(block_chunks)[:content_length] if with_block else b"",
            next_offset,
        )

    def _chunks(self, offset: int) -> Iterator[bytes]:
        return (
            self._read(position, _READ_CHUNK_BYTES)
            for position in range(offset, self._size, _READ_CHUNK_BYTES)
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if (position := offset - self._start) + length <= len(self._buffer):
            return self._buffer[position : position + length]
        return self._file.read_at(length, offset)


def _read_header(chunks: Iterator[bytes]) -> tuple[re.Match[bytes], int, bytes] | None:
    """Return the leading header match, content length and leftover bytes, or None if invalid."""
    data = b""
    for chunk in chunks:
        data += chunk
        if not _PARTIAL_HEADER_PATTERN.fullmatch(data):
            break
    if (header := _HEADER_PATTERN.match(data)) and (
        length_match := _CONTENT_LENGTH_PATTERN.search(header[1])
    ):
        return header, int(length_match[1]), data[header.end() :]
    return None
