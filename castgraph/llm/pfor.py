"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128. Each block can be decoded independently and consists of:

====================  ============================================================================
header                block minimum (4 bytes), ``width``, exception count, bytes per exception
low bits              of each value minus the minimum: ``width`` planes of 128 bits, lowest first
exception positions   one byte per exception (an outlier that needs more than ``width`` bits)
exception values      the remaining high bits of each exception
====================  ============================================================================

All fields are little-endian.
"""

import math

import numpy as np

BLOCK_SIZE = 128
DEFAULT_PERCENTILE = 90

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("outliers", "u1"), ("high_bytes", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = DEFAULT_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the size of each block.

    A final partial block is padded with its last value. Each block uses the smallest bit width
    that fits ``percentile`` per cent of its values.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate([values, padding], dtype="<u4").reshape(-1, BLOCK_SIZE)
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    headers["width"] = _bit_length(np.sort(deltas, axis=1)[:, rank])
    high_bits = deltas >> headers["width"][:, None]
    exception_indices = np.flatnonzero(high_bits)
    headers["outliers"] = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    high_bytes = high_bits.ravel()[exception_indices].view(np.uint8).reshape(-1, 4)
    sections = (
        headers.view(np.uint8),
        _to_bit_planes(deltas, headers["width"]),
        exception_indices % BLOCK_SIZE,
        high_bytes[_high_bytes_mask(headers)],
    )
    sizes = _section_sizes(headers)
    section_ids = _byte_section_ids(sizes)
    data = np.empty(len(section_ids), np.uint8)
    for section_id, section in enumerate(sections):
        data[section_ids == section_id] = section
    return data, sizes.sum(axis=1)


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that start at ``block_offsets`` and span all of ``data``."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    section_ids = _byte_section_ids(_section_sizes(headers))
    planes, positions, exception_bytes = (
        data[section_ids == section_id] for section_id in (1, 2, 3)
    )
    deltas = _from_bit_planes(planes, headers["width"])
    high_bytes = np.zeros((len(positions), 4), np.uint8)
    high_bytes[_high_bytes_mask(headers)] = exception_bytes
    block_indices = np.repeat(np.arange(len(headers)), headers["outliers"])
    deltas[block_indices, positions] |= (
        high_bytes.ravel().view("<u4") << headers["width"][block_indices]
    )
    deltas += headers["base"][:, None]
    return deltas.ravel()


def _to_bit_planes(deltas: np.ndarray, widths: np.ndarray) -> np.ndarray:
    max_width = int(widths.max(initial=0))
    planes = np.empty((len(deltas), max_width, _PLANE_BYTES), np.uint8)
    for shift in range(0, max_width, 8):
        byte = (deltas >> shift).astype(np.uint8)
        for bit in range(shift, min(shift + 8, max_width)):
            packed = np.packbits(byte & (1 << bit - shift), bitorder="little")
            planes[:, bit] = packed.reshape(-1, _PLANE_BYTES)
    return planes[np.arange(max_width) < widths[:, None]].ravel()


def _from_bit_planes(packed: np.ndarray, widths: np.ndarray) -> np.ndarray:
    max_width = int(widths.max(initial=0))
    planes = np.zeros((len(widths), max_width, _PLANE_BYTES), np.uint8)
    planes[np.arange(max_width) < widths[:, None]] = packed.reshape(-1, _PLANE_BYTES)
    deltas = np.zeros(len(widths) * BLOCK_SIZE, "<u4")
    for shift in range(0, max_width, 8):
        byte = np.zeros(len(deltas), np.uint8)
        for bit in range(shift, min(shift + 8, max_width)):
            byte += np.unpackbits(planes[:, bit], bitorder="little") * np.uint8(
                1 << bit - shift
            )
        deltas.view(np.uint8)[shift // 8 :: 4] = byte
    return deltas.reshape(-1, BLOCK_SIZE)


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    width, n_exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    header_sizes = np.full(len(headers), _HEADER_DTYPE.itemsize)
    return np.column_stack(
        [header_sizes, width * _PLANE_BYTES, n_exceptions, n_exceptions * high_bytes]
    )


def _byte_section_ids(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.tile(np.arange(4, dtype=np.uint8), len(sizes)), sizes.ravel())


def _high_bytes_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(4) < np.repeat(headers["high_bytes"], headers["outliers"])[:, None]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
