"""Variable-length (varint) encoding of non-negative integer sequences, using seven bits per byte.

Frequency-ranked word ids average under two bytes each in this encoding, compared with eight or more
for a shuffled row or array element.
"""

import numpy as np
import pyarrow as pa

from feedledger.llm.words import flatten_bytes, counts_to_offsets


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each ``values[offsets[i]:offsets[i + 1]]`` as one binary value. A varint's last byte is below 128."""
    byte_counts = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << shift
    byte_offsets = counts_to_offsets(byte_counts)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[1:] - 1
    continuation_bit = 0
    while len(values):
        data[positions] = values.astype(np.uint8) & 0x7F | continuation_bit
        remaining = np.flatnonzero(values > 0x7F)
        values = values[remaining] >> 7
        positions = positions[remaining] - 1
        continuation_bit = 0x80
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` back into ``values`` and ``offsets``."""
    data, byte_offsets = flatten_bytes(encoded)
    ends = np.flatnonzero(data < 0x80)
    values, shift = data[ends].astype(np.int64), 7
    remaining = np.flatnonzero(data[ends - 1] > 0x7F)
    positions = ends[remaining] - 1
    while len(remaining):
        values[remaining] |= (data[positions] & 0x7F).astype(np.int64) << shift
        continued = np.flatnonzero(data[positions - 1] > 0x7F)
        remaining = remaining[continued]
        positions = positions[continued] - 1
        shift = shift + 7
    return values, np.searchsorted(ends, byte_offsets)


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map signed integers to non-negative ones of similar magnitude: 0, -1, 1, -2 become 0, 1, 2, 3."""
    return (values << 1) ^ (values >> 63)


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    return (values >> 1) ^ -(values & 1)
