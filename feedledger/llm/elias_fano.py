"""Compressed integer sequences with vectorized, zero-copy random access.

Each sequence is stored as one array of 64-bit words, which may be a view of a memory-mapped file.
"""

import numpy as np

from feedledger.llm.words import counts_to_offsets

_BYTE_BROADCAST_MULTIPLIER = 0x0101010101010101
# Lookup table of the set bit positions in each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


class PackedIntegers:
    """Bit-packed integers with frame-of-reference encoding. The bit width fits the largest offset and is at most 57."""

    def __init__(self, buffer: np.ndarray):
        self._width, self._least = buffer[:2].view(np.int64).tolist()
        self._from_each_byte = np.ndarray(
            buffer[2:].nbytes - 7, "<i8", buffer[2:], strides=1
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min(initial=0))
        offsets = (values - min_value).astype("<i8")
        bit_width = int(offsets.max(initial=0)).bit_length()
        bits = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=bit_width,
            bitorder="little",
        )
        return np.append(
            np.array([bit_width, min_value]).view(np.uint64), _pack_uint64_words(bits)
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            (self._from_each_byte[bit_offsets >> 3] >> (bit_offsets & 7))
            & (2**self._width - 1)
        ) + self._least


class EliasFano:
    """Elias-Fano encoding of ``n`` non-decreasing integers below ``u``, using about ``2 + log2(u / n)`` bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded in a bit vector, with a one
    per value and a zero per increment, so the i-th high part is the position of the i-th one minus i.
    """

    def __init__(self, buffer: np.ndarray):
        self._low_width, self._top, num_high_words = buffer[:3].tolist()
        self._highs = buffer[3 : 3 + num_high_words]
        self._lows = PackedIntegers(buffer[3 + num_high_words :])
        self._ones_before = counts_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(num_high_words + 1) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, sorted array of non-negative values."""
        low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        max_high = int(values[-1]) >> low_width
        bits = np.zeros(len(values) + max_high + 2, np.uint8)
        bits[(values >> low_width) + np.arange(len(values))] = 1
        highs = _pack_uint64_words(bits)
        lows = PackedIntegers.encode(values & (2**low_width - 1))
        return np.concatenate(
            [np.array([low_width, max_high, len(highs)], np.uint64), highs, lows]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices
        ) << self._low_width | self._lows[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``n`` if there is none) and an exact-match mask."""
        highs = np.minimum(targets >> self._low_width, self._top + 1)
        lows = targets & (2**self._low_width - 1)
        # Values with the same high part lie between two consecutive zeros; binary search that range on the low bits.
        starts = np.where(
            highs > 0, self._select(np.maximum(highs - 1, 0), ones=False) - highs + 1, 0
        )
        ends = self._select(highs, ones=False) - highs
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < ends)
        while len(active):
            mid = (starts[active] + ends[active]) >> 1
            difference = self._lows[mid] - lows[active]
            is_less = difference < 0
            starts[active[is_less]], ends[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            is_equal[active[difference == 0]] = True
            active = active[starts[active] < ends[active]]
        return starts, is_equal

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the one bit (or zero bit, if ``ones`` is false) with each zero-based rank."""
        rank_index = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(rank_index, ranks, "right") - 1
        words = self._highs[word_idx] if ones else ~self._highs[word_idx]
        word_ranks = (ranks - rank_index[word_idx]).view(np.uint64)
        # Broadword select: compare the cumulative popcounts of all eight bytes with the rank in parallel.
        prefix_sums = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64)
            * _BYTE_BROADCAST_MULTIPLIER
        )
        shifts = 8 * np.bitwise_count(
            ((word_ranks | 0x80) * _BYTE_BROADCAST_MULTIPLIER - prefix_sums)
            & 0x80 * _BYTE_BROADCAST_MULTIPLIER
        )
        lookup_idx = (
            (words >> shifts & 0xFF) * 8
            + word_ranks
            - (prefix_sums << 8 >> shifts & 0xFF)
        )
        return 64 * word_idx + shifts + _SET_BIT_POSITIONS[lookup_idx.view(np.int64)]


def _pack_uint64_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, appending a padding word so that reads past the last bit stay in bounds."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view("<u8")
