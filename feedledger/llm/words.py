"""Vectorized word splitting and hashing for batches of texts, using flat arrays."""

import string
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SPACE = ord(" ")

_SHORT_TERM_BYTES = 32


def _build_translation_table(separators: str, lower: bool) -> bytes:
    uppercase = string.ascii_uppercase if lower else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


# Byte translation tables for normalizing text. Each maps all of its separators to a space.
CASE_SENSITIVE_TABLE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE_TABLE = _build_translation_table(string.whitespace, lower=True)
NO_PUNCTUATION_TABLE = _build_translation_table(
    string.whitespace + string.punctuation, lower=True
)


class WordBatch:
    """All words in a batch of UTF-8 texts, in order.

    ``spaced`` holds each word followed by one space, and word ``i`` starts at ``offsets[i]`` in it.
    Text ``t`` has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data = np.frombuffer(
            b" ".join([*texts.to_pylist(), b" "]).translate(translation_table), np.uint8
        )
        in_word = data != SPACE
        prev_in_word = np.roll(in_word, 1)
        text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.bounds = np.searchsorted(
            np.flatnonzero(in_word & ~prev_in_word), text_starts
        )
        self.counts = np.diff(self.bounds)
        self.spaced = data[in_word | prev_in_word]
        self.offsets = np.append(0, np.flatnonzero(self.spaced == SPACE) + 1)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's code and the dictionary of distinct words."""
        codes, dictionary = dictionary_encode_spans(self.spaced, self.offsets)
        return codes, pc.binary_slice(dictionary, 0, -1)


class TokenCache:
    """Tokenizes each distinct span of text once and caches the token ids, up to a fixed size in bytes."""

    CAPACITY_BYTES = 20 * 2**20

    def __init__(self, tokenize: Callable[[list[str]], Iterable[Iterable[int]]]):
        self._tokenize = tokenize
        self._stretches = self._ids = pa.array([], pa.large_binary())

    def ids(
        self, data: np.ndarray, is_boundary: np.ndarray, text_starts: np.ndarray
    ) -> pa.ListArray:
        """Return token ids for the texts concatenated in ``data``. Spans start at each text and each boundary byte."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[text_starts] = True
        span_offsets = np.flatnonzero(is_boundary)
        codes, dictionary = dictionary_encode_spans(data, span_offsets)
        cache_indices = self._remember(dictionary)
        ids, offsets = flatten_bytes(self._ids.take(cache_indices[codes]))
        self._forget_excess()
        return pa.ListArray.from_arrays(
            offsets[np.searchsorted(span_offsets, text_starts)] // 4, ids.view(np.int32)
        )

    def _remember(self, spans: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct span, tokenizing and inserting any cache misses."""
        positions = pc.index_in(self._stretches, spans).fill_null(-1).to_numpy()
        cache_indices = np.full(len(spans), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = spans.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._stretches) + np.arange(len(misses))
        packed_ids = [
            array("i", ids).tobytes()
            for ids in self._tokenize(misses.cast(pa.large_string()).to_pylist())
        ]
        self._stretches, self._ids = (
            pa.concat_arrays([self._stretches, misses]),
            pa.concat_arrays([self._ids, pa.array(packed_ids, pa.large_binary())]),
        )
        return cache_indices

    def _forget_excess(self) -> None:
        """Evict the newest entries when over capacity, since frequent words tend to be cached early."""
        cumulative_bytes = (
            flatten_bytes(self._stretches)[1] + flatten_bytes(self._ids)[1]
        )
        if cumulative_bytes[-1] > self.CAPACITY_BYTES:
            num_retained = (
                np.searchsorted(cumulative_bytes, 0.8 * self.CAPACITY_BYTES, "right")
                - 1
            )
            self._stretches, self._ids = (
                self._stretches[:num_retained],
                self._ids[:num_retained],
            )


def dictionary_encode_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split ``data`` at ``offsets`` and return each span's code and the dictionary of distinct spans."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each term. Hashing is vectorized over short terms, eight bytes at a time."""
    data, offsets = flatten_bytes(terms)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(offsets)
    hashes = mix64(lengths + 1)
    active = np.arange(len(terms))
    for pos in range(0, _SHORT_TERM_BYTES, 8):
        active = active[lengths[active] > pos]
        excess_bits = 8 * np.maximum(pos + 8 - lengths[active], 0).astype(np.uint64)
        hashes[active] = mix64(
            hashes[active] ^ (uint64_windows[offsets[active] + pos] << excess_bits)
        )
    for i in np.flatnonzero(lengths > _SHORT_TERM_BYTES):
        hashes[i] = xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
