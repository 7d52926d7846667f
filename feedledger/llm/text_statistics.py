"""Text quality counts and ratios that distinguish prose from lists, all-caps text, symbol noise and repetition.

Words are delimited by ASCII whitespace, and characters are Unicode code points.
"""

import string

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from feedledger.llm.tasks import add_batch_columns
from feedledger.llm.words import CASE_SENSITIVE_TABLE, WordBatch, mix64

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "mean_word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "letter_share",
    "capital_share",
    "plain_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "dup_line_share",
    "repeat_share",
)
STATISTICS_DDL = ", ".join(
    [
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        *(f"{name} double" for name in RATIO_COLUMNS),
    ]
)

_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Every non-ASCII character is treated as a letter and counted by its leading byte.
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns in ``COUNT_COLUMNS`` and ``RATIO_COLUMNS``. All are zero for a text without words."""
    return add_batch_columns(docs, measure, STATISTICS_DDL)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the statistics for a batch of UTF-8 texts.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by 8-grams that occur more than once in the same text, including the first occurrence.
    """
    words = WordBatch(texts, CASE_SENSITIVE_TABLE)
    word_ids = words.encoded()[0]
    text_indices = words.owners
    n_words = words.counts
    text_offsets = words.offsets[words.bounds]
    histograms = np.stack(
        [
            np.bincount(words.spaced[start:end], minlength=256)
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
    )
    first_bytes = words.spaced[words.offsets[:-1]]
    last_bytes = words.spaced[words.offsets[1:] - 2]

    def count_bytes(byte_set: bytes) -> np.ndarray:
        return histograms[:, list(byte_set)].sum(axis=1)

    def count_words(selector: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selector], minlength=len(texts))

    word_chars = np.diff(text_offsets) - count_bytes(b" " + _UTF8_CONTINUATION_BYTES)
    n_lines, n_dup_lines = np.array(
        [_count_lines(text) for text in texts.to_pylist()]
    ).T
    n_symbols = count_bytes(SYMBOLS.encode())
    n_repeat_words = count_words(_in_repeated_windows(word_ids, text_indices))
    is_plain = _is_in_byte_set(first_bytes, _LETTER_BYTES) & _is_in_byte_set(
        last_bytes, _LETTER_BYTES + _UTF8_CONTINUATION_BYTES + b".,;:?"
    )

    text_word_keys = text_indices << 32 | word_ids
    distinct_keys, frequencies = np.unique(text_word_keys, return_counts=True)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, distinct_keys >> 32, frequencies)
    per_word = 1 / np.maximum(n_words, 1)
    per_char = 1 / np.maximum(word_chars, 1)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "mean_word_length": word_chars * per_word,
        "symbols_per_word": n_symbols * per_word,
        "exclamations_per_word": count_bytes(b"!") * per_word,
        "letter_share": count_bytes(_LETTER_BYTES) * per_char,
        "capital_share": count_bytes(string.ascii_uppercase.encode()) * per_char,
        "plain_word_share": count_words(is_plain) * per_word,
        "sentence_end_share": count_words(_is_in_byte_set(last_bytes, b".?"))
        * per_word,
        "distinct_word_share": np.bincount(distinct_keys >> 32, minlength=len(texts))
        * per_word,
        "top_word_share": max_frequencies * per_word,
        "stutter_share": count_words(np.flatnonzero(np.diff(text_word_keys) == 0))
        * per_word,
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1),
        "repeat_share": n_repeat_words * per_word,
    }


def _is_in_byte_set(values: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[values]


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _in_repeated_windows(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated windows. Candidates are found by hash, then verified word by word."""
    is_repeated = np.zeros(len(word_ids), bool)
    if len(word_ids) <= REPEAT_WINDOW:
        return is_repeated
    windows = sliding_window_view(word_ids, REPEAT_WINDOW)
    word_hashes = mix64(word_ids)
    hashes = text_indices[: len(windows)].astype(np.uint64)
    for shift in range(REPEAT_WINDOW):
        hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes[shift : shift + len(windows)]

    order = np.argsort(hashes)
    equals_next = np.append(np.diff(hashes[order]) == 0, False)
    candidates = order[equals_next | np.roll(equals_next, 1)]
    candidates = candidates[
        text_indices[candidates] == text_indices[candidates + REPEAT_WINDOW - 1]
    ]
    window_keys = np.column_stack(
        [text_indices[candidates].astype(word_ids.dtype), windows[candidates]]
    )
    packed_keys = window_keys.view(
        f"V{window_keys.itemsize * (REPEAT_WINDOW + 1)}"
    ).ravel()
    _, group_ids, group_sizes = np.unique(
        packed_keys, return_inverse=True, return_counts=True
    )
    is_repeated[
        candidates[group_sizes[group_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated
