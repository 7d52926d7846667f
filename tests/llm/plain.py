"""Naive pure-Python reference implementations of the exact text operators."""

import re
import string
import zlib
from itertools import combinations

from xxhash import xxh64_intdigest

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def runs(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % num_folds


def simhash(text, shingle_size=4):
    tokens = words(lower(text))
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in runs(tokens, min(shingle_size, len(tokens)) or 1)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(values, max_distance):
    """Map each value to its connected component, linking values that differ in at most ``max_distance`` bits."""
    clusters = {value: {value} for value in values}
    for left, right in combinations(clusters, 2):
        if (left ^ right).bit_count() <= max_distance and right not in clusters[left]:
            clusters[left] |= clusters[right]
            clusters.update(dict.fromkeys(clusters[right], clusters[left]))
    return clusters


def count_benchmark_hits(text, items):
    """Return the word count, the number of words covered by a benchmark match, and the matching item ids."""
    item_ids_by_window = {}
    for item_id, item in items:
        for window in runs(
            split_normalized_words(item),
            min(13, len(split_normalized_words(item))) or 1,
        ):
            item_ids_by_window.setdefault(window, set()).add(str(item_id))
    tokens = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for length in {len(window) for window in item_ids_by_window}:
        for start, window in enumerate(runs(tokens, length)):
            if window in item_ids_by_window:
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_window[window]
    return len(tokens), len(hit_positions), sorted(matched_ids)


def is_valid_pii(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_pii_seed_spans(text):
    patterns = {
        kind: pattern
        for kind, pattern in PII_PATTERNS.items()
        if kind != "email" or "@" in (text or "")
    }
    matches = [
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_pii(kind, match[0])
        ),
        key=lambda span: span[1],
    )
