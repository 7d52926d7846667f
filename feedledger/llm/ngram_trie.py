"""One shard of an n-gram model: an Elias-Fano encoded trie of word ids that is queried without deserialization.

Nodes in each level are sorted by parent, then by word. *Pointers* give each parent's range of children.
Word ids are offset by the last value of the previous range, which makes the whole level one monotonic
sequence; a child is found by a successor search for that base plus its word id. See Pibiri and
Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedledger.llm.elias_fano import EliasFano, PackedIntegers
from feedledger.llm.words import counts_to_offsets


class TrieLevel(NamedTuple):
    """The sorted, distinct prefixes of one length, each given by its parent node id and last word id."""

    parents: np.ndarray
    words: np.ndarray


def build_trie_levels(
    columns: Sequence[np.ndarray],
) -> tuple[list[TrieLevel], np.ndarray]:
    """Build trie levels from one column of word ids per n-gram position. Also return each n-gram's leaf node id."""
    node_ids = np.zeros(len(columns[0]), np.int64)
    levels = []
    for words in columns:
        radix = words.max(initial=0) + 1
        keys, node_ids = np.unique(node_ids * radix + words, return_inverse=True)
        levels.append(TrieLevel(*np.divmod(keys, radix)))
    return levels, node_ids


def serialize(levels: Sequence[TrieLevel], values: Sequence[np.ndarray]) -> bytes:
    """Serialize the trie levels and their per-node arrays of small integers."""
    sections, parent_count = [], 1
    for parents, words in levels:
        pointers = np.searchsorted(parents, np.arange(parent_count + 1))
        follows_sibling = np.diff(parents, prepend=-1) == 0
        deltas = np.where(follows_sibling, np.diff(words, prepend=0), words + 1)
        sections += [
            EliasFano.encode(pointers),
            EliasFano.encode(counts_to_offsets(deltas)),
        ]
        parent_count = len(words)
    sections += map(PackedIntegers.encode, values)
    header = np.array([len(levels), len(sections), *map(len, sections)], "<u8")
    return np.concatenate([header, *sections]).tobytes()


class NgramTrie:
    """Zero-copy view of a serialized trie."""

    def __init__(self, content: pa.Buffer | bytes):
        buffer = np.frombuffer(content, "<u8")
        depth, num_sections = buffer[:2].tolist()
        sections = np.split(
            buffer[2 + num_sections :],
            counts_to_offsets(buffer[2 : 2 + num_sections])[1:-1],
        )
        sequences = list(map(EliasFano, sections[: 2 * depth]))
        self._levels = list(zip(sequences[0::2], sequences[1::2]))
        self.values = list(map(PackedIntegers, sections[2 * depth :]))

    def find(self, query_levels: Sequence[TrieLevel]) -> list[np.ndarray]:
        """Return this trie's node id for every prefix in each query level, or -1 where the prefix is missing."""
        nodes_by_level = []
        node_ids = np.zeros(1, np.int64)
        for (pointers, words), level in zip(self._levels, query_levels):
            matched = np.flatnonzero(node_ids >= 0)
            bases, ends = np.zeros((2, len(node_ids)), np.int64)
            bases[matched], ends[matched] = (
                words[pointers[node_ids[matched]]],
                pointers[node_ids[matched] + 1],
            )

            candidates = np.flatnonzero(node_ids[level.parents] >= 0)
            parents = level.parents[candidates]
            positions, is_equal = words.successor(
                bases[parents] + level.words[candidates] + 1
            )
            node_ids = np.full(len(level.words), -1)
            node_ids[candidates] = np.where(
                is_equal & (positions <= ends[parents]), positions - 1, -1
            )
            nodes_by_level.append(node_ids)
        return nodes_by_level
