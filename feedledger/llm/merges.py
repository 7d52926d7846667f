"""BPE pair compatibility: two pieces may be adjacent only if encoding their concatenation yields the same two pieces."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from feedledger.llm.piece_lanes import NO_PIECE

_NO_MERGE = -np.inf


class MergeRules:
    """BPE merge rules for ``pieces``, a map of piece to (id, rank). The highest rank merges first; ties go leftmost."""

    def __init__(self, pieces: Mapping[str, tuple[int, int]]):
        self._pieces = pieces
        self._texts = {piece_id: piece for piece, (piece_id, _) in pieces.items()}
        # Arrays indexed by piece id reserve their last row for ``NO_PIECE``.
        self._rows = max(self._texts) + 2
        merges = sorted(
            (pieces[piece[:split]][0] * self._rows + pieces[piece[split:]][0], rank)
            for piece, (_, rank) in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        )
        self._joins, self._join_ranks = map(
            np.array, zip(*merges, (self._rows**2, _NO_MERGE))
        )

        # Indexed by (piece id, merges applied): the first and last sub-piece, and the rank of the next merge.
        shape = (self._rows, max(map(len, pieces)))
        self._first, self._last = np.full((2, *shape), NO_PIECE, np.int32)
        self._next_rank = np.full(shape, _NO_MERGE)
        self._traced, self._reachable = np.zeros((2, self._rows), bool)
        self._traced[NO_PIECE] = True

    def stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE encodes the concatenation as exactly these pieces. ``prev_piece`` is empty at the start of a text."""
        *_, (parts, _) = self._stages(prev_piece + piece)
        return parts == ([prev_piece, piece] if prev_piece else [piece])

    def step_scores(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return transition scores for id pairs: 0 if compatible, otherwise ``-inf``. Vectorized form of ``stay_apart``.

        Replays the merges of both pieces and rejects the pair if a merge across their boundary ever takes priority.
        """
        pair_keys, unique_indices, inverse = np.unique(
            prev_ids * self._rows + next_ids, return_index=True, return_inverse=True
        )
        prev_ids = prev_ids[unique_indices]
        next_ids = next_ids[unique_indices]
        self._trace(np.append(prev_ids, next_ids))
        is_compatible = self._reachable[next_ids]
        pending = np.stack(
            [
                np.arange(len(pair_keys)),
                prev_ids,
                next_ids,
                *np.zeros((2, len(pair_keys)), np.int64),
            ]
        )
        while pending.size:
            pair_indices, left_ids, right_ids, left_stage, right_stage = pending
            left_rank = self._next_rank[left_ids, left_stage]
            right_rank = self._next_rank[right_ids, right_stage]
            boundary_rank = self._rank_of_join(
                self._last[left_ids, left_stage], self._first[right_ids, right_stage]
            )
            crosses_boundary = (boundary_rank > left_rank) & (
                boundary_rank >= right_rank
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            left_stage += left_rank >= right_rank
            right_stage += left_rank < right_rank
            pending = pending.compress(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) > _NO_MERGE),
                axis=1,
            )
        return np.where(is_compatible, 0, -np.inf)[inverse]

    def _rank_of_join(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) * self._rows + right_ids
        indices = np.searchsorted(self._joins, pair_keys)
        return np.where(
            self._joins[indices] == pair_keys, self._join_ranks[indices], _NO_MERGE
        )

    def _trace(self, piece_ids: np.ndarray) -> None:
        """Compute and cache the merge stages of any pieces that are not cached yet."""
        for piece_id in np.unique(piece_ids[~self._traced[piece_ids]]).tolist():
            for stage, (parts, rank) in enumerate(self._stages(self._texts[piece_id])):
                self._first[piece_id, stage] = self._pieces[parts[0]][0]
                self._last[piece_id, stage] = self._pieces[parts[-1]][0]
                self._next_rank[piece_id, stage] = rank
            self._traced[piece_id], self._reachable[piece_id] = True, len(parts) == 1

    def _stages(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Yield the segmentation before each merge with that merge's rank, then the final one with ``_NO_MERGE``."""
        parts = list(text)
        while candidates := [
            (-self._pieces[pair][1], index, pair)
            for index, pair in enumerate(map("".join, pairwise(parts)))
            if pair in self._pieces
        ]:
            neg_rank, index, pair = min(candidates)
            yield parts, -neg_rank
            parts = [*parts[:index], pair, *parts[index + 2 :]]
        yield parts, _NO_MERGE
