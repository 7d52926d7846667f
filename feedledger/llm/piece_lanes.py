"""Vectorized version of the windowed Viterbi search in ``pieces``, for batches of short text segments.

Each segment is a *lane*, as in SIMD. One step reads the next character of every lane, so the number of
array operations scales with the length of the longest segment rather than the number of segments.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

from feedledger.llm.words import counts_to_offsets

NO_PIECE = -1
NO_PATH_MESSAGE = "the model's merges do not lead to its own pieces"

# Greater than any Unicode code point, so no piece can match across a lane boundary.
_LANE_END_SENTINEL = 0x110000
_ROOT = 0

# Maps (previous piece ids, next piece ids) to transition scores. Disallowed transitions score -inf.
StepScores = Callable[[np.ndarray, np.ndarray], np.ndarray]


class VectorizedPieceSearch:
    """Viterbi search over an array-backed piece trie. Breadth-first node numbering keeps the edge keys sorted."""

    def __init__(self, piece_ids: Mapping[str, int], step_scores: StepScores):
        proper_prefixes = {
            piece[:length] for piece in piece_ids for length in range(len(piece))
        }
        prefixes = sorted(
            proper_prefixes.union(piece_ids), key=lambda prefix: (len(prefix), prefix)
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = np.array(
            [
                -1,
                *(
                    _edge_key(nodes[prefix[:-1]], ord(prefix[-1]))
                    for prefix in prefixes[1:]
                ),
            ]
        )
        self._piece_ids = np.array(
            [piece_ids.get(prefix, NO_PIECE) for prefix in prefixes]
        )
        self._goes_on = np.array([prefix in proper_prefixes for prefix in prefixes])
        self._step_scores = step_scores

    def ids(self, segments: Sequence[str]) -> Iterator[list[int]]:
        """Return each segment's ids by backtracking from its end, where all paths converge. Every character must be a piece."""
        offsets = counts_to_offsets([len(segment) + 1 for segment in segments])
        code_points = np.frombuffer(
            " ".join([*segments, ""]).encode("utf-32-le"), "<u4"
        ).copy()
        boundaries = offsets[1:] - 1
        code_points[boundaries] = _LANE_END_SENTINEL
        backpointers, last_piece = self._advance(code_points, offsets[:-1])

        on_path = np.zeros(len(code_points), bool)
        while len(boundaries := boundaries[last_piece[boundaries] != NO_PIECE]):
            on_path[boundaries] = True
            boundaries = backpointers[boundaries]
        ids = last_piece[on_path].tolist()
        return (
            ids[start:end]
            for start, end in pairwise(counts_to_offsets(on_path)[offsets].tolist())
        )

    def _advance(
        self, code_points: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning the backpointer and last piece id of the best path to each boundary.

        Boundary ``i`` precedes character ``i``. The window has one column per partial match: its node, start and end.
        """
        backpointers = np.full(len(code_points), -1)
        last_piece = np.full(len(code_points), NO_PIECE)
        best_scores = np.full(len(code_points), -np.inf)
        window = np.empty((3, 0), np.int64)
        best_scores[positions] = 0
        while len(positions := positions[code_points[positions] != _LANE_END_SENTINEL]):
            nodes, starts, ends = np.append(
                window, [np.full(len(positions), _ROOT), positions, positions], axis=1
            )
            edges = _edge_key(nodes, code_points[ends])
            children = np.searchsorted(self._edges, edges, "right") - 1
            matches = np.compress(
                self._edges[children] == edges, [children, starts, ends + 1], axis=1
            )
            window = matches.compress(self._goes_on[matches[0]], axis=1)
            positions = positions + 1

            nodes, starts, ends = matches.compress(
                self._piece_ids[matches[0]] != NO_PIECE, axis=1
            )
            pieces = self._piece_ids[nodes]
            scores = best_scores[starts] + self._step_scores(last_piece[starts], pieces)
            np.maximum.at(best_scores, ends, scores)
            if np.isneginf(best_scores[positions]).any():
                raise ValueError(NO_PATH_MESSAGE)
            # Break ties in favour of the path whose last piece starts latest.
            np.maximum.at(
                backpointers, ends, np.where(scores == best_scores[ends], starts, -1)
            )
            is_best = starts == backpointers[ends]
            last_piece[ends[is_best]] = pieces[is_best]
        return backpointers, last_piece


def _edge_key(node: np.ndarray | int, code_point: np.ndarray | int) -> np.ndarray | int:
    return node * (_LANE_END_SENTINEL + 1) + code_point
