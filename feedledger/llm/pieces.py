"""SentencePiece encoding (via streaming Viterbi search) and decoding.

The ``sentencepiece`` package supplies the vocabulary and the normaliser, and the search reproduces the
ids of its encoder. For a unigram model, the best path maximises the sum of log probabilities. A BPE
model has merge ranks instead, so transitions between pieces are scored: a sequence is a valid BPE
output if and only if every adjacent pair, encoded in isolation, yields those same two pieces. Such
transitions cost nothing and all others are disallowed, which leaves exactly one path to each boundary.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, compress, count
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedledger.llm.files import read_file
from feedledger.llm.merges import MergeRules
from feedledger.llm.piece_lanes import NO_PATH_MESSAGE, VectorizedPieceSearch
from feedledger.llm.tasks import Columns, add_batch_columns
from feedledger.llm.words import TokenCache, flatten_bytes, counts_to_offsets

SPACE_MARK = "▁"

# Scores are fixed-point integers (millionths), so equally good paths tie exactly regardless of where they start.
_SCORE_UNIT = 1e-6
_FALLBACK_PENALTY = 10
_MAX_CACHED_STEPS = 2**17

# Limits for the vectorized search: segments per batch and characters per segment.
_LANES, _LANE_CHARACTERS = 2**14, 32


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Add ``ids`` and ``n_tokens``. With ``verify``, also add ``round_trip``: whether the ids decode to the input text.

    Null or empty text produces no ids. Out-of-vocabulary characters fall back to byte pieces, or to
    the unknown piece if the model has none. Ties between equally probable paths go to the one with the
    shortest last piece. Unlike ``sentencepiece``, this distinguishes a literal U+2581 from a space, so it
    also round-trips. Rows are encoded independently, regardless of document ids, duplicates or other columns.
    """
    broadcast_model = _broadcast_model(docs, model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        model = _load_model(broadcast_model.value)
        ids = model.encode(texts)
        columns = {"ids": ids, "n_tokens": pc.list_value_length(ids)}
        if verify:
            columns["round_trip"] = pc.equal(model.decode(ids).cast(texts.type), texts)
        return columns

    return add_batch_columns(
        docs,
        encode_batch,
        "ids array<int>, n_tokens bigint" + (", round_trip boolean" if verify else ""),
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``. Control, null and out-of-vocabulary ids are skipped."""
    broadcast_model = _broadcast_model(df, model_path)
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return add_batch_columns(
        df,
        lambda batch: {"text": _load_model(broadcast_model.value).decode(batch)},
        "text string",
        ids,
    )


@dataclass(slots=True)
class _Branch:
    """A node in the piece trie. ``piece`` and ``ids`` are empty unless a piece ends at this node."""

    children: dict[str, "_Branch"] = field(default_factory=dict)
    piece: str = ""
    ids: tuple[int, ...] = ()
    score: int = 0


@dataclass(slots=True)
class _Boundary:
    """A Viterbi lattice node between two characters, holding the last step of its best path and a backpointer."""

    position: int
    score: int
    previous: "_Boundary | None"
    step: _Branch


# Full or partial piece matches ending at the same position, each paired with its start boundary; longest first.
_Steps = list[tuple[_Branch, _Boundary]]


class PieceModel:
    """A SentencePiece vocabulary indexed for Viterbi search and decoding."""

    def __init__(self, serialized: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=serialized)
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._byte_ids = {}
        piece_bytes = []
        normal_pieces = {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes.fromhex(piece[3:-1]))
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                piece_bytes.append(processor.decode([piece_id]).encode())
            else:
                normal_pieces[piece_id] = piece.replace(SPACE_MARK, " ")
                piece_bytes.append(normal_pieces[piece_id].encode())
        self._spellings = pa.array([*piece_bytes, b""], pa.binary())

        scores = {piece_id: processor.get_score(piece_id) for piece_id in normal_pieces}
        self.pieces = {
            piece: (piece_id, round(scores[piece_id] / _SCORE_UNIT))
            for piece_id, piece in normal_pieces.items()
        }
        self.fallback_score = round(
            (min(scores.values()) - _FALLBACK_PENALTY) / _SCORE_UNIT
        )
        piece_ids = {piece: piece_id for piece_id, piece in normal_pieces.items()}
        # Detect the model type: BPE merge ranks are integers, while unigram log probabilities are not.
        if all(score.is_integer() for score in scores.values()):
            merges = MergeRules(self.pieces)
            self._may_follow = lru_cache(_MAX_CACHED_STEPS)(merges.stay_apart)
            self._best_arrival = self._allowed_arrival
            self._lanes = VectorizedPieceSearch(piece_ids, merges.step_scores)
        else:
            scores_by_id = np.array(
                [
                    round(scores.get(piece_id, 0) / _SCORE_UNIT)
                    for piece_id in range(len(processor))
                ]
            )
            self._best_arrival = _best_incoming_boundary
            self._lanes = VectorizedPieceSearch(
                piece_ids, lambda _, ids: scores_by_id[ids]
            )
        self._root = _build_trie(self.pieces)
        self._joinable = _build_joinable_byte_table(self.pieces)
        self._memo = TokenCache(self._search)

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the ids of the best segmentation of normalised text, each as soon as later input cannot change it.

        The window holds the partial matches that may still be completed, at most one per length up to
        the longest piece. Every future path passes through the start of one of them, so everything
        before the common ancestor of their backpointer chains is final.
        """
        current = committed = _Boundary(0, 0, None, self._root)
        window, next_check = [], 0
        for position, character in enumerate(characters, 1):
            window.append((self._root, current))
            matches = [
                (child, start)
                for node, start in window
                if (child := node.children.get(character))
            ]
            window = [entry for entry in matches if entry[0].children]
            if character not in self.pieces:
                matches.append(
                    (
                        _Branch(
                            {}, character, self.fallback(character), self.fallback_score
                        ),
                        current,
                    )
                )
            current = self._best_arrival(position, matches)

            if position >= next_check:
                ancestor = _find_common_ancestor(current, window)
                if ancestor is not committed:
                    yield from _flush_path(ancestor)
                    committed = ancestor
                # Periodic text can keep paths from converging; back off the checks to keep the runtime linear.
                next_check = position + (position - committed.position) // 16
        yield from _flush_path(current)

    def fallback(self, character: str) -> tuple[int, ...]:
        """Return the byte-fallback ids for an out-of-vocabulary character, or the unknown id if there are none."""
        if not self._byte_ids:
            return (self._processor.unk_id(),)
        return tuple(self._byte_ids[byte] for byte in character.encode())

    def normalize(self, text: str) -> str:
        """Apply the model's normalisation, keeping a literal ``SPACE_MARK`` in the input distinct from a space."""
        if SPACE_MARK not in text:
            return self._processor.normalize(text).replace(SPACE_MARK, " ")
        placeholder = next(
            candidate for candidate in map(chr, count(0xF0000)) if candidate not in text
        )
        return self.normalize(text.replace(SPACE_MARK, placeholder)).replace(
            placeholder, SPACE_MARK
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as lists of ids.

        All paths converge between two characters that are never adjacent in a piece. Text is split at
        those points, and each resulting segment (usually a word) is searched once and then cached.
        """
        normalized = [
            self.normalize(text.decode()).encode() for text in texts.to_pylist()
        ]
        data, text_starts = flatten_bytes(pa.array(normalized, pa.large_binary()))
        return self._memo.ids(
            data,
            ~self._joinable[np.roll(data, 1).astype(np.uint16) << 8 | data],
            text_starts,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_index = len(self._spellings) - 1
        piece_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > empty_index), empty_index, flat_ids)
        )
        offsets = counts_to_offsets(pc.list_value_length(ids).to_numpy())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes), b""
        ).to_pylist()
        dummy_prefix = b" " if self._adds_space else b""
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    def _search(self, segments: list[str]) -> Iterator[Iterable[int]]:
        """Yield each segment's ids. Segments that need fallback ids or are long enough to stall a batch use ``stream``."""
        for batch in batched(segments, _LANES):
            oov_chars = set("".join(batch)).difference(self.pieces)
            vectorizable = [
                len(segment) <= _LANE_CHARACTERS and oov_chars.isdisjoint(segment)
                for segment in batch
            ]
            lane_results = self._lanes.ids(list(compress(batch, vectorizable)))
            yield from (
                next(lane_results) if in_lane else self.stream(segment)
                for segment, in_lane in zip(batch, vectorizable)
            )

    def _allowed_arrival(self, position: int, steps: _Steps) -> _Boundary:
        for step, start in steps:
            if step.ids and self._may_follow(start.step.piece, step.piece):
                return _Boundary(position, 0, start, step)
        raise ValueError(NO_PATH_MESSAGE)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Broadcast the model file. Its size depends on the vocabulary, not on the corpus."""
    return df.sparkSession.sparkContext.broadcast(read_file(model_path).to_pybytes())


@lru_cache(maxsize=1)
def _load_model(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def _build_trie(pieces: dict[str, tuple[int, int]]) -> _Branch:
    root = _Branch()
    for piece, (piece_id, score) in pieces.items():
        node = root
        for character in piece:
            node = node.children.get(character) or node.children.setdefault(
                character, _Branch()
            )
        node.piece, node.ids, node.score = piece, (piece_id,), score
    return root


def _build_joinable_byte_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can be adjacent within a single piece or UTF-8 character."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for piece_bytes in map(str.encode, pieces):
        for pair in zip(piece_bytes, piece_bytes[1:]):
            joinable[pair] = True
    return joinable.ravel()


def _best_incoming_boundary(position: int, steps: _Steps) -> _Boundary:
    candidates = (
        _Boundary(position, start.score + step.score, start, step)
        for step, start in steps[::-1]
        if step.ids
    )
    return max(candidates, key=attrgetter("score"))


def _find_common_ancestor(ancestor: _Boundary, window: _Steps) -> _Boundary:
    for _, start in window:
        while start is not ancestor:
            if start.position > ancestor.position:
                start = start.previous
            else:
                ancestor = ancestor.previous
    return ancestor


def _flush_path(boundary: _Boundary) -> list[int]:
    """Return the ids not yet emitted on the path to ``boundary`` and clear that path's backpointers."""
    ids = []
    while previous := boundary.previous:
        ids.extend(reversed(boundary.step.ids))
        boundary.previous = None
        boundary = previous
    return ids[::-1]
