"""Test streaming Viterbi encoding against the sentencepiece library and a non-streaming reference implementation."""

from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedledger.llm import queries
from feedledger.llm.corpus import SENTENCEPIECE_MODEL_FILE
from feedledger.llm.files import resolve_tokenizer_path
from feedledger.llm.merges import MergeRules
from feedledger.llm.piece_lanes import NO_PIECE
from feedledger.llm.pieces import SPACE_MARK, PieceModel, decode_pieces, encode_pieces
from feedledger.llm.words import TokenCache
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose
from tests.support import to_multiset, records

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
texts = (
    st.text("ab the\n.é▁-=", max_size=80)
    | st.text("a n-", max_size=80)
    | st.text(max_size=30)
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel(Path(model_path).read_bytes())


@pytest.fixture(scope="module")
def package(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def unigram_file(model_path):
    """Return a serialized unigram model with the same vocabulary and synthetic log probabilities."""
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    model_proto.ParseFromString(Path(model_path).read_bytes())
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    for piece_id, piece in enumerate(model_proto.pieces):
        piece.score = -5 - (piece_id + 1) ** 0.2 if piece.type == piece.NORMAL else 0
    return model_proto.SerializeToString()


@pytest.fixture(scope="module")
def unigram(unigram_file):
    return PieceModel(unigram_file)


def viterbi_encode(model, text):
    """Encode with non-streaming Viterbi, using a dynamic programming table over the whole text."""
    table = [(0, 0, ())]
    for end in range(1, len(text) + 1):
        last_char = text[end - 1]
        candidates = (
            []
            if last_char in model.pieces
            else [(model.fallback_score, end - 1, model.fallback(last_char))]
        )
        for start in range(max(end - 16, 0), end):
            if piece := model.pieces.get(text[start:end]):
                candidates.append((piece[1], start, piece[:1]))
        table.append(
            max(
                (table[start][0] + score, start, ids)
                for score, start, ids in candidates
            )
        )
    steps, end = [], len(text)
    while end:
        _, end, ids = table[end]
        steps.append(ids)
    return [piece_id for ids in reversed(steps) for piece_id in ids]


@thorough_settings
@given(texts)
def test_bpe_encoding_matches_sentencepiece_and_round_trips(model, package, text):
    ids = model.encode(pa.array([text.encode()]))
    assert ids[0].as_py() == list(model.stream(model.normalize(text)))
    assert ids[0].as_py() == package.encode(text) or SPACE_MARK in text
    assert model.decode(ids).to_pylist() == [package.decode(ids[0].as_py())] == [text]


@thorough_settings
@given(texts)
def test_unigram_encoding_matches_reference_viterbi(unigram, text):
    assert unigram.encode(pa.array([text.encode()])).to_pylist() == [
        viterbi_encode(unigram, text and f" {text}")
    ]


@pytest.mark.parametrize(
    "text", [generate_prose(1, 800).replace(" ", ""), " " * 4000, "a" * 4000]
)
def test_stream_emits_ids_with_bounded_lookahead(model, text):
    chars, remaining_counts = iter(text), [len(text)]
    for _ in model.stream(chars):
        remaining_counts.append(chars.__length_hint__())
    assert (
        max(
            before - after
            for before, after in zip(remaining_counts, remaining_counts[1:])
        )
        <= 64
    )


@thorough_settings
@given(st.lists(texts, max_size=12))
def test_batch_encoding_matches_streaming(model, unigram, batch):
    for tokenizer in (model, unigram):
        batch_ids = tokenizer.encode(
            pa.array([text.encode() for text in batch], pa.binary())
        )
        assert batch_ids.to_pylist() == [
            list(tokenizer.stream(tokenizer.normalize(text))) for text in batch
        ]


def test_transitions_are_allowed_iff_bpe_preserves_both_pieces(model):
    merge_rules = MergeRules(model.pieces)
    tie_pieces = [piece for piece in model.pieces if set(piece) <= set(" -")]
    sample_pieces = (
        tie_pieces
        + [piece for piece in model.pieces if set(piece) <= set(" aent")][:150]
    )
    ids = {"": NO_PIECE, **{piece: model.pieces[piece][0] for piece in sample_pieces}}
    transitions = list(product(ids, sample_pieces))
    scores = merge_rules.step_scores(
        *np.array(
            [(ids[prev_piece], ids[piece]) for prev_piece, piece in transitions]
        ).T
    )
    assert (scores == 0).tolist() == [
        merge_rules.stay_apart(*transition) for transition in transitions
    ]


def test_preserves_order_when_uncached_words_exceed_lane_count(model, package):
    words = map(
        "".join,
        product(["th", "er", "ing", "a", "tion", "é", "🚲", "ab" * 7], repeat=5),
    )
    text = " ".join(words)
    assert model.encode(pa.array([text.encode()])).to_pylist() == [package.encode(text)]


def test_cache_eviction_does_not_change_ids(model, package, monkeypatch):
    monkeypatch.setattr(TokenCache, "CAPACITY_BYTES", 1000)
    for text in [generate_prose(seed, 300) for seed in range(5)]:
        assert model.encode(pa.array([text.encode()])).to_pylist() == [
            package.encode(text)
        ]


def test_unigram_encoding_matches_sentencepiece(unigram, unigram_file):
    samples = [generate_prose(seed, 40) + " naïve 🚲 日本語" for seed in range(20)]
    ids = unigram.encode(pa.array(samples).cast(pa.binary()))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=unigram_file).encode(
        samples, num_threads=1
    )


def test_encodes_entire_corpus_losslessly(spark, corpus, package):
    result = records(queries.sentencepiece_ids(spark, corpus.folder))
    text_by_doc_id = dict(corpus.rows)
    assert len(result) == len(corpus.rows)
    for row in result:
        text = text_by_doc_id[row["doc_id"]] or ""
        assert row["ids"] == package.encode(text) or SPACE_MARK in text
        assert (row["round_trip"], row["n_tokens"], package.decode(row["ids"])) == (
            True,
            len(row["ids"]),
            text,
        )


def test_dataframe_round_trip_preserves_text_and_other_columns(spark, model_path):
    encoded_df = encode_pieces(
        documents(spark, make_edge_case_rows()), model_path
    ).drop("text")
    decoded_df = decode_pieces(encoded_df, model_path)
    expected = [
        {"doc_id": doc_id, "text": text or "", "a.b c": "extra"}
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(decoded_df, "doc_id", "text", "a.b c") == to_multiset(
        expected, "doc_id", "text", "a.b c"
    )


def test_decode_skips_control_null_and_out_of_range_ids(spark, model, model_path):
    word_id = model.pieces[" the"][0]
    partial_char_id = model.fallback("🚲")[0]
    rows = [(None,), ([1, word_id, None, -1, 10**6, 2],), ([partial_char_id],)]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "ids array<int>"), model_path
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "the",
        "\N{REPLACEMENT CHARACTER}",
    ]
