"""Test the sharded language model against a Counter-based reference, and its compressed sequences against arrays."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedledger.llm import queries, varints
from feedledger.llm.elias_fano import EliasFano, PackedIntegers
from feedledger.llm.language_model import (
    QUANTIZATION_STEP,
    LanguageModel,
    SmoothingParams,
    fit_language_model,
    score_texts,
)
from feedledger.llm.ngram_trie import NgramTrie, build_trie_levels, serialize
from feedledger.session import session_settings
from tests.llm import plain
from tests.llm.corpora import documents, generate_prose
from tests.support import records

END = " "

fast_settings = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)
integer_lists = st.lists(
    st.integers(0, 40) | st.integers(0, 2**14) | st.integers(0, 2**50),
    min_size=1,
    max_size=300,
)


def tokens(text):
    return [*plain.words(plain.lower(text)), END]


class ReferenceModel:
    def __init__(self, texts, smoothing=SmoothingParams()):
        self.smoothing = smoothing
        self.words = Counter(token for text in texts for token in tokens(text))
        self.longer = Counter(
            ngram
            for text in texts
            for order in (2, 3)
            for ngram in plain.runs([END, *tokens(text)], order)
        )
        self.total = self.words.total()

    def unigram(self, word):
        return (self.words[word] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def trigram(self, prev2, prev1, word):
        prior = (
            self.smoothing.pair_prior + self.smoothing.pair_share * self.words[prev1]
        )
        bigram_prob = (self.longer[prev1, word] + prior * self.unigram(word)) / (
            self.words[prev1] + prior
        )
        prior = self.smoothing.triple_prior
        return (self.longer[prev2, prev1, word] + prior * bigram_prob) / (
            self.longer[prev2, prev1] + prior
        )

    def check(self, row, text):
        doc_tokens = tokens(text)
        assert (row["n_tokens"], row["n_known"]) == (
            len(doc_tokens),
            sum(token in self.words for token in doc_tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(log10(self.unigram(token)) for token in doc_tokens), rel=1e-10
        )
        exact_score = sum(
            log10(self.trigram(*ngram))
            for ngram in plain.runs([None, END, *doc_tokens], 3)
        )
        assert row["score"] == pytest.approx(
            exact_score, abs=QUANTIZATION_STEP / 2 * len(doc_tokens)
        )


def test_corpus_scores_match_reference(spark, corpus):
    reference = ReferenceModel(
        [text for doc_id, text in corpus.rows if plain.assign_fold(doc_id, 5) != 1]
    )
    texts = dict(corpus.rows)
    result = records(queries.language_model_scores(spark, corpus.folder))
    assert len(result) == len(corpus.rows)
    for row in result:
        reference.check(row, texts[row["doc_id"]])
        assert (row["held_out"], row["train_tokens"]) == (
            plain.assign_fold(row["doc_id"], 5) == 1,
            reference.total,
        )


def test_saved_model_with_skewed_bigram_scores_new_texts(spark, tmp_path):
    train_texts = [
        generate_prose(seed, 30, 200).replace(" ", " of the ") + " kind regards from us"
        for seed in range(80)
    ]
    eval_texts = [
        "kind regards from us",
        "us from regards kind",
        "unheard of words",
        None,
        train_texts[0],
    ]
    path = str(tmp_path / "model")
    smoothing = SmoothingParams(5, 0.1, 2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        model, _ = fit_language_model(
            documents(spark, enumerate(train_texts)),
            path,
            smoothing=smoothing,
            shard_tokens=700,
        )
        result = records(
            score_texts(
                documents(spark, enumerate(eval_texts)), LanguageModel.open(path)
            ).orderBy("doc_id")
        )
    assert model.shards > 8
    for row, text in zip(result, eval_texts, strict=True):
        ReferenceModel(train_texts, smoothing).check(row, text)
    assert result[0]["score"] > result[0]["base_score"] > result[1]["score"]


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceModel(
        ["a b a b c", "a a b", "", "c"], SmoothingParams(2, 0.5, 3)
    )
    for context in [(None, END), (END, "a"), ("a", "b"), ("c", "c"), ("a", "unknown")]:
        assert sum(
            reference.trigram(*context, word) for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


def test_trie_finds_only_stored_ngrams_and_is_compact():
    stored_ngrams, query_ngrams = (
        np.random.default_rng(0).zipf(1.5, (2, 3, 20_000)) % 5000
    )
    levels, nodes = build_trie_levels(stored_ngrams)
    serialized = serialize(levels, [])
    node_by_ngram = dict(zip(zip(*stored_ngrams), nodes))
    query_levels, query_nodes = build_trie_levels(query_ngrams)
    assert NgramTrie(serialized).find(query_levels)[2][query_nodes].tolist() == [
        node_by_ngram.get(ngram, -1) for ngram in zip(*query_ngrams)
    ]
    assert len(serialized) < 3 * len(node_by_ngram)


@fast_settings
@given(integer_lists, integer_lists)
def test_elias_fano_access_and_successor_search(values, targets):
    values, targets = np.sort(values), np.array(targets + values)
    sequence = EliasFano(EliasFano.encode(values))
    indices, is_equal = sequence.successor(targets)
    assert (sequence[np.arange(len(values))] == values).all()
    assert (indices == np.searchsorted(values, targets)).all() and (
        is_equal == np.isin(targets, values)
    ).all()


@fast_settings
@given(integer_lists)
def test_packed_integers_and_varints_round_trip(values):
    values = np.array(values)
    offsets = np.array([0, 0, len(values) // 2, len(values)])
    assert (
        PackedIntegers(PackedIntegers.encode(7 - values))[np.arange(len(values))]
        == 7 - values
    ).all()
    assert all(
        map(
            np.array_equal,
            varints.decode_varints(varints.encode_varints(values, offsets)),
            (values, offsets),
        )
    )
    assert (
        varints.decode_varints(varints.encode_varints(values, offsets)[2:])[0]
        == values[offsets[2] :]
    ).all()
