"""Test toxicity scores against held-out labels. The abusive texts are synthetic."""

import os
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedledger.llm import queries
from feedledger.llm.corpus import read_labels
from feedledger.llm.factorization import FactorizationMachine, SparseRows
from feedledger.llm.toxicity import TRAINING_PARAMS, fit_toxicity, score_toxicity
from tests.llm import plain
from tests.llm.corpora import documents, generate_prose, write_corpus
from tests.support import to_multiset, records

# XOR pattern: each word is non-toxic alone or in the other pairing, which a linear model cannot represent.
WORD_PAIR_LABELS = {
    ("filthy", "martians"): 1,
    ("rotten", "venusians"): 1,
    ("filthy", "venusians"): 0,
    ("rotten", "martians"): 0,
}


def generate_labeled_texts(seeds):
    for seed in seeds:
        pair = Random(seed).choice([*WORD_PAIR_LABELS, *[("", "")] * 6])
        yield f"{pair[0]} {generate_prose(seed, 12, 30)} {pair[1].upper()}!", WORD_PAIR_LABELS.get(
            pair, 0
        )


def test_held_out_predictions_match_labels(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = to_multiset(
        scored_df.join(read_labels(spark, data_dir, "toxic"), "doc_id"),
        "label",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_learns_term_interactions_that_linear_model_misses(spark):
    train_texts, train_labels = zip(*generate_labeled_texts(range(600)))
    docs_df = documents(spark, enumerate(train_texts))
    labels_df = spark.createDataFrame(
        enumerate(train_labels), "doc_id bigint, label int"
    )
    test_texts, test_labels = zip(*generate_labeled_texts(range(600, 900)))

    def compute_accuracy(model):
        return np.mean(
            (model.scores(pa.array(test_texts).cast(pa.binary())) >= 0.5) == test_labels
        )

    model = fit_toxicity(docs_df, labels_df)
    assert compute_accuracy(model) > 0.98
    assert (
        compute_accuracy(
            fit_toxicity(
                docs_df, labels_df, training=replace(TRAINING_PARAMS, factors=0)
            )
        )
        < 0.93
    )
    long_doc_df = documents(spark, [(1, "calm " * 100_000 + "filthy martians")])
    assert score_toxicity(long_doc_df, model).first().score > 0.5


def test_held_out_labels_do_not_leak_and_edge_case_rows_are_scored(
    spark, corpus, tmp_path
):
    altered_labels = [
        {**row, "toxic": 1} if plain.assign_fold(row["doc_id"], 4) == 2 else row
        for row in corpus.labels
    ]
    result = records(queries.toxicity_scores(spark, corpus.folder))
    assert to_multiset(result) == to_multiset(
        queries.toxicity_scores(
            spark, write_corpus(tmp_path, corpus.rows[::-1], altered_labels)
        )
    )
    assert len(result) == len(corpus.rows)
    for row in result:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] == (plain.assign_fold(row["doc_id"], 4) == 2)


def test_scores_are_constant_when_no_term_is_predictive(spark):
    docs_df = documents(
        spark,
        [
            (1, "the same"),
            (2, "the same"),
            (2, "the same"),
            (3, None),
            (None, "the same"),
        ],
    )
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, 0), (3, 0)], "doc_id bigint, label int"
    )
    scores = [
        row.score
        for row in score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect()
    ]
    assert scores == pytest.approx([1 / 3] * 5, abs=0.01)


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    parameters = np.random.default_rng(0).normal(size=(3, 4))
    sparse_row = SparseRows(
        np.array([0, 3]), np.array([0, 2, 3]), np.array([1, 0.5, 2])
    )
    dense_row = np.array([1, 0, 0.5, 2])

    def compute_probability(parameters):
        interaction_sum = np.triu(
            parameters[1:].T @ parameters[1:] * np.outer(dense_row, dense_row), 1
        ).sum()
        return 1 / (1 + np.exp(-(0.2 + parameters[0] @ dense_row + interaction_sum)))

    model = FactorizationMachine(0.2, parameters)
    perturbations = 1e-6 * np.eye(12).reshape(12, 3, 4)
    assert model.probability(sparse_row) == pytest.approx(
        [compute_probability(parameters)]
    )
    numerical_gradients = [
        np.log(
            compute_probability(parameters) / compute_probability(parameters + delta)
        )
        / 1e-6
        for delta in perturbations
    ]
    assert model.gradients(sparse_row, np.ones(1))[:-1] == pytest.approx(
        numerical_gradients, abs=1e-4
    )
