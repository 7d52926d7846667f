"""Test the label model on votes of known accuracy, and the classifier against labels not used in training."""

import numpy as np
import pytest

from feedledger.llm import queries
from feedledger.llm.corpus import read_labels
from feedledger.llm.weak_labels import (
    classify_quality,
    fit_label_model,
    fit_quality_classifier,
)
from tests.llm import plain
from tests.llm.corpora import documents
from tests.support import to_multiset, records


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.95, 0.9, 0.8, 0.97, 0.5]
    accuracy_on_bad = [0.9, 0.6, 0.85, 0.4, 0.5]
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.75)
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), catches=(0, 1)
    )
    estimates = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert estimates == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_classifier_predictions_match_labels(spark, sample_dir):
    classified_df = queries.quality_classifier(spark, sample_dir).join(
        read_labels(spark, sample_dir, "quality"), "doc_id"
    )
    confusion_matrix = to_multiset(classified_df, "label", "kept")
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )


def test_edge_case_rows_are_scored(spark, corpus):
    docs_df = documents(spark, corpus.rows)
    result = records(
        classify_quality(docs_df, fit_quality_classifier(docs_df, sample_rows=150))
    )
    assert len(result) == len(corpus.rows) and len(
        to_multiset(result, "text", "score")
    ) == len(to_multiset(result, "text"))
    for row in result:
        assert 0 < row["score"] <= 1 if plain.words(row["text"]) else row["score"] == 0
        assert (row["kept"], row["label"]) == (row["score"] >= 0.5, "extra")
