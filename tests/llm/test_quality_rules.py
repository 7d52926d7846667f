"""Test document statistics against a pure-Python reference, and the boosted trees against held-out labels."""

from collections import Counter

import numpy as np

from feedledger.llm import queries
from feedledger.llm.boosted_trees import BoostingParams, fit_boosted_trees
from feedledger.llm.corpus import read_documents, read_labels
from feedledger.llm.quality_rules import fit_quality_trees, score_quality
from feedledger.llm.text_statistics import COUNT_COLUMNS
from tests.llm import plain
from tests.llm.corpora import documents
from tests.support import to_multiset, records


def expected_quality_row(doc_id, text):
    words = plain.words(text)
    lines = [line for line in (text or "").split("\n") if plain.words(line)]
    ngram_counts = Counter(plain.runs(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(plain.runs(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_corpus_statistics_match_reference(spark, corpus):
    result = records(queries.quality_rules(spark, corpus.folder))
    assert to_multiset(result, "doc_id", *COUNT_COLUMNS, "base_failed") == Counter(
        expected_quality_row(*row) for row in corpus.rows
    )
    assert all(
        row["kept"] == (not row["base_failed"] and row["score"] >= 0.5)
        for row in result
    )


def test_only_fixed_rule_thresholds_apply_without_labels(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(
            f"w{i}" for i in [*range(n_repeated + n_unique), *range(n_repeated)]
        )

    docs_df = documents(
        spark,
        enumerate(
            [make_text(0, 19), make_text(0, 20), make_text(15, 70), make_text(15, 69)]
        ),
    )
    model = fit_quality_trees(
        docs_df, spark.createDataFrame([], "doc_id bigint, label int")
    )
    assert [row.kept for row in score_quality(docs_df, model).collect()] == [
        False,
        True,
        True,
        False,
    ]


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    labels_df = read_labels(spark, sample_dir, "quality")
    model = fit_quality_trees(
        docs_df, labels_df.filter("doc_id % 3 > 0"), sample_rows=200
    )
    scored_df = score_quality(
        docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), model
    ).filter("n_words >= 20")
    confusion_matrix = to_multiset(scored_df, "label", "kept")
    assert (
        confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((1500, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + 3 * (features[:, 0] - features[:, 1]) > 0
    ).astype(float)

    def compute_score_deltas(model, feature_index):
        grid = np.repeat(features[:60], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 60)
        return np.diff(model.probability(grid).reshape(60, 50))

    unconstrained, constrained = (
        fit_boosted_trees(features, labels, constraints, BoostingParams(trees=30))
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert np.mean((unconstrained.probability(features) > 0.5) == labels) > 0.93
    assert (
        compute_score_deltas(unconstrained, 0).min()
        < 0
        < compute_score_deltas(unconstrained, 1).max()
    )
    assert (
        compute_score_deltas(constrained, 0).min() >= -1e-12
        and compute_score_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_score_deltas(constrained, 2).min()
        < 0
        < compute_score_deltas(constrained, 2).max()
    )
