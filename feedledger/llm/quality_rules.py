"""Quality filtering using two fixed rules and gradient-boosted trees over document statistics."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedledger.llm.boosted_trees import BoostingParams, TreeEnsemble, fit_boosted_trees
from feedledger.llm.samples import sample_labelled_documents
from feedledger.llm.tasks import Columns, add_batch_columns
from feedledger.llm.text_statistics import (
    RATIO_COLUMNS,
    STATISTICS_DDL,
    add_statistics,
    measure,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

FEATURES = ("n_words", *RATIO_COLUMNS)

# Regardless of the labels, more noise or repetition never raises the score, and more plain words never lower it.
MONOTONE_CONSTRAINTS = {
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "capital_share": -1,
    "top_word_share": -1,
    "stutter_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "letter_share": 1,
    "plain_word_share": 1,
}


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit boosted trees on at most ``sample_rows`` documents. In ``labels``, a ``label`` of 1 means good quality.

    Only statistics, not text, are collected to the driver. See ``sample_labelled_documents`` for how null
    and duplicate labels are handled. With no labels, every document scores 0.5 and meets the default threshold.
    """
    sample = add_statistics(
        sample_labelled_documents(docs, labels, sample_rows)
    ).select("doc_id", "label", *FEATURES)
    table = sample.toArrow().sort_by("doc_id")
    feature_constraints = [monotone_constraints.get(name, 0) for name in FEATURES]
    return fit_boosted_trees(
        _build_feature_matrix(table),
        table["label"].to_numpy(),
        feature_constraints,
        boosting,
    )


def score_quality(
    docs: DataFrame, model: TreeEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Add the ``text_statistics`` columns plus ``base_failed``, ``score`` and ``kept``, without a shuffle.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty ones) or with more than
    30% of their words in repeated windows. Other texts are kept if their score is at least ``threshold``.
    Rows are scored independently, regardless of their ids. Existing columns with these names are overwritten.
    """

    def score_batch(texts: pa.Array) -> Columns:
        columns = measure(texts)
        n_words = columns["n_words"]
        score = model.probability(_build_feature_matrix(columns))
        failed = (n_words < MIN_WORDS) | (
            100 * columns["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return {
            **columns,
            "base_failed": failed,
            "score": score,
            "kept": ~failed & (score >= threshold),
        }

    return add_batch_columns(
        docs,
        score_batch,
        f"{STATISTICS_DDL}, base_failed boolean, score double, kept boolean",
    )


def _build_feature_matrix(statistics: Columns | pa.Table) -> np.ndarray:
    return np.stack(
        [np.asarray(statistics[name], np.float64) for name in FEATURES], axis=1
    )
