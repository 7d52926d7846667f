"""A quality classifier trained by weak supervision, from the votes of overlapping labelling functions.

Each labelling function votes a document good or bad, or abstains. From their agreement over the whole
corpus, expectation-maximisation estimates each function's accuracy on good and on bad documents (Dawid
and Skene, 1979). The resulting posterior labels train a linear scorer on hashed word features. The scorer
needs no labelling functions at inference time, so it also covers texts on which all of them abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm.boosted_trees import sigmoid
from feedledger.llm.factorization import (
    SPARSE_DDL,
    FactorizationMachine,
    SparseRows,
    TrainingParams,
    fit_factorization_machine,
)
from feedledger.llm.samples import sample_labelled_documents
from feedledger.llm.tasks import add_batch_columns
from feedledger.llm.text_statistics import add_statistics
from feedledger.llm.words import CASE_SENSITIVE_TABLE, WordBatch, hash_terms, mix64
from feedledger.sinks.locations import spool

HASH_BITS = 16
TRAINING_PARAMS = TrainingParams(factors=0, l1=0.0, l2=0.05, batch_rows=256)

# The driver collects one count per vote combination, which is up to 3**n rows for n functions.
MAX_LABELLING_FUNCTIONS = 12

# Features with a lower relative frequency are dropped, capping a text of any length at about 1,500 features.
_MIN_SHARE = 0.001


class LabellingFunction(NamedTuple):
    """A threshold rule on one text statistic: good at or beyond ``good``, bad at or beyond ``bad``, else abstain."""

    statistic: str
    good: float
    bad: float
    min_words: int = 10

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 to abstain. Always abstains on texts shorter than ``min_words``."""
        normalized = (F.col(self.statistic) - self.bad) / (self.good - self.bad)
        label = F.when(normalized >= 1, 1).when(normalized <= 0, -1).otherwise(0)
        return F.when(F.col("n_words") >= self.min_words, label).otherwise(0)


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols_per_word", good=0.02, bad=0.1),
    LabellingFunction("exclamations_per_word", good=0.03, bad=0.2),
    LabellingFunction("letter_share", good=0.9, bad=0.8),
    LabellingFunction("capital_share", good=0.2, bad=0.4),
    LabellingFunction("plain_word_share", good=0.85, bad=0.7),
    LabellingFunction("sentence_end_share", good=0.03, bad=0.01, min_words=50),
    LabellingFunction("top_word_share", good=0.15, bad=0.25, min_words=30),
    LabellingFunction("stutter_share", good=0.05, bad=0.2),
    LabellingFunction("dup_line_share", good=0.1, bad=0.3),
    LabellingFunction("repeat_share", good=0.1, bad=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labelling function's accuracy on good and bad ones."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good, for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes > 0) @ good_vote_weights
            + (votes < 0) @ bad_vote_weights
        )


class QualityClassifier(NamedTuple):
    label_model: LabelModel
    scorer: FactorizationMachine


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    catches: tuple[float, float] = (0.2, 0.7),
    iterations: int = 200,
) -> LabelModel:
    """Fit the label model to distinct rows of votes and their counts.

    Each bad vote halves the initial probability of being good, which breaks the symmetry between the classes.
    Estimates are smoothed with pseudo-counts, so none is ever 0 or 1, even for a function that always abstains.

    Texts have unrelated kinds of defect, and each labelling function detects only one. ``catches`` therefore
    bounds its accuracy on bad documents; unconstrained, the bad class can collapse to the most common defect.
    """
    p_good = 0.5 ** (votes < 0).sum(axis=1)
    for _ in range(iterations):
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        model = LabelModel(
            float((good_counts.sum() + 1) / (counts.sum() + 2)),
            (good_counts @ (votes > 0) + 3) / (good_counts @ (votes != 0) + 4),
            np.clip(
                (bad_counts @ (votes < 0) + 2) / (bad_counts @ (votes != 0) + 4),
                *catches,
            ),
        )
        p_good, prev_p_good = model.posterior(votes), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
            break
    return model


def fit_quality_classifier(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_rows: int = 10_000,
    training_params: TrainingParams = TRAINING_PARAMS,
) -> QualityClassifier:
    """Fit the label model on all documents, then fit the scorer on at most ``sample_rows`` of them.

    Every labelling function abstains on a null or empty text. Duplicate rows each count towards the
    accuracies, and rows with a null id are not sampled. Empty input gives a scorer that always predicts 0.5.
    """
    if not 1 <= len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} heuristics")

    def to_matrix(votes: pa.ListArray) -> np.ndarray:
        return votes.flatten().to_numpy().reshape(len(votes), len(labelling_functions))

    votes_col = F.array(*(lf.vote() for lf in labelling_functions))
    votes_df = spool(
        add_statistics(docs.select("doc_id", "text")).select(
            "doc_id", votes_col.alias("votes")
        )
    )
    vote_counts = (
        votes_df.groupBy("votes")
        .count()
        .withColumn("order", F.col("votes").cast("string"))
        .toArrow()
        .sort_by("order")
    )
    model = fit_label_model(
        to_matrix(vote_counts["votes"].combine_chunks()),
        vote_counts["count"].to_numpy(),
    )

    labels = add_batch_columns(
        votes_df,
        lambda votes: {"label": model.posterior(to_matrix(votes))},
        "label double",
        F.col("votes"),
    )
    sample = add_batch_columns(
        sample_labelled_documents(docs, labels, sample_rows),
        lambda texts: _extract_features(texts).to_arrow(),
        SPARSE_DDL,
    )
    table = sample.drop("text").toArrow().sort_by("doc_id")
    scorer = fit_factorization_machine(
        SparseRows.from_arrow(table),
        table["label"].to_numpy(),
        2**HASH_BITS,
        training_params,
    )
    return QualityClassifier(model, scorer)


def classify_quality(
    docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``kept``, whether it is at least ``threshold``.

    A null or empty text scores 0. Rows are scored independently of each other and of their ids, with
    no shuffle. Existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        features = _extract_features(texts)
        scores = np.where(
            np.diff(features.bounds) > 0, classifier.scorer.probability(features), 0
        )
        return {"score": scores, "kept": scores >= threshold}

    return add_batch_columns(docs, score_batch, "score double, kept boolean")


def _extract_features(texts: pa.Array) -> SparseRows:
    """Hash each word, its first byte, its last byte and its length (0 if it repeats the previous word) into features.

    Each value is the square root of the feature's frequency per word, which normalizes for text length.
    """
    words = WordBatch(texts, CASE_SENSITIVE_TABLE)
    codes, dictionary = words.encoded()
    is_repeat = np.diff(words.owners << 32 | codes, prepend=-1) == 0
    feature_groups = (
        hash_terms(dictionary)[codes],
        words.spaced[words.offsets[:-1]],
        words.spaced[words.offsets[1:] - 2],
        np.where(is_repeat, 0, np.minimum(np.diff(words.offsets), 24)),
    )
    feature_keys = np.concatenate(
        [
            values.astype(np.uint64) << 2 | group_id
            for group_id, values in enumerate(feature_groups)
        ]
    )
    counts = SparseRows.counting(
        np.tile(words.owners, len(feature_groups)),
        mix64(feature_keys) >> (64 - HASH_BITS),
        len(texts),
    )
    frequencies = counts.values / words.counts[counts.owners]
    selected = np.flatnonzero(frequencies >= _MIN_SHARE)
    values = np.sqrt(frequencies[selected]).astype(np.float32)
    return SparseRows(
        np.searchsorted(selected, counts.bounds), counts.columns[selected], values
    )
