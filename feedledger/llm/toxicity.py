"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words and their byte prefixes, so inflected forms missing from the labelled data
still match. Each term has a linear weight plus latent factors that model pairwise interactions: an
insult and the name of a group can be harmless separately but toxic together. Term counts are saturated
but not normalised by length, so abusive content is not diluted by the surrounding text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm.columns import temp_column_name
from feedledger.llm.factorization import (
    SPARSE_DDL,
    FactorizationMachine,
    SparseRows,
    TrainingParams,
    fit_factorization_machine,
)
from feedledger.llm.samples import sample_labelled_documents
from feedledger.llm.tasks import Columns, add_batch_columns
from feedledger.llm.words import (
    NO_PUNCTUATION_TABLE,
    WordBatch,
    hash_terms,
    counts_to_offsets,
    mix64,
)
from feedledger.sinks.locations import spool

TOXICITY_THRESHOLD = 0.3
STEM_BYTES = (4, 5, 6, 7)
TRAINING_PARAMS = TrainingParams(factors=4, l1=0.3, l2=0.02, batch_rows=2048)

# Critical value of the likelihood-ratio test (G-test) for term-label independence at p = 0.05.
_MIN_CHI_SQUARED = 3.84
# Even weak terms are significant in large samples, so also require this much mutual information with the label, in nats.
_MIN_INFORMATION = 0.0004

# Maximum number of non-zero entries in the training matrix, at 16 bytes each.
MAX_CELLS = 5_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected terms, and a factorization machine with one feature per term."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_indices, word_ids, terms = _extract_terms(texts)
        feature_ids = (
            pc.index_in(terms.ravel(), pa.array(self.terms))
            .fill_null(-1)
            .to_numpy()
            .reshape(terms.shape)
        )
        matched = np.flatnonzero((feature_ids >= 0).any(axis=1)[word_ids])
        word_indices, form_indices = np.nonzero(feature_ids[word_ids[matched]] >= 0)
        counts = SparseRows.counting(
            text_indices[matched[word_indices]],
            feature_ids[word_ids[matched[word_indices]], form_indices],
            len(texts),
        )
        return self.machine.probability(_saturate_counts(counts))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    max_terms: int = 4096,
    training: TrainingParams = TRAINING_PARAMS,
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` documents. A ``label`` of 1 in ``labels`` marks a document as toxic.

    Exact duplicates and most near duplicates in the sample count once. Spark counts terms per class and
    selects as features the ``max_terms`` most strongly associated with toxicity, or fewer if the matrix
    would exceed ``MAX_CELLS``. Only those terms are collected to the driver. See ``sample_labelled_documents``
    for how null and duplicate labels are handled. If there are no toxic examples, every score is zero.
    """
    featurized = add_batch_columns(
        sample_labelled_documents(docs, labels, sample_rows),
        _extract_terms_and_sketch,
        f"{SPARSE_DDL}, sketch bigint",
    )
    featurized = spool(featurized.drop("text"))
    deduplicated = spool(
        featurized.groupBy("sketch", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    num_docs, num_toxic = deduplicated.agg(F.count("*"), F.sum("label")).first()
    if not num_toxic:
        return ToxicityModel(
            np.zeros(0, np.int32), FactorizationMachine(-np.inf, np.zeros((1, 0)))
        )

    # Safe to broadcast: this side is no larger than the sample.
    sample = featurized.join(F.broadcast(deduplicated), "doc_id", "left_semi")
    doc_terms = sample.select(
        "doc_id",
        "label",
        F.inline(F.arrays_zip("terms", "amounts")).alias("term", "amount"),
    )
    top_terms = (
        _select_informative_terms(doc_terms, num_docs, num_toxic)
        .limit(max_terms)
        .toArrow()
    )
    terms = np.sort(
        top_terms["term"].to_numpy()[np.cumsum(top_terms["docs"]) <= MAX_CELLS]
    )
    entries = (
        doc_terms.filter(f"term IN ({', '.join(map(str, terms)) or 'NULL'})")
        .drop("label")
        .toArrow()
    )
    entries = entries.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    examples = deduplicated.toArrow().sort_by("doc_id")

    row_offsets = np.append(
        np.searchsorted(entries["doc_id"], examples["doc_id"]), len(entries)
    )
    features = SparseRows(
        row_offsets,
        np.searchsorted(terms, entries["term"]),
        entries["amount"].to_numpy(),
    )
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            features, examples["label"].to_numpy(), len(terms), training
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability that the text is toxic. Requires no shuffle.

    The score depends only on the text, which is never truncated, so identical texts get equal scores. A null
    or empty text scores the same as one with no model terms. An existing ``output_col`` is replaced.
    """
    return add_batch_columns(
        docs, lambda texts: {output_col: model.scores(texts)}, f"{output_col} double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index and vocabulary id, plus a row of 31-bit term hashes per vocabulary entry."""
    words = WordBatch(texts, NO_PUNCTUATION_TABLE)
    word_ids, vocabulary = words.encoded()
    lowercased = pc.utf8_lower(vocabulary.cast(pa.large_string())).cast(
        pa.large_binary()
    )
    stem_hashes = [
        mix64(hash_terms(pc.binary_slice(lowercased, 0, length)))
        for length in STEM_BYTES
    ]
    hashes = (np.stack([hash_terms(lowercased), *stem_hashes], axis=1) >> 33).astype(
        np.int32
    )
    hashes[:, 1:][pc.binary_length(lowercased).to_numpy()[:, None] < STEM_BYTES] = -1
    return words.owners, word_ids, hashes


def _extract_terms_and_sketch(texts: pa.Array) -> Columns:
    """Return each text's terms and ``sketch``, a MinHash of its five-word shingles that near duplicates usually share."""
    text_indices, word_ids, terms = _extract_terms(texts)
    word_indices, form_indices = np.nonzero(terms[word_ids] >= 0)
    counts = SparseRows.counting(
        text_indices[word_indices],
        terms[word_ids[word_indices], form_indices],
        len(texts),
    )

    word_counts = np.bincount(text_indices, minlength=len(texts))
    positions = (
        np.arange(len(text_indices)) - counts_to_offsets(word_counts)[text_indices]
    )
    hashes = terms[word_ids, 0].astype(np.uint64)
    shingles = np.zeros(len(text_indices), np.uint64)
    for lag in range(5):
        shingles = mix64(shingles + np.roll(hashes, lag) * (positions >= lag))
    is_complete = positions >= np.minimum(word_counts - 1, 4)[text_indices]
    sketches = np.full(len(texts), 2**64 - 1, np.uint64)
    np.minimum.at(sketches, text_indices[is_complete], shingles[is_complete])
    return {**_saturate_counts(counts).to_arrow(), "sketch": sketches.view(np.int64)}


def _saturate_counts(counts: SparseRows) -> SparseRows:
    """Map each term count ``n`` to ``2 - 1 / n``, so 1 stays 1, 2 becomes 1.5 and large counts approach 2."""
    return replace(counts, values=(2 - 1 / counts.values).astype(np.float32))


def _select_informative_terms(
    doc_terms: DataFrame, num_docs: int, num_toxic: float
) -> DataFrame:
    """Return the terms significantly over-represented in toxic documents, ordered by descending G-statistic."""

    def g_contribution(observed: Column, expected: Column) -> Column:
        return F.when(
            (observed > 0) & (expected > 0), 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    counts = doc_terms.groupBy("term").agg(
        F.count("*").alias("docs"), F.sum("label").alias("hits")
    )
    doc_freq = F.col("docs")
    toxic_freq = F.col("hits")
    toxic_rate = num_toxic / num_docs
    g_statistic = sum(
        g_contribution(observed, group_size * toxic_rate)
        + g_contribution(group_size - observed, group_size * (1 - toxic_rate))
        for observed, group_size in (
            (toxic_freq, doc_freq),
            (num_toxic - toxic_freq, num_docs - doc_freq),
        )
    )
    scored = counts.filter(toxic_freq > doc_freq * toxic_rate).withColumn(
        "evidence", g_statistic
    )
    significant = scored.filter(
        F.col("evidence") >= max(_MIN_CHI_SQUARED, 2 * num_docs * _MIN_INFORMATION)
    )
    return significant.orderBy(F.desc("evidence"), "term").select("term", "docs")
