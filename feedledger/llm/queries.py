"""Queries that run each text operator, with its production settings, on all documents in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm.corpus import (
    EOS_ID,
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    is_language_model_holdout,
    read_benchmark,
    read_documents,
    read_labels,
    is_toxicity_holdout,
)
from feedledger.llm.decontamination import measure_contamination
from feedledger.llm.files import resolve_tokenizer_path
from feedledger.llm.language_model import fit_language_model
from feedledger.llm.licenses import scan_licenses
from feedledger.llm.pieces import encode_pieces
from feedledger.llm.pii import PERSONAL_KINDS, find_pii
from feedledger.llm.quality_rules import fit_quality_trees, score_quality
from feedledger.llm.simhash import cluster_by_simhash
from feedledger.llm.text_statistics import COUNT_COLUMNS
from feedledger.llm.token_store import write_token_store
from feedledger.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from feedledger.llm.weak_labels import classify_quality, fit_quality_classifier
from feedledger.session import new_scratch_path


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    encoded = encode_pieces(
        read_documents(spark, sf_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        verify=True,
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "ids")


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, then fetch each by key and return its offset, length and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    store = write_token_store(
        read_documents(spark, sf_dir), store_path, tokenizer_path, EOS_ID, by_word=True
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("payload").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and its results from the fixed rules and from trees fitted on the quality labels."""
    docs = read_documents(spark, sf_dir)
    model = fit_quality_trees(docs, read_labels(spark, sf_dir, "quality"))
    return score_quality(docs, model).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "score"
    )


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest for the four ``PERSONAL_KINDS``, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PERSONAL_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PERSONAL_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    docs = read_documents(spark, sf_dir)
    model = fit_toxicity(
        docs, read_labels(spark, sf_dir, "toxic").filter(~is_toxicity_holdout())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a weakly supervised classifier trained on heuristics instead of labels."""
    docs = read_documents(spark, sf_dir)
    return classify_quality(docs, fit_quality_classifier(docs)).select(
        "doc_id", "score", "kept"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under unigram and trigram models trained without the holdout set."""
    held_out = is_language_model_holdout()
    model, scores = fit_language_model(
        read_documents(spark, sf_dir), new_scratch_path(spark, "model"), ~held_out
    )
    train_tokens = F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document mentions by name and those whose notice text it contains."""
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_by_simhash(read_documents(spark, sf_dir), shingle=4, distance=4)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the benchmark items it overlaps."""
    return measure_contamination(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
