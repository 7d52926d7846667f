"""Turn raw documents into token ids: filter toxic text, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes a session, the output of the previous stage, and the data directory. All but the last
preserve the input schema, including extra columns. In every stage, null text is treated as empty, a null
id is a regular id, long texts are not truncated and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    read_benchmark,
    read_documents,
    read_labels,
    is_toxicity_holdout,
)
from feedledger.llm.decontamination import drop_contaminated
from feedledger.llm.files import resolve_tokenizer_path
from feedledger.llm.pieces import encode_pieces
from feedledger.llm.pii import mask_pii
from feedledger.llm.simhash import drop_near_duplicates
from feedledger.llm.toxicity import drop_toxic, fit_toxicity
from feedledger.session import build_session, shuffle_cleanup, new_scratch_path
from feedledger.sinks.locations import write_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop rows scoring 0.3 or more. Duplicates score the same."""
    train_labels = read_labels(spark, sf_dir, "toxic").filter(~is_toxicity_holdout())
    return drop_toxic(docs, fit_toxicity(read_documents(spark, sf_dir), train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Duplicate rows form one cluster, as do all empty texts."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. Duplicate rows get the same result."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    masked = mask_pii(docs)
    return (
        masked.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip``, overwriting any existing columns with those names."""
    return encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), verify=True
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with shuffle_cleanup(spark):
            docs = write_parquet(result, f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="a folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="a new Parquet folder")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
