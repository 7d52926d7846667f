"""Readers for the text tables in a data directory, plus the tokenizer files and holdout splits the jobs use."""

from pyspark.sql import Column, DataFrame, SparkSession

from feedledger.llm.columns import fold_index
from feedledger.operators.groups import spread
from feedledger.sources.tables import scan_parquet, table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spread(scan_parquet(spark, table_path(data_dir, "documents")))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (``quality`` or ``toxic``) as ``label``. Only some documents are labelled."""
    return scan_parquet(spark, table_path(data_dir, "labels")).selectExpr(
        "doc_id", f"{label_col} AS label"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``item_id`` and ``text`` of the evaluation items that must be excluded from the training data."""
    return scan_parquet(spark, table_path(data_dir, "benchmark"))


def is_toxicity_holdout() -> Column:
    """Flag the 25% of rows held out from toxicity training so they can be used to measure accuracy."""
    return fold_index(4) == 2


def is_language_model_holdout() -> Column:
    """Flag the 20% of rows held out from language model training."""
    return fold_index(5) == 1
