"""Size-limited sampling of training data for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.llm.columns import text_or_empty
from feedledger.sinks.locations import spool

_SAMPLING_HASH_RANGE = 2**62


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_rows`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and a ``label`` between 0 and 1; rows with a null in either are dropped.
    Duplicate ids are resolved by taking the maximum label and the lexicographically smallest text.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = spool(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )

    # Prefilter by hash so that each partition does not send its full top-k to the single task that applies the limit.
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 100) / max(valid_labels.count(), 1))
    sampled_labels = (
        valid_labels.filter(id_hash < int(fraction * _SAMPLING_HASH_RANGE))
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
