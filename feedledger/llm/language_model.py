"""Distributed trigram language model, stored as sharded Elias-Fano tries.

No n-grams are pruned, and the model is never collected or broadcast. N-grams are hash-partitioned by
their last two words, both for counting during training and for lookups during scoring, so a task
memory-maps only the shards it has requests for.

Given counts ``c``, probabilities are smoothed with hierarchical Dirichlet priors and sum to one::

    P(w)        = (c(w) + 0.5) / (N + 0.5 * (V + 1))
    P(w | v)    = (c(v, w) + a * P(w)) / (c(v) + a)              a = pair_prior + pair_share * c(v)
    P(w | u, v) = (P(w | v) + c(u, v, w) / b) * b / (c(u, v) + b)          b = triple_prior

The last factor, the backoff weight, is the only term not available in the shard of ``(v, w)``. It
depends only on ``(u, v)``, so that bigram's shard applies it one token earlier, which leaves the
document's total unchanged. A document's first token has the end-of-text token as its only context.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm import varints
from feedledger.llm.files import resolve_new_directory, publishing, read_file
from feedledger.llm.ngram_trie import NgramTrie, build_trie_levels, serialize
from feedledger.llm.tasks import (
    Columns,
    split_batches_by_key,
    map_batches,
    slice_by_size,
)
from feedledger.llm.vocabulary import Vocabulary, encode, in_blocks, build_vocabulary
from feedledger.llm.words import mix64
from feedledger.session import shuffle_cleanup, get_task_count
from feedledger.sinks.locations import spool

# Log probabilities are quantized to integer multiples of this step, which takes about 11 bits each.
QUANTIZATION_STEP = 1 / 256

# Lookup requests are the largest shuffle. Scoring in multiple passes limits how much of it is on disk at once.
_SCORING_PASSES = 2

_TRIGRAM_COLUMNS = ("previous", "word", "earlier")
_COUNT_COLUMNS = (*_TRIGRAM_COLUMNS, "count")
_COUNTS_DDL = "shard bigint, " + ", ".join(f"{name} binary" for name in _COUNT_COLUMNS)
_LOOKUP_REQUESTS_DDL = "shard bigint, block bigint, " + ", ".join(
    f"{name} binary" for name in (*_TRIGRAM_COLUMNS, "place")
)

_Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class SmoothingParams:
    """Dirichlet pseudo-counts that weight the next lower-order model. See the module docstring for the formulas."""

    pair_prior: float = 200.0
    pair_share: float = 1.0
    triple_prior: float = 100.0


@dataclass(frozen=True)
class LanguageModel:
    """Handle to a fitted model: the directory holding its vocabulary and shards, plus the metadata every task needs."""

    path: str
    shards: int
    vocabulary: Vocabulary
    smoothing: SmoothingParams

    @classmethod
    def open(cls, path: str) -> "LanguageModel":
        metadata = json.loads(read_file(f"{path}/model.json").to_pybytes())
        vocabulary = Vocabulary(
            **{**metadata["vocabulary"], "path": f"{path}/vocabulary"}
        )
        return cls(
            path,
            metadata["shards"],
            vocabulary,
            SmoothingParams(**metadata["smoothing"]),
        )

    def shard_path(self, shard_id: int) -> str:
        return f"{self.path}/shards/{shard_id:07d}.trie"

    def shard_of(self, *key_columns: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(key_columns[0]), np.uint64)
        for ids in key_columns:
            hashes = hashes * 0x9E3779B97F4A7C15 + ids.view(np.uint64)
        return ((mix64(hashes) >> 32) * self.shards >> 32).astype(
            np.min_scalar_type(self.shards)
        )

    def pair_probability(
        self,
        context_ids: np.ndarray,
        word_ids: np.ndarray,
        bigram_counts: np.ndarray | int,
    ) -> np.ndarray:
        context_counts = self.vocabulary.count(context_ids)
        prior = self.smoothing.pair_prior + self.smoothing.pair_share * context_counts
        return (bigram_counts + prior * self.vocabulary.probability(word_ids)) / (
            context_counts + prior
        )


def fit_language_model(
    docs: DataFrame,
    path: str,
    train_filter: Column | None = None,
    smoothing: SmoothingParams = SmoothingParams(),
    shard_tokens: int = 750_000,
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the rows matching ``train_filter`` (default: all) and write it to the new directory ``path``.

    Returns the model and the ``score_texts`` output for all rows, which avoids re-reading the input.
    Each shard covers about ``shard_tokens`` tokens and needs roughly 200 bytes per token to build. Null
    and empty texts contain only the end-of-text token, and duplicate rows are counted every time. A
    model fitted on no rows assigns probability 1 to every text.
    """
    spark = docs.sparkSession
    path = resolve_new_directory(spark, path)
    with in_blocks(
        docs, F.lit(True) if train_filter is None else train_filter
    ) as blocks:
        vocabulary = build_vocabulary(blocks, f"{path}/vocabulary")
        encoded_df = encode(blocks, vocabulary)
    num_shards = max(get_task_count(spark), math.ceil(vocabulary.tokens / shard_tokens))
    model = LanguageModel(path, num_shards, vocabulary, smoothing)
    _build_model_shards(encoded_df.filter("learned").select("block", "tokens"), model)
    with publishing(f"{path}/model.json") as file:
        file.write(json.dumps(asdict(model)).encode())
    return model, _score(encoded_df, model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the log10 probability of the whole text, accurate to one quantization step per token.
    ``base_score`` is the same under the unigram model. A null or empty text is scored as a single
    end-of-text token. Null ids and duplicate rows are scored normally, and other columns are ignored.
    """
    with in_blocks(docs, F.lit(False)) as blocks:
        return _score(encode(blocks, model.vocabulary), model)


def _build_model_shards(encoded_df: DataFrame, model: LanguageModel) -> None:
    """Shuffle all trigrams to their shards and write one trie per shard.

    A bigram is never more frequent than its rarer word, so only a bigram of two very frequent words can
    skew a shard. Trigrams ending in such a hot key are pre-aggregated, first within each block and then
    after partitioning by all three words.
    """
    spark = encoded_df.sparkSession
    num_hot_words = model.vocabulary.words_above(
        model.vocabulary.tokens / model.shards / 4
    )

    def partition_trigrams(
        batches: Iterator[pa.RecordBatch], hot: bool
    ) -> Iterator[Columns]:
        for _, rows in split_batches_by_key(batches, "block"):
            trigrams = _extract_trigrams(
                *varints.decode_varints(rows["tokens"]), model.vocabulary
            )
            selected = np.flatnonzero(
                (np.maximum(trigrams["previous"], trigrams["word"]) < num_hot_words)
                == hot
            )
            counts = {
                **{name: ids[selected] for name, ids in trigrams.items()},
                "count": np.ones(len(selected), np.int64),
            }
            yield (
                _pack_by_shard(_sum_trigram_counts(counts), model, _TRIGRAM_COLUMNS)
                if hot
                else _pack_by_shard(counts, model)
            )

    def merge_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _pack_by_shard(_sum_trigram_counts(counts), model)
            for _, counts in _unpack_messages(batches)
        )

    cold_df = map_batches(
        encoded_df, partial(partition_trigrams, hot=False), _COUNTS_DDL
    )
    hot_df = map_batches(encoded_df, partial(partition_trigrams, hot=True), _COUNTS_DDL)
    hot_df = map_batches(_shuffle_messages(hot_df), merge_partial_counts, _COUNTS_DDL)
    all_shards_df = (
        spark.range(model.shards)
        .toDF("shard")
        .withColumns({name: F.lit(b"") for name in _COUNT_COLUMNS})
    )
    messages_df = _shuffle_messages(
        cold_df.unionByName(hot_df).unionByName(all_shards_df)
    )
    written_shards_df = map_batches(
        messages_df, partial(_write_tries, model=model), "shard bigint"
    )
    with shuffle_cleanup(spark):
        written_shards_df.write.format("noop").mode("append").save()


def _write_tries(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[Columns]:
    prior = model.smoothing.triple_prior
    for shard_id, counts in _unpack_messages(batches):
        (contexts, bigrams, trigrams), leaf_ids = build_trie_levels(
            [counts.pop(name) for name in _TRIGRAM_COLUMNS]
        )
        trigram_counts = np.bincount(leaf_ids, counts["count"])
        bigram_counts = np.bincount(trigrams.parents, trigram_counts)
        bigram_probs = model.pair_probability(
            contexts.words[bigrams.parents], bigrams.words, bigram_counts
        )
        backoff_weights = np.where(
            bigrams.words == model.vocabulary.end_id, 1, prior / (bigram_counts + prior)
        )

        has_full_context = trigrams.words != model.vocabulary.unknown_id
        trigrams = trigrams._make(column[has_full_context] for column in trigrams)
        unnormalized_probs = (
            bigram_probs[trigrams.parents] + trigram_counts[has_full_context] / prior
        )
        log_probs = [
            _quantise_log_probs(bigram_probs * backoff_weights),
            _quantise_log_probs(unnormalized_probs * backoff_weights[trigrams.parents]),
        ]
        with publishing(model.shard_path(shard_id)) as file:
            file.write(serialize([contexts, bigrams, trigrams], log_probs))
        yield {"shard": [shard_id]}


def _score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Score encoded texts. Any task can memory-map any shard, so Spark can split a skewed shard's requests across tasks."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, rows in split_batches_by_key(batches, "block"):
            tokens, offsets = varints.decode_varints(rows["tokens"])
            doc_indices = np.repeat(rows["place"].to_numpy(), np.diff(offsets))
            requests = _pack_by_shard(
                {
                    **_extract_trigrams(tokens, offsets, model.vocabulary),
                    "place": doc_indices,
                },
                model,
            )
            yield {**requests, "block": np.full(len(requests["shard"]), block_id)}

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, shard_batches in groupby(
            split_batches_by_key(batches, "shard"), itemgetter(0)
        ):
            trie = NgramTrie(read_file(model.shard_path(shard_id)))
            for rows in (
                batch[chunk]
                for _, batch in shard_batches
                for chunk in slice_by_size(batch["word"], 2**20)
            ):
                log_probs = _lookup_log_probs(
                    trie,
                    [
                        varints.decode_varints(rows[name])[0]
                        for name in _TRIGRAM_COLUMNS
                    ],
                    model,
                )
                doc_indices, offsets = varints.decode_varints(rows["place"])
                doc_starts = np.union1d(
                    offsets[:-1], np.flatnonzero(np.diff(doc_indices)) + 1
                )
                partial_sums = np.add.reduceat(log_probs, doc_starts)
                message_offsets = np.searchsorted(doc_starts, offsets)
                yield {
                    "block": rows["block"],
                    "place": varints.encode_varints(
                        doc_indices[doc_starts], message_offsets
                    ),
                    "quanta": varints.encode_varints(
                        varints.zigzag_encode(partial_sums), message_offsets
                    ),
                }

    def sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, responses in _unpack_messages(
            batches, "block", ("place", "quanta")
        ):
            sums = np.bincount(
                responses["place"], varints.zigzag_decode(responses["quanta"])
            )
            yield {
                "block": np.full(len(sums), block_id),
                "place": np.arange(len(sums)),
                "score": sums * QUANTIZATION_STEP,
            }

    def run_scoring_pass(pass_index: int) -> DataFrame:
        pass_df = encoded_df.filter(
            F.pmod(F.xxhash64("block"), F.lit(_SCORING_PASSES)) == pass_index
        )
        requests_df = map_batches(
            pass_df.select("block", "place", "tokens"),
            build_requests,
            _LOOKUP_REQUESTS_DDL,
        )
        requests_df = requests_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        responses_df = map_batches(
            requests_df, process_requests, "block bigint, place binary, quanta binary"
        )
        return spool(
            map_batches(
                _shuffle_messages(responses_df, "block"),
                sum_scores,
                "block bigint, place bigint, score double",
            )
        )

    with shuffle_cleanup(encoded_df.sparkSession):
        scores_df = reduce(
            DataFrame.unionByName, map(run_scoring_pass, range(_SCORING_PASSES))
        )
    return encoded_df.join(scores_df, ["block", "place"]).select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    )


def _lookup_log_probs(
    trie: NgramTrie, trigram_columns: list[np.ndarray], model: LanguageModel
) -> np.ndarray:
    """Return each token's quantized contribution to its text's log probability, using the longest matching n-gram."""
    (contexts, bigrams, trigrams), leaf_ids = build_trie_levels(trigram_columns)
    _, bigram_nodes, trigram_nodes = trie.find([contexts, bigrams, trigrams])
    bigram_log_probs, trigram_log_probs = trie.values

    log_probs = np.zeros(len(bigram_nodes), np.int64)
    is_unseen_bigram = bigram_nodes < 0
    log_probs[is_unseen_bigram] = _quantise_log_probs(
        model.pair_probability(
            contexts.words[bigrams.parents[is_unseen_bigram]],
            bigrams.words[is_unseen_bigram],
            0,
        )
    )
    log_probs[~is_unseen_bigram] = bigram_log_probs[bigram_nodes[~is_unseen_bigram]]
    log_probs = log_probs[trigrams.parents]
    is_seen_trigram = trigram_nodes >= 0
    log_probs[is_seen_trigram] = trigram_log_probs[trigram_nodes[is_seen_trigram]]
    return log_probs[leaf_ids]


def _extract_trigrams(
    tokens: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> _Arrays:
    """Return each token with its two predecessors. Each text's end-of-text token serves as context for the next text."""
    second_previous = np.roll(tokens, 2)
    second_previous[offsets[:-1]] = vocabulary.unknown_id
    return {"previous": np.roll(tokens, 1), "word": tokens, "earlier": second_previous}


def _pack_by_shard(
    columns: _Arrays,
    model: LanguageModel,
    key_columns: Iterable[str] = _TRIGRAM_COLUMNS[:2],
) -> Columns:
    """Hash-partition rows by ``key_columns`` and return one varint-encoded message per non-empty shard."""
    shard_ids = model.shard_of(*(columns[name] for name in key_columns))
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(np.diff(shard_ids[order].astype(np.int64), prepend=-1))
    packed = {
        name: varints.encode_varints(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return {"shard": shard_ids[order[starts]], **packed}


def _shuffle_messages(
    messages_df: DataFrame, partition_key: str = "shard"
) -> DataFrame:
    return messages_df.repartition(partition_key).sortWithinPartitions(partition_key)


def _unpack_messages(
    batches: Iterator[pa.RecordBatch],
    partition_key: str = "shard",
    column_names: Iterable[str] = _COUNT_COLUMNS,
) -> Iterator[tuple[int, _Arrays]]:
    """Group messages by ``partition_key`` and yield each key with its decoded columns."""
    for key, key_batches in groupby(
        split_batches_by_key(batches, partition_key), itemgetter(0)
    ):
        messages = pa.concat_batches([batch for _, batch in key_batches])
        yield key, {
            name: varints.decode_varints(messages[name])[0] for name in column_names
        }


def _sum_trigram_counts(counts: _Arrays) -> _Arrays:
    (contexts, bigrams, trigrams), leaf_ids = build_trie_levels(
        [counts[name] for name in _TRIGRAM_COLUMNS]
    )
    return {
        "previous": contexts.words[bigrams.parents[trigrams.parents]],
        "word": bigrams.words[trigrams.parents],
        "earlier": trigrams.words,
        "count": np.bincount(leaf_ids, counts["count"]).astype(np.int64),
    }


def _quantise_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / QUANTIZATION_STEP).astype(np.int64)
