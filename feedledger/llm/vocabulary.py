"""Encode texts as word ids, using a vocabulary table that is never collected or broadcast.

A text's tokens are its words, with ASCII letters lowercased, followed by an end-of-sequence (EOS) token.
Words are identified by their 64-bit hash. Texts are processed in *blocks* of a few megabytes, and only a
block's distinct words are counted and joined with the vocabulary, so frequent words do not cause skew.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.llm import varints
from feedledger.llm.tasks import Columns, map_batches, slice_by_size, text_bytes
from feedledger.llm.words import (
    LOWER_CASE_TABLE,
    WordBatch,
    hash_terms,
    counts_to_offsets,
)
from feedledger.operators.ordered import with_row_number
from feedledger.session import shuffle_cleanup
from feedledger.sinks.locations import spool, spooling

BLOCK_BYTES = 2**22

_EOS_HASH = 0
_BLOCK_DDL = (
    "block bigint, doc_ids array<bigint>, learned array<boolean>, lengths array<bigint>, codes binary, "
    "words array<bigint>, counts array<bigint>"
)
_ENCODED_DDL = (
    "block bigint, place bigint, doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, "
    "tokens binary"
)


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary table at ``path``, plus a count histogram that lets any task look up a word's count by id.

    Ids are assigned by descending frequency, and ``words_with_count[i]`` words have the count ``counts[i]``.
    The distinct counts sum to at most the number of tokens, so there are fewer than ``sqrt(2 * tokens)`` of them.
    """

    path: str
    end_id: int
    counts: list[int]
    words_with_count: list[int]

    @cached_property
    def unknown_id(self) -> int:
        """The id shared by all out-of-vocabulary words, which equals the vocabulary size."""
        return sum(self.words_with_count)

    @cached_property
    def tokens(self) -> int:
        return sum(
            count * num_words
            for count, num_words in zip(self.counts, self.words_with_count)
        )

    def words_above(self, threshold: float) -> int:
        return sum(
            num_words
            for count, num_words in zip(self.counts, self.words_with_count)
            if count > threshold
        )

    def count(self, ids: np.ndarray) -> np.ndarray:
        counts, id_upper_bounds = self._steps
        return counts[np.searchsorted(id_upper_bounds, ids, "right")]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, with add-0.5 smoothing over the vocabulary and the unknown token."""
        return (self.count(ids) + 0.5) / (self.tokens + 0.5 * (self.unknown_id + 1))

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array([*self.counts, 0]), counts_to_offsets(self.words_with_count)[1:]


@contextmanager
def in_blocks(docs: DataFrame, learned: Column) -> Iterator[DataFrame]:
    """Yield the texts as a temporary table of blocks, deleted on exit. Only ``learned`` rows are counted."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(batch["text"], BLOCK_BYTES)
        ):
            words = WordBatch(rows["text"], LOWER_CASE_TABLE)
            codes, dictionary = words.encoded()
            codes = np.insert(codes, words.bounds[1:], len(dictionary))
            is_counted = np.repeat(
                rows["learned"].to_numpy(zero_copy_only=False), words.counts + 1
            )
            frequency_order = np.argsort(-np.bincount(codes), kind="stable")
            list_columns = {
                "doc_ids": rows["doc_id"],
                "learned": rows["learned"],
                "lengths": words.counts + 1,
                "words": np.append(hash_terms(dictionary).view(np.int64), _EOS_HASH)[
                    frequency_order
                ],
                "counts": np.bincount(codes[is_counted], minlength=len(dictionary) + 1)[
                    frequency_order
                ],
            }
            yield {
                "block": rows["number"][:1],
                "codes": varints.encode_varints(
                    np.argsort(frequency_order)[codes], np.array([0, len(codes)])
                ),
                **{
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in list_columns.items()
                },
            }

    texts = docs.select(
        F.monotonically_increasing_id().alias("number"),
        F.col("doc_id").cast("bigint"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
        text_bytes().alias("text"),
    )
    with spooling(docs.sparkSession) as spool_temp:
        yield spool_temp(map_batches(texts, build_blocks, _BLOCK_DDL))


def build_vocabulary(blocks: DataFrame, path: str) -> Vocabulary:
    """Count words across all blocks, assign their ids and write the vocabulary to a new table."""
    block_counts = blocks.select(
        F.inline(F.arrays_zip("words", "counts")).alias("word", "count")
    ).filter("count > 0")
    with shuffle_cleanup(blocks.sparkSession), spooling(
        blocks.sparkSession
    ) as spool_temp:
        word_counts = spool_temp(
            block_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        with_row_number(
            word_counts, [F.desc("count"), "word"], "id", first=0, keep=spool_temp
        ).write.parquet(path)

    eos_id = F.max(F.when(F.col("word") == _EOS_HASH, F.col("id")))
    histogram = (
        blocks.sparkSession.read.parquet(path)
        .groupBy("count")
        .agg(F.count("*"), eos_id)
        .collect()
    )
    histogram.sort(reverse=True)
    eos_id = next((row[2] for row in histogram if row[2] is not None), 0)
    return Vocabulary(
        path, eos_id, [row[0] for row in histogram], [row[1] for row in histogram]
    )


def encode(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize one row per text: its ``block``, its index in it (``place``), token ids and unigram score."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            codes = varints.decode_varints(block["codes"])[0]
            lengths = block["lengths"].flatten().to_numpy()
            known_words = block["known"].flatten()
            offsets = counts_to_offsets(lengths)
            ids = np.full(codes.max() + 1, vocabulary.unknown_id)
            ids[known_words.field("code").to_numpy()] = known_words.field(
                "id"
            ).to_numpy()
            yield {
                "block": np.full(len(lengths), block["block"][0].as_py()),
                "place": np.arange(len(lengths)),
                "doc_id": block["doc_ids"].flatten(),
                "learned": block["learned"].flatten(),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (ids < vocabulary.unknown_id)[codes], offsets[:-1], dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    np.log10(vocabulary.probability(ids))[codes], offsets[:-1]
                ),
                "tokens": varints.encode_varints(ids[codes], offsets),
            }

    spark = blocks.sparkSession
    words = blocks.select("block", F.posexplode("words").alias("code", "word"))
    matched = (
        words.join(spark.read.parquet(vocabulary.path), "word")
        .select("block", "code", "id")
        .repartition("block")
    )
    ids_by_block = matched.groupBy("block").agg(
        F.collect_list(F.struct("code", "id")).alias("known")
    )
    with shuffle_cleanup(spark), spooling(spark) as spool_temp:
        # Materializing the ids frees the lookup's shuffle files before the blocks themselves are shuffled.
        with_ids = blocks.drop("words", "counts").join(
            spool_temp(ids_by_block), "block", "left"
        )
        return spool(map_batches(with_ids, encode_blocks, _ENCODED_DDL))
