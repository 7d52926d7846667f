"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

When split into ``b`` blocks, two fingerprints within Hamming distance ``d`` match on at least ``b - d``
blocks. Using every combination of that many blocks as a join key therefore guarantees that each close
pair shares a bucket. See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).

Fingerprints are deduplicated before comparison. Oversized buckets are split recursively in the same way,
using only the bits that vary within the bucket, as long as a split at least halves the candidate pairs.
The resulting buckets are divided into bounded-size tiles that cover all pairs, and each tile emits at
most one edge per member.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedledger.llm.columns import row_key, temp_column_name
from feedledger.llm.tasks import Columns, add_batch_columns, map_batches, slice_by_size
from feedledger.llm.words import (
    LOWER_CASE_TABLE,
    WordBatch,
    concat_ranges,
    counts_to_offsets,
)
from feedledger.operators.components import component_roots
from feedledger.operators.groups import skew_aware_join
from feedledger.sinks.locations import spool

SHINGLE_SEED = 42
TILE_SIZE = 1024

# Maximum average number of unrelated fingerprints per bucket. Comparing this many is cheaper than adding a join key.
_MAX_RANDOM_COLLISIONS = 256
# Buckets with up to this many tiles per side are cheaper to tile than to split.
_MAX_UNSPLIT_TILES = 8

_BUCKET_KEY = ["mask", "bits"]


def cluster_by_simhash(
    docs: DataFrame,
    shingle: int = 4,
    distance: int = 4,
    blocks: int | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Rows are connected if their fingerprints differ in at most ``distance`` bits. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all of its ids are null. A text
    with fewer than ``shingle`` words forms a single shingle. Null texts and texts without words get
    fingerprint zero, which is matched like any other. Tied bit votes resolve to zero. Other columns are ignored.

    ``blocks`` and ``tile_side`` control how the work is partitioned and never affect the result. The
    default block count is chosen to limit random bucket collisions between unrelated fingerprints.
    """
    return _with_representatives(docs, shingle, distance, blocks, tile_side).select(
        "row.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.row.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_simhash`` cluster, preserving all columns.

    Null ids sort last, ties are broken by text hash, and exact duplicate rows are reduced to one.
    """
    key_col = temp_column_name()
    representatives = _with_representatives(
        docs, shingle, distance, None, TILE_SIZE
    ).filter("row = leader.row")
    # Match the stored key's type exactly so the join needs no cast and reuses the deduplication shuffle.
    deduplicated = docs.withColumn(
        key_col, row_key().cast(representatives.schema["row"].dataType)
    ).dropDuplicates([key_col])
    return deduplicated.join(
        representatives.select(F.col("row").alias(key_col)), key_col, "left_semi"
    ).drop(key_col)


def compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """Compute each text's SimHash. A bit is set if it is set in more than half of the shingle hashes."""
    words = WordBatch(texts, LOWER_CASE_TABLE)
    non_empty = np.flatnonzero(words.counts)
    shingle_counts = np.maximum(words.counts[non_empty] - shingle + 1, 1)
    first_words = concat_ranges(words.bounds[non_empty], shingle_counts)
    widths = np.repeat(np.minimum(words.counts[non_empty], shingle), shingle_counts)
    buffer = words.spaced.tobytes()
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + widths] - 1
    digests = (
        xxh64_intdigest(buffer[start:end], SHINGLE_SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hashes = np.fromiter(digests, np.uint64, len(starts))

    fingerprints = np.zeros(len(texts), np.uint64)
    text_starts = counts_to_offsets(shingle_counts)[:-1]
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, text_starts)
        fingerprints[non_empty[2 * votes > shingle_counts]] |= 1 << bit
    return fingerprints.view(np.int64)


def find_near_duplicate_edges(
    distinct_df: DataFrame,
    distance: int,
    blocks: int | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``high``, ``low``) between distinct fingerprints that yield the same components as all close pairs."""

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in (
            batch["members"][chunk]
            for batch in batches
            for chunk in slice_by_size(batch["members"], 2**18)
        ):
            edges = [
                _find_close_pairs(tile.values.to_numpy(), distance) for tile in tiles
            ]
            high, low = _to_star_edges(np.concatenate(edges, axis=1))
            yield {"high": high, "low": low}

    return map_batches(
        build_candidate_tiles(distinct_df, distance, blocks, tile_side),
        verify_candidates,
        "high bigint, low bigint",
    )


def build_candidate_tiles(
    distinct_df: DataFrame, distance: int, blocks: int | None, tile_side: int
) -> DataFrame:
    """Build ``members`` lists of at most about ``2 * tile_side`` fingerprints, such that every close pair shares a list."""
    if not 0 <= distance < (blocks or 64) <= 64:
        raise ValueError(
            "there must be more blocks than differing bits, and at most 64"
        )
    masks = _build_key_masks(
        blocks or _choose_block_count(distinct_df.count(), distance), distance
    )
    bucketed = _with_bucket_keys(
        distinct_df.select("fingerprint"), F.lit(masks).cast("array<bigint>")
    )
    tile_dfs = []
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    while True:
        multi_tile_buckets = (
            bucketed.groupBy(_BUCKET_KEY)
            .agg(F.count("*").alias("size"), varying_bits)
            .filter(F.col("size") > tile_side)
        )
        multi_tile_buckets = spool(
            multi_tile_buckets.withColumn("sides", F.ceil(F.col("size") / tile_side))
        )
        large_buckets = multi_tile_buckets.filter(F.col("sides") > _MAX_UNSPLIT_TILES)
        if large_buckets.isEmpty():
            return reduce(
                DataFrame.unionByName,
                tile_dfs,
                _assign_tiles(bucketed, multi_tile_buckets),
            )
        unsplit, bucketed = _split_large_buckets(bucketed, large_buckets, distance)
        tile_dfs.append(_assign_tiles(unsplit, multi_tile_buckets))


def _with_bucket_keys(df: DataFrame, masks: Column) -> DataFrame:
    return df.withColumn("mask", F.explode(masks)).withColumn(
        "bits", F.expr("fingerprint & mask")
    )


def _split_large_buckets(
    bucketed: DataFrame, large_buckets: DataFrame, distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of unsplit buckets and the rows of the sub-buckets that replace large ones.

    A bucket's varying bits are assigned round-robin to ``distance + 1`` blocks, so a close pair matches on at least one.
    """
    varying_positions = "filter(sequence(0, 63), place -> getbit(varying, place) = 1)"
    block_positions = (
        f"filter({varying_positions}, (place, turn) -> turn % {distance + 1} = block)"
    )
    extended_mask = f"aggregate({block_positions}, mask, (chosen, place) -> chosen | shiftleft(1L, place))"
    masks = f"transform(sequence(0, {distance}), block -> {extended_mask}) AS masks"
    parents = large_buckets.selectExpr(
        *_BUCKET_KEY, "struct(mask, bits, size) AS parent", masks
    )
    sub_buckets = spool(
        _with_bucket_keys(
            skew_aware_join(bucketed, parents, _BUCKET_KEY, "inner"), F.col("masks")
        ).drop("masks")
    )
    pair_counts = (
        sub_buckets.groupBy("parent", *_BUCKET_KEY)
        .count()
        .groupBy("parent")
        .agg(F.sum(F.pow("count", 2)).alias("pairs"))
    )
    split_parents = spool(
        pair_counts.filter("2 * pairs <= pow(parent.size, 2)").select("parent")
    )
    return (
        skew_aware_join(
            bucketed,
            split_parents.select("parent.mask", "parent.bits"),
            _BUCKET_KEY,
            "left_anti",
        ),
        skew_aware_join(sub_buckets, split_parents, ["parent"], "left_semi")
        .drop("parent")
        .distinct(),
    )


def _assign_tiles(bucketed: DataFrame, multi_tile_buckets: DataFrame) -> DataFrame:
    """Salt the members of each multi-tile bucket and build one tile per unordered pair of salts, including self-pairs."""
    num_salts = F.coalesce("sides", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), num_salts)
    other_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = skew_aware_join(bucketed, multi_tile_buckets, _BUCKET_KEY).select(
        "*", salt.alias("own"), other_salt.alias("met")
    )
    tiles = salted.groupBy(
        *_BUCKET_KEY, F.least("own", "met"), F.greatest("own", "met")
    )
    return (
        tiles.agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("members")
    )


def _with_representatives(
    docs: DataFrame, shingle: int, distance: int, blocks: int | None, tile_side: int
) -> DataFrame:
    """Return each row's key, fingerprint and cluster representative (``leader``)."""
    texts = docs.select(row_key().alias("row"), "text")
    fingerprinted = add_batch_columns(
        texts,
        lambda batch: {"fingerprint": compute_fingerprints(batch, shingle)},
        "fingerprint bigint",
    )
    rows = spool(fingerprinted.drop("text"))
    sort_key = F.struct(F.isnull("row.doc_id").alias("unnamed"), "row")
    distinct_df = spool(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )

    roots = component_roots(
        find_near_duplicate_edges(distinct_df, distance, blocks, tile_side)
    ).toDF("fingerprint", "root")
    with_roots = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(F.min("leader").alias("leader"))
    return skew_aware_join(
        rows,
        skew_aware_join(with_roots.drop("leader"), representatives, ["root"]),
        ["fingerprint"],
    )


def _choose_block_count(num_distinct: int, distance: int) -> int:
    candidates = (
        b
        for b in count(distance + 1)
        if num_distinct <= _MAX_RANDOM_COLLISIONS * 2 ** (64 * (b - distance) // b)
    )
    return min(next(candidates), 64)


def _build_key_masks(blocks: int, distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``blocks - distance`` blocks."""
    block_masks = [
        sum(1 << bit for bit in range(block, 64, blocks)) for block in range(blocks)
    ]
    masks = [
        sum(combination) for combination in combinations(block_masks, blocks - distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_close_pairs(members: np.ndarray, distance: int) -> np.ndarray:
    """Return at most ``len(members)`` edges connecting the members within ``distance`` bits. Rows are compared in chunks."""
    bits = members.view(np.uint64)
    pairs = np.empty((2, 0), np.int64)
    for start in range(0, len(bits), 128):
        left, right = np.nonzero(
            np.bitwise_count(bits[start : start + 128, None] ^ bits[start:]) <= distance
        )
        pairs = np.append(
            pairs, members[start + np.stack([left, right])[:, left < right]], axis=1
        )
        if pairs.shape[1] > len(members):
            pairs = _to_star_edges(pairs)
    return pairs


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to one edge from each non-root node to the smallest node in its connected component."""
    nodes, (left, right) = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]
