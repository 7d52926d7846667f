"""Test SimHash fingerprints against a reference, and blocking and tiling against an all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from feedledger.llm import queries
from feedledger.llm.simhash import (
    build_candidate_tiles,
    find_near_duplicate_edges,
    drop_near_duplicates,
)
from feedledger.operators.components import component_roots
from tests.llm import plain
from tests.llm.corpora import documents, generate_prose
from tests.support import to_multiset


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_simhash_components_match_reference(spark, corpus):
    fingerprints = [(doc_id, plain.simhash(text)) for doc_id, text in corpus.rows]
    clusters = plain.cluster_by_hamming_distance(
        [value for _, value in fingerprints], 4
    )
    expected = Counter()
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in clusters[value] and other_id is not None
        ]
        expected[doc_id, f"{value:016x}", min(member_ids, default=None)] += 1
    assert (
        to_multiset(
            queries.simhash_components(spark, corpus.folder),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    "distance, blocks, tile_side", [(4, None, 1024), (4, 7, 16), (2, 3, 5)]
)
def test_components_are_independent_of_blocking_and_tiling(
    spark, distance, blocks, tile_side
):
    rng = Random(distance)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(700):
        base_value = rng.choice(values[:3] if rng.random() < 0.6 else values)
        values.append(
            base_value
            ^ sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(distance - 1, distance + 1)
                )
            )
        )
    clusters = plain.cluster_by_hamming_distance(values, distance)
    expected = {
        member: to_signed_int64(cluster).min()
        for member, cluster in zip(to_signed_int64(clusters), clusters.values())
    }

    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": to_signed_int64(clusters)})),
        distance,
        blocks,
        tile_side,
    )
    assert dict(component_roots(edges_df).collect()) == {
        member: root for member, root in expected.items() if member != root
    }


def test_skewed_bucket_is_split_without_losing_near_duplicate_pairs(spark):
    # All values share the first of five blocks, and half of them also share the first block of the remaining bits.
    rng = Random(0)
    free_bits = [bit for bit in range(64) if bit % 5]
    free_bits_subset = [bit for index, bit in enumerate(free_bits) if index % 5]
    values = [
        sum(rng.getrandbits(1) << bit for bit in bits)
        for bits in (free_bits, free_bits_subset)
        for _ in range(1000)
    ]
    values += [
        value ^ sum(1 << bit for bit in rng.sample(free_bits, 4)) for value in values
    ]
    fingerprints = np.unique(to_signed_int64(values))
    near_pair_indices = np.argwhere(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= 4,
            1,
        )
    )

    tiles_df = build_candidate_tiles(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        4,
        blocks=5,
        tile_side=32,
    )
    tiles = [sorted(row.members) for row in tiles_df.collect()]
    candidate_pairs = [pair for tile in tiles for pair in combinations(tile, 2)]
    assert len(near_pair_indices) >= 2000 and set(
        map(tuple, fingerprints[near_pair_indices].tolist())
    ) <= set(candidate_pairs)
    assert (
        len(candidate_pairs) < len(fingerprints) ** 2 / 40
        and max(map(len, tiles)) < 100
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 3000)
    other_text = generate_prose(2, 100)
    rows = [
        (7, text),
        (3, f"{text} postscript"),
        (3, f"{text} postscript"),
        (None, text),
        (None, other_text),
        (5, None),
        (4, " "),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], rows[4], rows[6]]
    )
