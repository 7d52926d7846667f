"""Test the prefix-filtered join against a brute-force lookup of every window in every document."""

from collections import Counter
from hashlib import sha256
from random import Random

from feedledger.llm import queries
from feedledger.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_passages,
    measure_contamination,
)
from tests.llm import plain
from tests.llm.corpora import documents
from tests.support import to_multiset, records


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def generate_random_texts(seed, count, max_words, alphabet):
    rng = Random(seed)
    return [
        (text_id, " ".join(rng.choices(alphabet, k=rng.randint(0, max_words))))
        for text_id in range(count)
    ]


def test_benchmark_overlap_matches_reference(spark, corpus):
    expected = Counter()
    for doc_id, text in corpus.rows:
        n_words, n_hit, item_ids = plain.count_benchmark_hits(text, corpus.items)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected[
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        ] += 1
    assert (
        Counter(map(tuple, queries.benchmark_overlap(spark, corpus.folder).collect()))
        == expected
    )


def test_matching_respects_word_order_on_two_word_vocabulary_without_broadcast(spark):
    rows = generate_random_texts(1, 60, 120, "aB")
    items = [*generate_random_texts(2, 25, 30, "Ab"), (99, "a " * 14)]
    result_df = measure_contamination(
        documents(spark, rows), benchmark(spark, items), MatchRule(broadcast_shingles=0)
    )
    actual = {
        row["doc_id"]: (row["n_words"], row["n_hit"], row["item_ids"])
        for row in records(result_df)
    }
    assert actual == {
        doc_id: plain.count_benchmark_hits(text, items) for doc_id, text in rows
    }


def test_partial_containment_of_whole_items_matches_brute_force(spark):
    rows = generate_random_texts(3, 50, 60, "abc")
    items = generate_random_texts(4, 15, 20, "abc")
    expected = set()
    for item_id, item in items:
        window_size, shingle_size = len(item.split()), min(3, len(item.split()))
        item_shingles = set(plain.runs(item.split(), shingle_size))
        for doc_id, text in rows:
            windows = (
                text.split()[start : start + window_size]
                for start in range(len(text.split()))
            )
            if window_size and any(
                10 * len(item_shingles & set(plain.runs(window, shingle_size)))
                >= 7 * len(item_shingles)
                for window in windows
            ):
                expected.add((doc_id, str(item_id)))
    passages_df = find_passages(
        documents(spark, rows),
        benchmark(spark, items),
        MatchRule(window=50, containment=0.7, shingle=3),
    )
    assert expected and set(to_multiset(passages_df, "doc_id", "item_id")) == expected


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = documents(
        spark,
        [
            (1, "Leak" + " word" * 19),
            (2, "leak" + " word" * 20),
            (None, None),
            (None, "leak"),
        ]
        * 2,
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(None, "leak")]))
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df, "doc_id", "n_chars"
    ) == {(2, 104): 2, (None, None): 2}
