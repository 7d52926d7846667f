"""Test each corpus pipeline stage on the previous stage's output, and every query on an empty corpus."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from feedledger.llm import queries
from feedledger.llm.__main__ import QUERIES, main
from feedledger.llm.corpus import read_documents
from feedledger.sinks.locations import spool
from tests.llm import plain
from tests.llm.corpora import documents
from tests.support import to_multiset, records


def test_each_stage_produces_expected_output(spark, corpus):
    stage_dfs = [documents(spark, corpus.rows)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(spool(stage(spark, stage_dfs[-1], corpus.folder)))
    assert all(
        before.dtypes == after.dtypes for before, after in pairwise(stage_dfs[:-1])
    )
    source, non_toxic, deduplicated, decontaminated, masked = (
        to_multiset(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, corpus.folder)
        .filter("predicted = 1")
        .collect()
    }
    assert toxic_ids and non_toxic == Counter(
        row for row in source.elements() if row[0] not in toxic_ids
    )

    clusters = plain.cluster_by_hamming_distance(
        [plain.simhash(text) for _, text in non_toxic], 4
    )
    docs_per_cluster = Counter(
        min(clusters[plain.simhash(text)]) for _, text in deduplicated.elements()
    )
    assert docs_per_cluster == Counter(set(map(min, clusters.values())))

    hits = {
        row: plain.count_benchmark_hits(row[1], corpus.items) for row in deduplicated
    }
    assert (
        deduplicated
        > decontaminated
        == Counter(
            row
            for row, (n_words, n_hit, _) in hits.items()
            if not n_hit or 20 * n_hit < n_words
        )
    )

    rows_with_pii = {row for row in decontaminated if plain.find_pii_seed_spans(row[1])}
    rows_with_secrets = {
        row for row in decontaminated if 'token = "' in plain.lower(row[1])
    }
    assert (
        rows_with_pii
        and set(decontaminated - masked) == rows_with_pii | rows_with_secrets
        and masked.total() == decontaminated.total()
    )
    assert not any(plain.find_pii_seed_spans(text) for _, text in masked)

    encoded = records(stage_dfs[-1])
    assert to_multiset(encoded, "doc_id", "text") == masked
    assert all(
        row["round_trip"]
        and row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in encoded
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert result_df.columns == [
        *read_documents(spark, empty_corpus).columns,
        "ids",
        "n_tokens",
        "round_trip",
    ]
    assert result_df.collect() == []


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_corpus(spark, empty_corpus, tmp_path, name):
    main([name, f"--data-dir={empty_corpus}", f"--output={tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").select("doc_id").collect() == []
