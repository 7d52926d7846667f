"""Test that streams and merges produce the same tables regardless of input order, batching and restarts."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from feedledger.catalog import load_reference_sql
from feedledger.sinks import partitioned
from feedledger.sinks.audit import AUDIT_ID, AuditTable
from feedledger.sinks.partitioned import PartitionedTable
from feedledger.sinks.quotes import QuoteTable
from feedledger.snapshots.records import merge_snapshots
from feedledger.streaming import loader, tables
from feedledger.streaming.runner import StreamConfig
from tests.support import (
    make_arrow_table,
    assert_same_table,
    to_multiset,
    list_data_files,
    fetch,
    make_df,
    make_csv_line,
    make_quote,
    make_raw_quote,
    run_sql,
    make_snapshot,
    stopping_in,
)


@pytest.fixture
def expect(awkward_dir):
    return lambda df, query_name: assert_same_table(
        df.toArrow(), run_sql(load_reference_sql()[query_name], awkward_dir)
    )


def land_in_batches(store, table, rows):
    """Write the shuffled rows in two batches (one file, then two more), yielding a StreamConfig after each."""
    rows = Random(2).sample(rows, len(rows))
    (store.folder / "arrivals").mkdir()
    for parts in ([0], [1, 2]):
        for part in parts:
            pq.write_table(
                make_arrow_table(table, rows[part::3]),
                store.path(f"arrivals/{part}.parquet"),
            )
        yield StreamConfig(
            store.path("arrivals"), store.path("checkpoint"), files_per_batch=1
        )


def test_loader_audits_each_fetch_exactly_once_across_restarts(
    spark, store, awkward, expect
):
    store.seed(awkward["stored_quotes"])
    for config in land_in_batches(store, "quote_fetches", awkward["quote_fetches"]):
        loader.start_quote_loader(
            spark, config, store.target, store.audit, store.path("ledger")
        ).awaitTermination()

    expect(QuoteTable(spark, store.target).rows(), "stream_load_quotes")
    audit_df = AuditTable(spark, store.audit).rows()
    assert to_multiset(audit_df, "feed_id", "dt_execucao") == to_multiset(
        awkward["quote_fetches"], "feed_id", "fetched_at"
    )
    assert max(to_multiset(audit_df, AUDIT_ID).values()) == 1


def test_late_arriving_file_does_not_overwrite_newer_empty_file(spark, store):
    store.seed([make_quote()])
    for fetch_row in (fetch(1, [], hour=22), fetch(2, [make_csv_line()], hour=20)):
        loader.load_micro_batch(
            make_df(spark, "quote_fetches", [fetch_row]),
            store.target,
            store.audit,
            store.path("ledger"),
        )
    assert not store.quotes()
    assert [message.split(":")[0] for message in store.messages()] == [
        "Sucesso",
        "Ignorado",
    ]


@pytest.mark.parametrize(
    "stop",
    [
        (PartitionedTable, "_publish"),
        (AuditTable, "append"),
        (PartitionedTable, "append"),
    ],
)
def test_micro_batch_replay_is_idempotent_after_failure_at_any_step(spark, store, stop):
    store.seed([make_quote(), make_quote(feed=2)])
    batch_df = make_df(
        spark,
        "quote_fetches",
        [fetch(1, [make_csv_line(7)]), fetch(2, feed=2, status=404)] * 2,
    )
    paths = store.target, store.audit, store.path("ledger")
    with stopping_in(*stop):
        loader.load_micro_batch(batch_df, *paths)
    for _ in range(2):
        loader.load_micro_batch(batch_df, *paths)
    assert store.quotes("feed_id", "co_moeda") == {(1, 7): 1, (2, 1): 1}
    assert store.messages() == [
        "Sucesso: 1 registros carregados",
        "Arquivo não encontrado no Banco Central",
    ]


def test_each_snapshot_is_validated_exactly_once_across_restarts(
    spark, store, awkward, expect
):
    rows_read = 0
    for config in land_in_batches(store, "api_snapshots", awkward["api_snapshots"]):
        query = tables.start_validator(spark, config, store.path("verdicts"))
        query.awaitTermination()
        rows_read += sum(progress.numInputRows for progress in query.recentProgress)
    expect(spark.read.parquet(store.path("verdicts")), "stream_validate_snapshots")
    assert rows_read == len(awkward["api_snapshots"])


@pytest.mark.parametrize(
    "start, source, layout, write, name",
    [
        (
            tables.start_live_rates,
            "raw_quotes",
            tables.LIVE_RATES_LAYOUT,
            "merge",
            "stream_latest_rates",
        ),
        (
            tables.start_fetch_monitor,
            "quote_fetches",
            tables.HOURLY_HEALTH_LAYOUT,
            "merge",
            "stream_fetch_health",
        ),
        (
            tables.start_edition_filter,
            "quote_fetches",
            tables.FILE_VERSIONS_LAYOUT,
            "append",
            "stream_distinct_files",
        ),
    ],
)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, store, awkward, expect, monkeypatch, start, source, layout, write, name
):
    original_write = getattr(PartitionedTable, write)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("stopped")

    for config in land_in_batches(store, source, awkward[source]):
        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="stopped"
        ):
            patcher.setattr(PartitionedTable, write, write_then_fail)
            start(spark, config, store.path("table")).awaitTermination()
        start(spark, config, store.path("table")).awaitTermination()
    expect(
        PartitionedTable(spark, store.path("table"), layout).rows().drop("content"),
        name,
    )


def test_running_stream_emits_distinct_file_versions_with_content(spark, store):
    fetches = [
        fetch(fetch_id, [text])
        for fetch_id, text in enumerate(["a", "b", "a", "", "a ", "b"])
    ]
    batches = land_in_batches(store, "quote_fetches", fetches)
    config = next(batches)
    query = tables.start_edition_filter(
        spark,
        StreamConfig(config.source, config.checkpoint, "1 second"),
        store.path("out"),
    )
    try:
        query.processAllAvailable()
        next(batches)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(spark.read.parquet(store.path("out")), "content") == Counter(
        [(b"",), (b"a",), (b"a ",), (b"b",)]
    )


def test_snapshot_merge_is_order_independent_and_idempotent(
    spark, store, awkward, expect
):
    for part in (2, 0, 1, 0):
        snapshots_df = make_df(
            spark, "api_snapshots", awkward["api_snapshots"][part::3]
        )
        merged_df = merge_snapshots(spark, snapshots_df, store.path("out"))
    expect(merged_df, "merge_valid_snapshots")


def test_live_rates_write_only_changed_rows(spark, store):
    raw_quotes = [make_raw_quote(feed=feed_id) for feed_id in range(40)]
    files_after_batch = []
    (store.folder / "arrivals").mkdir()
    for batch_id, batch in enumerate(
        [
            raw_quotes,
            [
                *raw_quotes,
                make_raw_quote(rate="2", hour=21),
                make_raw_quote(feed=2, rate="9", hour=1),
            ],
        ]
    ):
        pq.write_table(
            make_arrow_table("raw_quotes", batch),
            store.path(f"arrivals/{batch_id}.parquet"),
        )
        config = StreamConfig(store.path("arrivals"), store.path("checkpoint"))
        tables.start_live_rates(spark, config, store.path("rates")).awaitTermination()
        files_after_batch.append(list_data_files(store.path("rates")))
    assert (
        files_after_batch[0] < files_after_batch[1]
        and spark.read.parquet(store.path("rates")).count() == 41
    )
    rates_table = PartitionedTable(spark, store.path("rates"), tables.LIVE_RATES_LAYOUT)
    assert to_multiset(rates_table.rows(), "tx_venda") == {(1.5,): 39, (2,): 1}


def test_merge_appends_changed_records_and_compacts_periodically(
    spark, store, monkeypatch
):
    monkeypatch.setattr(partitioned, "SPARE_FILES", 2)
    version_counts = []
    for snapshot_id in (1, 1, 2, 3):
        snapshot = make_snapshot(
            snapshot_id,
            [{"report_date": "d", "visit_count": snapshot_id}],
            hour=snapshot_id,
        )
        merged_df = merge_snapshots(
            spark,
            make_df(spark, "api_snapshots", [snapshot]),
            store.path("out"),
            min_rows=1,
        )
        version_counts.append(spark.read.parquet(store.path("out")).count())
    assert version_counts == [1, 1, 2, 1]
    assert [
        (row.visit_count, row.first_seen_at.hour) for row in merged_df.collect()
    ] == [("3", 1)]
