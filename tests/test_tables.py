"""Tests for the target and audit tables: which files a write touches, and recovery from interrupted writes."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedledger.catalog import discover_queries
from feedledger.plans.merges import replace_with_newest_batches
from feedledger.plans.upkeep import compact_audit, compact_days, migrate_history
from feedledger.schemas import AUDIT_LOG, STORED_QUOTES
from feedledger.sinks import locations
from feedledger.sinks.audit import AUDIT_ID, AuditTable
from feedledger.sinks.partitioned import PartitionedTable
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.tables import read_table, table_path
from feedledger.streaming.loader import load_micro_batch
from tests.support import (
    DAY,
    at,
    to_multiset,
    list_data_files,
    executed_plans,
    fetch,
    make_df,
    make_csv_line,
    make_quote,
    make_raw_quote,
    stopping_in,
)

PREVIOUS_DAY = DAY - timedelta(1)


def make_feed_days_df(spark, *pairs):
    return spark.createDataFrame(pairs, "feed_id bigint, run_date date")


def failures(spark, *errors):
    rows = [
        (feed_id, DAY, at(DAY), "failed", 0, error)
        for feed_id, error in enumerate(errors)
    ]
    return spark.createDataFrame(
        rows,
        "feed_id bigint, run_date date, dt_execucao timestamp_ntz, outcome string, loaded bigint, error string",
    )


def test_open_creates_declared_schema_and_preserves_existing_rows(spark, store):
    table = QuoteTable(spark, store.target).open()
    AuditTable(spark, store.audit).open()
    assert (
        dict(spark.read.parquet(store.target).drop("quote_date").dtypes)
        == STORED_QUOTES
    )
    assert dict(spark.read.parquet(store.audit).drop("append_key").dtypes) == AUDIT_LOG

    store.seed([make_quote(), make_quote(day=None)])
    assert table.open().rows().count() == 2


def test_open_rejects_table_not_partitioned_by_date(spark, store, awkward_dir):
    make_df(spark, "stored_quotes", [make_quote()]).write.parquet(store.target)
    for path in (store.target, table_path(awkward_dir, "stored_quotes")):
        with pytest.raises(ValueError, match="not stored by quote_date"):
            QuoteTable(spark, path).open()


def test_reports_return_same_results_on_sink_tables(spark, tmp_path, awkward_dir):
    quotes_df, audit_df = (
        read_table(spark, awkward_dir, table)
        for table in ("stored_quotes", "audit_log")
    )
    QuoteTable(spark, table_path(tmp_path, "stored_quotes")).open().append(quotes_df)
    AuditTable(spark, table_path(tmp_path, "audit_log")).open().import_history(audit_df)
    for name in (
        "quotes_on_days",
        "latest_rates",
        "implausible_quotes",
        "reconcile_audit_with_table",
    ):
        report = discover_queries()[name]
        assert to_multiset(report(spark, str(tmp_path))) == to_multiset(
            report(spark, awkward_dir)
        )


def test_replace_days_does_not_rewrite_other_partitions(spark, store):
    store.seed(
        [
            make_quote(),
            make_quote(feed=2),
            make_quote(day=PREVIOUS_DAY),
            make_quote(day=None),
        ]
    )
    other_partition_files = {
        path
        for path in Path(store.target).glob("*/*.parquet")
        if str(DAY) not in path.parent.name
    }
    new_quotes = [
        make_quote(code=7),
        make_quote(code=8, day=PREVIOUS_DAY),
        make_quote(code=9, day=None),
    ]

    QuoteTable(spark, store.target).replace_days(
        make_feed_days_df(spark, (1, DAY)), make_df(spark, "stored_quotes", new_quotes)
    )

    assert store.quotes() == to_multiset(
        [
            make_quote(feed=2),
            make_quote(day=PREVIOUS_DAY),
            make_quote(day=None),
            *new_quotes,
        ]
    )
    assert len(other_partition_files) == 2 and all(
        path.exists() for path in other_partition_files
    )
    assert not list(Path(store.target).glob("_draft*"))


@pytest.mark.parametrize("through_stream", [False, True])
def test_correction_rewrites_only_affected_bucket(spark, store, through_stream):
    other_feed_quotes = [
        make_quote(feed_id, day=day) for feed_id in range(2, 30) for day in (DAY, None)
    ]
    migrate_history(
        spark,
        make_df(spark, "stored_quotes", [make_quote(), *other_feed_quotes]),
        store.target,
        store.audit,
        feed_buckets=4,
    )
    files_before = list_data_files(store.target)
    if through_stream:
        load_micro_batch(
            make_df(spark, "quote_fetches", [fetch(1, [make_csv_line(7)])]),
            store.target,
            store.audit,
            store.path("ledger"),
        )
    else:
        replace_with_newest_batches(
            spark,
            make_df(spark, "raw_quotes", [make_raw_quote(7)]),
            store.target,
            store.path("strays"),
        )

    files_after = list_data_files(store.target)
    assert (
        sum(str(DAY) in str(path) for path in files_before) == 4
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert store.quotes("feed_id", "co_moeda") == to_multiset(
        [make_quote(code=7), *other_feed_quotes], "feed_id", "co_moeda"
    )
    assert QuoteTable(spark, store.target).on_days([DAY]).count() == 29


def test_partition_can_be_cleared_and_reloaded(spark, store):
    store.seed([make_quote(), make_quote(dt_referencia=at(DAY, 15))])
    table = QuoteTable(spark, store.target)
    feed_days_df = make_feed_days_df(spark, (1, DAY), (1, PREVIOUS_DAY))
    table.replace_days(feed_days_df)
    assert not store.quotes()
    table.replace_days(
        feed_days_df, make_df(spark, "stored_quotes", [make_quote(code=2)])
    )
    assert (
        to_multiset(table.on_days([DAY, DAY, PREVIOUS_DAY]))
        == store.quotes()
        == to_multiset([make_quote(code=2)])
    )


def test_compaction_merges_only_selected_partitions_and_preserves_rows(spark, store):
    quotes = [make_quote(), make_quote(day=PREVIOUS_DAY), make_quote(day=None)]
    for _ in range(3):
        store.seed(quotes)
    compact_days(spark, store.target, DAY, DAY + timedelta(5))
    file_counts = [
        len(list(Path(store.target).glob(f"quote_date={day}/*.parquet")))
        for day in (PREVIOUS_DAY, DAY)
    ]
    assert file_counts == [3, 1]
    assert store.quotes() == to_multiset(quotes * 3)


def test_interrupted_partition_swap_recovers_without_losing_other_feeds(spark, store):
    store.seed([make_quote(), make_quote(feed=2)])
    table = QuoteTable(spark, store.target)
    with stopping_in(PartitionedTable, "_write"):
        table.replace_days(
            make_feed_days_df(spark, (1, DAY)),
            make_df(spark, "stored_quotes", [make_quote(code=7)]),
        )
    assert store.quotes() == to_multiset([make_quote(), make_quote(feed=2)])

    # Simulate the worst case: a crash after the partition's old files are deleted but before the new ones are moved in.
    table.read([]).drop("quote_date").write.mode("overwrite").parquet(
        f"{store.target}/quote_date={DAY}"
    )
    assert not store.quotes()

    QuoteTable(spark, store.target).open()
    assert store.quotes() == to_multiset([make_quote(code=7), make_quote(feed=2)])
    store.seed([make_quote(feed=3)])
    assert table.open().rows().count() == 3


def test_audit_append_increments_from_max_id_and_preserves_existing_rows(
    spark, store, awkward
):
    audit_table = AuditTable(spark, store.audit).open()
    audit_table.import_history(make_df(spark, "audit_log", awkward["audit_log"]))
    max_id = max(row[AUDIT_ID] for row in awkward["audit_log"])

    audit_table.append(failures(spark, "a", "b"), ["feed_id"])
    assert to_multiset(
        audit_table.append(failures(spark, "c"), ["feed_id"]), AUDIT_ID
    ) == {(max_id + 3,): 1}
    assert to_multiset(
        audit_table.rows().filter(f"{AUDIT_ID} <= {max_id}")
    ) == to_multiset(awkward["audit_log"])


def test_audit_append_with_same_key_is_idempotent(spark, store):
    for _ in range(2):
        AuditTable(spark, store.audit).append(
            failures(spark, None, "it's" * 100), ["feed_id"], key="same"
        )
    assert store.messages() == [
        "Erro ao carregar: ",
        ("Erro ao carregar: " + "it's" * 100)[:200],
    ]


def test_audit_compaction_preserves_rows_and_append_reads_no_existing_files(
    spark, store
):
    audit_table = AuditTable(spark, store.audit)
    for key in ("first", "second"):
        audit_table.append(failures(spark, key), ["feed_id"], key)
    compact_audit(spark, store.audit, store.path("compacted"))
    assert to_multiset(
        AuditTable(spark, store.path("compacted")).rows()
    ) == to_multiset(audit_table.rows())
    assert len(list_data_files(store.path("compacted"))) == 1

    for path in Path(store.audit).glob("*/*.parquet"):
        path.write_text("deliberately unreadable")
    assert to_multiset(
        audit_table.append(failures(spark, "third"), ["feed_id"]), AUDIT_ID
    ) == {(3,): 1}


@pytest.mark.parametrize("wait, passes", [(60, 1), (0, 2)])
def test_write_metric_is_observed_or_recomputed_from_files_on_timeout(
    spark, tmp_path, monkeypatch, wait, passes
):
    monkeypatch.setattr(locations, "MEASURE_WAIT_SECONDS", wait)
    with executed_plans(spark) as plans:
        assert (
            locations.write_with_metric(spark.range(5), str(tmp_path), F.sum("id"))
            == 10
        )
    assert len(plans) == passes
