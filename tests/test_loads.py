"""Compare the tables written by the batch jobs with a sequential pure-Python reference implementation."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from feedledger.plans import (
    backfill,
    direct,
    merges,
    quarantine,
    queries,
    staged,
    transforms,
    upkeep,
)
from feedledger.quality.files import compare_with_target
from feedledger.schemas import STORED_QUOTES
from feedledger.sinks.audit import AuditTable
from feedledger.sinks.partitioned import PartitionedTable
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.fetch import recorded_transport
from feedledger.sources.tables import read_table, table_path
from tests import brute_force
from tests.brute_force import FAILED_PREFIX, MISSING_MESSAGE, feed_day, replay_fetches
from tests.support import (
    DAY,
    at,
    to_multiset,
    fetch,
    make_df,
    make_csv_line,
    make_quote,
    records,
    stopping_in,
)

FIRST, LAST = date(2025, 8, 1), date(2025, 8, 31)


@pytest.fixture
def source(awkward_dir):
    return lambda table: table_path(awkward_dir, table)


@pytest.fixture
def seeded(store, awkward):
    store.seed(awkward["stored_quotes"])
    return store


def strip_error_details(messages):
    return [
        FAILED_PREFIX if message.startswith(FAILED_PREFIX) else message
        for message in messages
    ]


def filter_expected_fetches(awkward):
    start_dates = {
        feed["feed_id"]: max(feed["start_date"], FIRST) for feed in awkward["feeds"]
    }
    return [
        row
        for row in awkward["quote_fetches"]
        if start_dates.get(row["feed_id"], date.max) <= row["run_date"] <= LAST
    ]


def test_staged_load_matches_sequential_replay(
    spark, awkward, source, seeded, any_group_limit
):
    report = staged.run_staged_load(
        spark,
        source("quote_fetches"),
        seeded.path("staging"),
        seeded.target,
        seeded.audit,
    )

    expected_quotes, expected_messages = replay_fetches(
        awkward["quote_fetches"], awkward["stored_quotes"], brute_force.lenient
    )
    assert seeded.quotes() == to_multiset(expected_quotes)
    assert strip_error_details(seeded.messages()) == expected_messages
    assert report.failed.count() == expected_messages.count(FAILED_PREFIX)


def test_daily_load_uses_latest_response_per_active_feed(
    spark, awkward, awkward_dir, source, seeded
):
    responses = {
        feed["feed_id"]: fetch(0, status=404)
        for feed in awkward["feeds"]
        if feed["start_date"] <= DAY
    }
    for row in sorted(
        awkward["quote_fetches"], key=lambda row: (row["fetched_at"], row["fetch_id"])
    ):
        if row["run_date"] == DAY and row["feed_id"] in responses:
            responses[row["feed_id"]] = row
    latest_fetches = [
        {**row, "fetched_at": at(DAY), "fetch_id": feed_id}
        for feed_id, row in responses.items()
    ]
    expected_quotes, expected_messages = replay_fetches(
        latest_fetches, awkward["stored_quotes"], brute_force.strict
    )

    transport = recorded_transport(read_table(spark, awkward_dir, "quote_fetches"))
    direct.run_daily_load(
        spark, source("feeds"), transport, "20250814", seeded.target, seeded.audit
    )
    assert seeded.quotes() == to_multiset(expected_quotes)
    assert strip_error_details(seeded.messages()) == expected_messages
    query_rows = records(queries.load_one_day(spark, awkward_dir).orderBy("feed_id"))
    assert [row["ds_observacao"] for row in query_rows] == seeded.messages()


def test_daily_load_handles_each_response_type(spark, store):
    # The malformed rate and the error message are synthetic.
    fetches = [
        fetch(
            1, [make_csv_line(5), make_csv_line(5), make_csv_line(6, symbol="")], feed=1
        ),
        fetch(2, [], feed=2),
        fetch(3, [make_csv_line(), make_csv_line(rate="1.234,56")], feed=3),
        fetch(4, feed=4, status=None, error="timed out"),
        fetch(5, [make_csv_line()], feed=5),
        fetch(6, feed=5, status=204),
    ]
    feeds_df = make_df(
        spark,
        "feeds",
        [
            {"feed_id": feed_id, "base_url": "", "start_date": DAY}
            for feed_id in range(1, 7)
        ],
    )
    store.seed([make_quote(feed_id) for feed_id in range(1, 7)])
    transport = recorded_transport(make_df(spark, "quote_fetches", fetches))
    direct.run_daily_load(
        spark,
        feeds_df,
        transport,
        DAY,
        store.target,
        store.audit,
        now=datetime(2025, 8, 14, 23),
    )

    assert store.quotes("feed_id", "co_moeda") == {
        (1, 5): 2,
        (3, 1): 1,
        (4, 1): 1,
        (5, 1): 1,
        (6, 1): 1,
    }
    assert store.messages() == [
        "Sucesso: 2 registros carregados",
        "Sucesso: 0 registros carregados",
        "Erro ao carregar: bad rate in line 2 '1.234,56'",
        "Erro ao carregar: timed out",
        MISSING_MESSAGE,
        MISSING_MESSAGE,
    ]
    assert to_multiset(AuditTable(spark, store.audit).rows(), "dt_execucao") == {
        (datetime(2025, 8, 14, 23),): 6
    }


def test_invalid_run_date_raises_before_any_write(spark, source, store):
    with pytest.raises(ValueError, match="not a real day"):
        direct.run_daily_load(
            spark, source("feeds"), None, "20250231", store.target, store.audit
        )
    assert not list(store.folder.iterdir())


def test_failed_write_preserves_data_and_is_audited_before_raising(spark, store):
    store.seed([make_quote()])
    fetches_df = make_df(
        spark,
        "quote_fetches",
        [fetch(1, [make_csv_line(2)]), fetch(2, feed=2, status=404)],
    )
    with stopping_in(QuoteTable, "replace", "can't grow volume"):
        direct.run_direct_load(spark, fetches_df, store.target, store.audit)
    assert store.quotes() == to_multiset([make_quote()])
    assert store.messages() == [FAILED_PREFIX + "can't grow volume", MISSING_MESSAGE]


def test_backfill_matches_daily_loads_and_can_be_rerun(spark, awkward, source, seeded):
    expected_quotes, _ = replay_fetches(
        filter_expected_fetches(awkward), awkward["stored_quotes"], brute_force.loadable
    )
    inputs = source("feeds"), source("quote_fetches"), FIRST, LAST
    for run_count in (1, 2):
        report = backfill.run_backfill(spark, *inputs, seeded.target, seeded.audit)
        assert seeded.quotes() == to_multiset(expected_quotes)
        assert len(seeded.messages()) == run_count * report.runs.count()


@pytest.mark.parametrize(
    "stop, committed",
    [
        ((QuoteTable, "replace"), False),
        ((PartitionedTable, "_publish"), True),
        ((AuditTable, "append"), True),
    ],
)
def test_interrupted_backfill_resumes_to_same_result(spark, store, stop, committed):
    prev_day = DAY - timedelta(1)
    feeds_df = make_df(
        spark, "feeds", [{"feed_id": 1, "base_url": "", "start_date": prev_day}]
    )
    fetches_df = make_df(
        spark,
        "quote_fetches",
        [
            fetch(1, [make_csv_line(7, prev_day)], day=prev_day),
            fetch(2, [make_csv_line(8)]),
        ],
    )
    completed_run = {
        "no_arquivo": "20250813.csv",
        "ds_observacao": "Sucesso: 1 registros carregados",
    }
    history_df = make_df(
        spark, "audit_log", [{"co_controle_execucao": 1, "feed_id": 1, **completed_run}]
    )
    AuditTable(spark, store.audit).import_history(history_df)
    store.seed([make_quote(day=prev_day), make_quote(), make_quote(feed=2)])

    def resume_backfill():
        return backfill.run_backfill(
            spark,
            feeds_df,
            fetches_df,
            prev_day,
            DAY,
            store.target,
            store.audit,
            resume=True,
        ).runs

    with stopping_in(*stop):
        resume_backfill()
    assert to_multiset(resume_backfill(), "run_date", "loaded") == (
        {} if committed else {(DAY, 1): 1}
    )
    assert store.messages()[1:] == [FAILED_PREFIX + "stopped"] * (not committed) + [
        "1 registros deletados, 1 carregados"
    ]
    assert store.quotes("feed_id", "co_moeda") == {(1, 1): 1, (1, 8): 1, (2, 1): 1}
    assert resume_backfill().isEmpty()


def test_reload_stale_leaves_no_stale_days(spark, awkward_dir, seeded):
    fetches_df = read_table(spark, awkward_dir, "quote_fetches")
    assert (
        backfill.reload_stale(
            spark, fetches_df, seeded.target, seeded.audit
        ).runs.count()
        == len(seeded.messages())
        > 0
    )
    assert (
        compare_with_target(fetches_df, QuoteTable(spark, seeded.target).rows())
        .filter("needs_reload")
        .isEmpty()
    )


def test_quarantined_load_is_idempotent(spark, awkward, source, seeded):
    def run_load():
        return to_multiset(
            quarantine.run_quarantined_load(
                spark, source("quote_fetches"), seeded.target, seeded.path("held")
            )
        )

    assert run_load() == run_load()
    assert seeded.quotes() == to_multiset(
        replay_fetches(
            awkward["quote_fetches"], awkward["stored_quotes"], brute_force.loadable
        )[0]
    )


def test_corrected_file_clears_quarantine_only_for_its_feed_day(spark, store):
    initial_fetches = [
        fetch(1, [make_csv_line(1), make_csv_line("x")]),
        fetch(2, [make_csv_line("y")], feed=2),
    ]
    for fetches in (
        initial_fetches,
        [fetch(3, [make_csv_line(1), make_csv_line(2)], hour=22)],
    ):
        fetches_df = make_df(spark, "quote_fetches", fetches)
        quarantined_df = quarantine.run_quarantined_load(
            spark, fetches_df, store.target, store.path("held")
        )
    assert to_multiset(quarantined_df, "feed_id", "reason", "line_text") == {
        (2, "bad_code", make_csv_line("y")): 1
    }
    assert store.quotes("co_moeda") == {(1,): 1, (2,): 1}


def test_replace_days_recovers_from_failed_write_and_quarantines_date_mismatches(
    spark, awkward_dir, source, seeded
):
    def replace_days():
        return merges.replace_with_newest_batches(
            spark, source("raw_quotes"), seeded.target, seeded.path("strays")
        )

    with stopping_in(PartitionedTable, "_write"):
        replace_days()
    mismatched_rows = records(replace_days())
    assert seeded.quotes() == to_multiset(queries.replace_days(spark, awkward_dir))
    assert mismatched_rows and all(
        row["dt_referencia"] != row["run_date"] for row in mismatched_rows
    )


def test_upsert_changes_only_source_keys_and_is_idempotent(
    spark, awkward, source, seeded
):
    upserted_rows = records(
        merges.upsert_corrections(spark, source("raw_quotes"), seeded.target)
    )
    keys = {
        (row["feed_id"], row["quote_date"], row["co_moeda"]) for row in upserted_rows
    }
    expected = [
        row
        for row in awkward["stored_quotes"]
        if (*feed_day(row), row["co_moeda"]) not in keys
    ]
    for row in upserted_rows:
        load_time = row["extracted_at"] - timedelta(hours=3)
        expected.append(
            {
                **row,
                "dt_referencia": at(row["quote_date"]),
                "dt_execucao_dag": load_time,
            }
        )
    assert seeded.quotes(*STORED_QUOTES) == to_multiset(expected, *STORED_QUOTES)

    rerun_df = merges.upsert_corrections(spark, source("raw_quotes"), seeded.target)
    assert to_multiset(rerun_df, "replaced") == {(1,): len(upserted_rows)}
    assert seeded.quotes(*STORED_QUOTES) == to_multiset(expected, *STORED_QUOTES)


def test_delete_reports_every_staged_day_and_is_idempotent(
    spark, awkward, source, seeded
):
    stored_counts = Counter(map(feed_day, awkward["stored_quotes"]))
    staged_days = {
        (row["feed_id"], row["run_date"]) for row in awkward["staged_quotes"]
    }
    for expected_counts in (stored_counts, Counter()):
        report_df = staged.delete_staged_days(
            spark, source("staged_quotes"), seeded.target
        )
        assert sorted(report_df.collect()) == sorted(
            (*day, expected_counts[day]) for day in staged_days
        )
        assert seeded.quotes() == to_multiset(
            [
                row
                for row in awkward["stored_quotes"]
                if feed_day(row) not in staged_days
            ]
        )


def test_batch_transforms_overwrite_previous_output(spark, source, store):
    raw_row = {
        "feed_id": 1,
        "run_date": DAY,
        "extracted_at": at(DAY),
        "tx_venda": "s/c",
    }
    raw_df = make_df(spark, "raw_quotes", [raw_row])
    output_path = store.path("batches")
    assert (
        transforms.extract_files(spark, source("quote_fetches"), output_path).count()
        > 1
    )

    cleaned_df, rejected_df = transforms.clean_strictly(spark, raw_df, output_path)
    assert cleaned_df.isEmpty() and to_multiset(rejected_df, "feed_id", "bad_text") == {
        (1, "s/c"): 1
    }

    projection = "SELECT upper(tx_venda), dt_execucao_dag FROM {batch}"
    assert transforms.stage_leniently(
        spark, raw_df, output_path, projection, at(DAY, 1)
    ).collect() == [("S/C", at(DAY, -2))]


def test_migration_is_idempotent(spark, awkward, source, store):
    for _ in range(2):
        upkeep.migrate_history(
            spark, source("stored_quotes"), store.target, store.audit
        )
        assert store.quotes() == to_multiset(awkward["stored_quotes"])


def test_migration_raises_on_row_loss(spark, source, store, monkeypatch):
    monkeypatch.setattr(
        QuoteTable,
        "overwrite_partitions",
        lambda table, df: table.append(df.distinct()),
    )
    with pytest.raises(upkeep.MigrationMismatchError):
        upkeep.migrate_history(
            spark, source("stored_quotes"), store.target, store.audit
        )


def test_duplicate_repair_accounts_for_every_row(spark, awkward, source, store):
    deduplicated_df, removed_df = upkeep.repair_repeats(
        spark, source("stored_quotes"), store.target, store.path("aside")
    )
    assert store.quotes(*STORED_QUOTES) == to_multiset(deduplicated_df, *STORED_QUOTES)
    assert store.quotes() + to_multiset(removed_df.drop("reason")) == to_multiset(
        awkward["stored_quotes"]
    )
