"""Edge-case tests for the report queries, using small inputs and hand-computed expected results.

All messages, malformed lines and responses are synthetic.
"""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from feedledger.catalog import discover_queries
from feedledger.schemas import AUDIT_LOG
from tests.support import (
    DAY,
    at,
    fetch,
    make_csv_line,
    make_quote,
    make_raw_quote,
    make_snapshot,
    write_tables,
)

EVE = DAY - timedelta(1)
MORROW = DAY + timedelta(1)
SECOND_IN_HOURS = 1 / 3600
MISSING = "Arquivo não encontrado no Banco Central"
FAILED = "Erro ao carregar: "
MIN_VALID_ELEMENTS = [None] * 1000


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on the given tables and returns its rows as a multiset.

    If column names are passed, only those columns are selected.
    """

    def run_query(name, *columns, **tables):
        result_df = discover_queries()[name](spark, write_tables(tmp_path, **tables))
        return Counter(map(tuple, result_df.select(*columns or "*").collect()))

    return run_query


def rows(*expected):
    return Counter(expected)


def august(day):
    return date(2025, 8, day)


def loaded(count):
    return f"Sucesso: {count} registros carregados"


def make_audit_entry(entry_id, message, day=DAY, hour=20, feed=1):
    return dict(
        zip(
            AUDIT_LOG,
            (entry_id, feed, hour and at(day, hour), f"{day:%Y%m%d}.csv", message),
        )
    )


def closes(rates, first=august(1), **overrides):
    """Build one quote per day starting at `first`, skipping days whose rate is None."""
    return [
        make_quote(day=first + timedelta(offset), rate=rate, **overrides)
        for offset, rate in enumerate(rates)
        if rate
    ]


def test_latest_run_is_selected_by_highest_id(report):
    log = [
        make_audit_entry(1, FAILED),
        make_audit_entry(2, FAILED, hour=23),
        make_audit_entry(3, "4 registros deletados, 0 carregados", hour=None),
    ]
    log += [
        make_audit_entry(4, loaded(5) + " "),
        make_audit_entry(5, loaded(7), EVE),
        make_audit_entry(6, MISSING, EVE),
    ]
    assert report("latest_run_outcomes", audit_log=log) == rows(
        (1, DAY, 3, 2, 3, None, "loaded", 4, 0),
        (1, EVE, 2, 0, 6, at(EVE, 20), "missing", None, None),
    )


def test_reconciliation_reports_lost_mismatched_and_unaudited_loads(report):
    log = [
        make_audit_entry(1, loaded(9)),
        make_audit_entry(2, loaded(2)),
        make_audit_entry(3, FAILED),
        make_audit_entry(4, loaded(3), feed=2),
    ]
    log += [
        make_audit_entry(5, loaded(0), feed=3),
        make_audit_entry(6, loaded(0), feed=4),
        make_audit_entry(7, MISSING, feed=5),
    ]
    quotes = [
        make_quote(),
        make_quote(),
        make_quote(feed=2, day=None),
        make_quote(feed=4),
        make_quote(feed=5),
    ]
    assert report(
        "reconcile_audit_with_table", audit_log=log, stored_quotes=quotes
    ) == rows(
        (2, DAY, 3, 0, "lost"),
        (4, DAY, 0, 1, "count_differs"),
        (5, DAY, None, 1, "unaudited"),
    )


def test_run_totals_are_grouped_by_file_month(report):
    july = date(2025, 7, 1)
    log = [
        make_audit_entry(1, loaded(5), date(2025, 7, 31), hour=30),
        make_audit_entry(2, MISSING),
        make_audit_entry(3, FAILED, feed=2),
        make_audit_entry(4, "note"),
    ]
    assert report("run_outcome_totals", audit_log=log) == rows(
        ("feed", july, 1, 1, 1, 0, 0, 5),
        ("feed", august(1), 1, 1, 0, 0, 1, 0),
        ("feed", august(1), 2, 1, 0, 1, 0, 0),
        ("month", july, None, 1, 1, 0, 0, 5),
        ("month", august(1), None, 2, 0, 1, 1, 0),
        ("all", None, None, 3, 1, 1, 1, 5),
    )


def test_error_signatures_mask_quoted_text_before_numbers_and_keep_unpaired_quotes(
    report,
):
    log = [
        make_audit_entry(1, FAILED + "bad '1' in 23"),
        make_audit_entry(2, FAILED + "bad '' in 4", hour=None, feed=2),
    ]
    log += [
        make_audit_entry(3, FAILED + "'a'b' 1.5", hour=None),
        make_audit_entry(4, FAILED.lower()),
    ]
    assert report("error_signatures", audit_log=log) == rows(
        ("bad ? in #", 2, 2, at(DAY, 20), at(DAY, 20)), ("?b' #.#", 1, 1, None, None)
    )


def test_recovery_time_uses_next_successful_load_and_truncates_seconds_toward_zero(
    report,
):
    log = [
        make_audit_entry(1, FAILED, hour=20 - 1.9 * SECOND_IN_HOURS),
        make_audit_entry(2, FAILED, hour=20 + 1.9 * SECOND_IN_HOURS),
        make_audit_entry(3, FAILED, hour=None),
    ]
    log += [
        make_audit_entry(4, MISSING),
        make_audit_entry(5, loaded(1)),
        make_audit_entry(6, loaded(1)),
        make_audit_entry(7, FAILED),
        make_audit_entry(8, loaded(1), EVE),
    ]
    actual = report(
        "failure_recovery_times",
        "co_controle_execucao",
        "recovered_by",
        "recovery_seconds",
        audit_log=log,
    )
    assert actual == rows((1, 5, 1), (2, 5, -1), (3, 5, None), (7, None, None))


def test_missing_file_streaks_ignore_weekends(report):
    feeds = [{"feed_id": 1, "base_url": "", "start_date": august(21)}]
    fetches = [fetch(day, day=august(day)) for day in (21, 23, 26, 27, 28)] + [
        fetch(1, day=august(22), status=500)
    ]
    assert report("missing_file_streaks", feeds=feeds, quote_fetches=fetches) == rows(
        (1, august(22), august(25), 2, False), (1, august(29), august(29), 1, True)
    )


def test_file_is_late_only_when_delay_exceeds_one_hour(report):
    fetches = [
        fetch(1, day=august(1), hour=19),
        fetch(2, day=august(2), hour=21 + 0.9 * SECOND_IN_HOURS),
    ]
    fetches += [
        fetch(3, day=august(3), hour=21 + SECOND_IN_HOURS),
        fetch(4, status=None),
        fetch(5),
        fetch(6, status=500),
    ]
    fetches += [fetch(7, day=august(4), status=404), fetch(8, feed=2, status=404)]
    assert report("feed_arrival_delays", quote_fetches=fetches) == rows(
        (1, 5, 4, 1, 1, 1800, 3601), (2, 1, 0, 0, 0, None, None)
    )


def test_latest_close_is_last_loaded_positive_rate(report):
    load_metadata = {"dt_execucao_dag": at(DAY)}
    quotes = (
        closes(["2", "9", "0"])
        + closes([None, "3"], **load_metadata)
        + closes([None, "4"], **load_metadata)
    )
    quotes += closes([None, None, None, None, "7"], code=2)
    assert report("latest_rates", stored_quotes=quotes) == rows(
        (1, 1, august(2), 4, 2, 3), (1, 2, august(5), 7, None, 0)
    )


def test_frozen_rate_requires_five_consecutive_equal_closes(report):
    quotes = closes(["1"] * 4 + ["1.00000001", "1", "1", None, "1", "1", "1"]) * 2
    assert report("frozen_rate_runs", stored_quotes=quotes) == rows(
        (1, 1, august(6), august(11), 5, 1)
    )


def test_moving_mean_requires_20_closes_and_volatility_requires_21(report):
    columns = "quote_date", "log_return", "moving_mean", "volatility"
    actual = sorted(
        report(
            "returns_and_volatility",
            *columns,
            stored_quotes=closes(["1", "2"] * 10 + [None, "1"]),
        )
    )
    log_return = math.log(2)
    assert actual[0] == (august(1), None, None, None)
    assert actual[18:] == [
        (august(19), pytest.approx(-log_return), None, None),
        (august(20), pytest.approx(log_return), 1.5, None),
        (
            august(22),
            pytest.approx(-log_return),
            1.5,
            pytest.approx(log_return * math.sqrt(20 / 19)),
        ),
    ]


def test_monthly_rates_count_each_day_once(report):
    quotes = (
        closes(["9", "2", "1", None, "6", "3"], date(2025, 7, 31)) + closes(["2"]) * 3
    )
    assert report("monthly_rates", stored_quotes=quotes) == rows(
        (1, 1, date(2025, 7, 1), 1, 9, 9, 9, 9, 9), (1, 1, august(1), 4, 2, 3, 1, 6, 3)
    )


def test_forward_fill_stops_after_seven_days_or_at_max_table_date(report):
    quotes = closes(["2", *[None] * 8, "3"]) + closes(["5"], august(11), feed=2)
    assert report("calendar_rates", stored_quotes=quotes) == rows(
        *((1, 1, august(day), 2, august(1), day > 1) for day in range(1, 9)),
        (1, 1, august(10), 3, august(10), False),
        (1, 1, august(11), 3, august(10), True),
        (2, 1, august(11), 5, august(11), False),
    )


def test_cross_rates_use_only_latest_date_per_feed(report):
    quotes = (
        closes(["1", "2"])
        + closes(["1", "8"], code=2)
        + closes(["1"], code=3)
        + closes(["1"], feed=2)
    )
    assert report("cross_rates", stored_quotes=quotes) == rows(
        (1, 1, 2, august(2), 0.25), (1, 2, 1, august(2), 4)
    )


def test_reappearing_currency_code_is_reported_as_joined(report):
    quotes = (
        closes(["1", None, "1", "1", "1"])
        + closes(["1", None, None, "1"], code=2) * 2
        + [make_quote(code=3, day=None)]
    )
    assert report("currency_roster_changes", stored_quotes=quotes) == rows(
        (1, august(3), 2, august(1), "left"),
        (1, august(4), 2, august(3), "joined"),
        (1, august(5), 2, august(4), "left"),
    )


def test_reverted_label_creates_new_version(report):
    symbols = {1: "AAA", 2: None, 3: "AAA", 4: "aaa", 5: "aaa"}
    quotes = [
        make_quote(day=august(day), no_moeda=symbol) for day, symbol in symbols.items()
    ] + [make_quote(day=august(5))]
    columns = "version_no", "no_moeda", "valid_from", "valid_to"
    assert report("currency_label_history", *columns, stored_quotes=quotes) == rows(
        (1, "AAA", august(1), august(4)),
        (2, "aaa", august(4), august(5)),
        (3, "AAA", august(5), None),
    )


def test_consensus_outlier_requires_three_feeds_and_deviation_above_two_percent(report):
    quotes = [
        make_quote(1, rate="98"),
        make_quote(2, rate="100"),
        make_quote(3, rate="103"),
        make_quote(1, day=EVE),
        make_quote(2, day=EVE, rate="9"),
    ]
    assert report("feed_consensus_gaps", stored_quotes=quotes) == rows(
        (1, 1, 0, -0.02, 0.02), (2, 1, 0, 0, 0), (3, 1, 1, None, 0.03)
    )


def test_preview_returns_first_five_raw_lines_of_latest_day(report):
    fetches = [
        fetch(1, ["a; 7 ", "", "  ", "b;;x", "c", "c", "d", "e"]),
        fetch(2, ["late"], day=EVE, hour=99),
        fetch(3, feed=2),
    ]
    assert report(
        "preview_files", "line_no", "dt_referencia", "co_moeda", quote_fetches=fetches
    ) == rows(
        (1, "a", " 7 "), (2, "b", None), (3, "c", None), (4, "c", None), (5, "d", None)
    )


def test_type_inference_picks_narrowest_type_that_fits_all_values(report):
    fetches = [
        fetch(1, ["1/2/2025; +99999999999999999999 ; ;1;1;1,5;1e3", "x;-0;;.5;2.;1"]),
        fetch(2),
    ]
    assert report(
        "infer_file_types",
        "field_name",
        "inferred_type",
        "null_count",
        quote_fetches=fetches,
    ) == rows(
        ("dt_referencia", "string", 0),
        ("co_moeda", "integer", 0),
        ("tp_moeda", "empty", 2),
        ("no_moeda", "double", 0),
        ("tx_compra", "double", 0),
        ("tx_venda", "string", 0),
        ("par_compra", "double", 1),
        ("par_venda", "empty", 2),
    )


def test_line_is_counted_under_first_failed_check(report):
    lines = [
        make_csv_line("x", EVE, symbol=""),
        make_csv_line("", EVE, symbol="LONG"),
        make_csv_line(day=EVE, symbol="LONG"),
        make_csv_line(day=EVE),
    ]
    fetches = [
        fetch(
            1, [*lines, make_csv_line(), make_csv_line(), make_csv_line() + " ", " "]
        ),
        fetch(2),
        fetch(3, status=404),
    ]
    assert report("file_line_accounting", quote_fetches=fetches) == rows(
        (1, 1, DAY, 7, 1, 1, 1, 1, 3, 1), (2, 1, DAY, 0, 0, 0, 0, 0, 0, 0)
    )


def test_republished_files_compare_only_latest_fetches_within_feed(report):
    lines_by_day = {1: ["a"], 2: ["a "], 3: ["a"], 4: ["a"], 5: [], 6: []}
    fetches = [
        fetch(day, lines, day=august(day)) for day, lines in lines_by_day.items()
    ]
    fetches += [fetch(7, ["b"], day=august(3)), fetch(8, ["a"], feed=2)]
    assert report("republished_files", quote_fetches=fetches) == rows(
        (1, august(4), 4, august(1))
    )


def test_strict_and_lenient_loaders_differ_on_malformed_rate_blank_rate_and_null_code(
    report,
):
    overrides_by_feed = [
        {"rate": "s/c"},
        {"rate": " "},
        {"code": None},
        {"rate": "1e9"},
        {"no_moeda": "LONG"},
        {},
    ]
    raw_quotes = [
        row
        for feed_id, overrides in enumerate(overrides_by_feed)
        for row in (
            make_raw_quote(feed=feed_id),
            make_raw_quote(feed=feed_id, **overrides),
        )
    ]
    assert report(
        "compare_loaders",
        "feed_id",
        "rows_read",
        "strict_rows",
        "lenient_rows",
        raw_quotes=raw_quotes,
    ) == rows((0, 2, None, 2), (1, 2, 1, 2), (2, 2, 1, None))


def test_whitespace_counts_as_null_in_rates_but_not_symbols(report):
    raw_quotes = [
        make_raw_quote(rate=rate, no_moeda=symbol)
        for rate, symbol in [("      ", "    "), (" 1,5", ""), ("1,5", "a"), ("x", "A")]
    ]
    profile = {
        row[1]: row[2:] for row in report("raw_field_profile", raw_quotes=raw_quotes)
    }
    assert (len(profile), profile["tx_venda"], profile["no_moeda"]) == (
        7,
        (4, 1, 1, 3, 4),
        (4, 1, 1, 3, 4),
    )


def test_precision_loss_affects_only_rates_not_representable_as_float(report):
    raw_quotes = [
        make_raw_quote(1, "16625,1234"),
        make_raw_quote(2, "1,5"),
        make_raw_quote(2, "x"),
        make_raw_quote(None),
    ]
    assert report("float_precision_loss", raw_quotes=raw_quotes) == rows(
        (1, 4, 2, Decimal("0.00035312")), (2, 6, 0, 0)
    )


def test_batch_revisions_compare_rates_numerically(report):
    raw_quotes = [
        make_raw_quote(1, "1,5"),
        make_raw_quote(2, "x"),
        make_raw_quote(3),
        make_raw_quote(4),
    ]
    raw_quotes += [
        make_raw_quote(code, rate, hour=21)
        for code, rate in [
            (1, "1.50"),
            (1, "15e-1"),
            (2, ""),
            (3, "1,5"),
            (3, "2"),
            (5, "1"),
        ]
    ]
    assert report(
        "batch_revisions",
        "co_moeda",
        "change_kind",
        "previous_extracted_at",
        raw_quotes=raw_quotes,
    ) == rows(
        (3, "changed", at(DAY, 20)),
        (4, "removed", at(DAY, 20)),
        (5, "added", at(DAY, 20)),
    )


def test_row_count_check_fails_only_below_75_percent_of_baseline(report):
    quotes = [
        make_quote(day=august(day))
        for day, row_count in {1: 8, 2: 6, 9: 5}.items()
        for _ in range(row_count)
    ]
    assert report(
        "short_day_gate", "qtd", "usual_qtd", "verdict", stored_quotes=quotes
    ) == rows((8, None, "valido"), (6, 8, "valido"), (5, 7, "nvalido"))


def test_incident_ends_at_next_valid_snapshot(report):
    snapshots = [
        make_snapshot(1, MIN_VALID_ELEMENTS[1:], 1),
        make_snapshot(2, None, 5),
        make_snapshot(3, MIN_VALID_ELEMENTS, 5),
        make_snapshot(4, "[", 5),
    ]
    assert report("invalid_episodes", api_snapshots=snapshots) == rows(
        (1, 1, at(DAY, 1), at(DAY, 5), 2, at(DAY, 5)),
        (1, 4, at(DAY, 5), at(DAY, 5), 1, None),
    )


def test_hourly_poll_window_starts_at_minute_30(report):
    snapshots = [
        make_snapshot(snapshot_id, None, hour)
        for snapshot_id, hour in enumerate(
            [0.5, 1.5 - SECOND_IN_HOURS, 2.5, 4.5 - SECOND_IN_HOURS, 7.5]
        )
    ]
    assert report("missed_polls", api_snapshots=snapshots) == rows(
        (1, at(DAY, 1.5), at(DAY, 1.5), 1), (1, at(DAY, 4.5), at(DAY, 6.5), 3)
    )


def test_endpoint_is_healthy_only_with_valid_poll_at_or_after_cutoff(report):
    cutoff_hour = 16 * 24 + 0.5
    polls = [
        (1, MIN_VALID_ELEMENTS, cutoff_hour),
        (1, None, cutoff_hour + 1),
        (2, MIN_VALID_ELEMENTS, cutoff_hour - SECOND_IN_HOURS),
        (2, None, cutoff_hour),
    ]
    polls += [
        (3, MIN_VALID_ELEMENTS, cutoff_hour - SECOND_IN_HOURS),
        (5, MIN_VALID_ELEMENTS, cutoff_hour),
    ]
    snapshots = [
        make_snapshot(snapshot_id, body, hour, endpoint_id)
        for snapshot_id, (endpoint_id, body, hour) in enumerate(polls)
    ]
    endpoints = [
        {"endpoint_id": endpoint_id, "url": "https://api.example/"}
        for endpoint_id in (1, 2, 3, 4)
    ]
    actual = report(
        "endpoint_coverage",
        "endpoint_id",
        "polls",
        "state",
        endpoints=endpoints,
        api_snapshots=snapshots,
    )
    assert actual == rows(
        (1, 2, "healthy"),
        (2, 2, "failing"),
        (3, 1, "overdue"),
        (4, 0, "never_polled"),
        (5, 1, "retired"),
    )


def test_schema_drift_skips_snapshots_without_columns(report):
    bodies = [[{"a": None, "b": {"c": 1}}], [{}], "<html>", [{"b": 1}, {"A": 1}]]
    snapshots = [
        make_snapshot(snapshot_id, body) for snapshot_id, body in enumerate(bodies)
    ]
    assert report("snapshot_schema_drift", api_snapshots=snapshots) == rows(
        (1, 3, "A", 0, "added"), (1, 3, "a", 0, "removed")
    )


def test_snapshot_changes_compare_values_as_strings_and_keep_last_record_per_date(
    report,
):
    old_records = [
        {"report_date": "a", "n": 7, "m": None},
        {"report_date": "b", "n": 1},
        {"report_date": "c"},
    ]
    new_records = [
        {"n": "7", "report_date": "a"},
        {"report_date": "b", "n": 1},
        {"report_date": "b", "n": 2},
        {"report_date": "d"},
    ]
    snapshots = [
        make_snapshot(1, old_records + MIN_VALID_ELEMENTS),
        make_snapshot(2, new_records),
        make_snapshot(3, new_records + MIN_VALID_ELEMENTS),
        make_snapshot(4, MIN_VALID_ELEMENTS),
    ]
    assert report(
        "snapshot_changes",
        "snapshot_id",
        "report_date",
        "change_kind",
        api_snapshots=snapshots,
    ) == rows(
        (3, "b", "updated"),
        (3, "c", "deleted"),
        (3, "d", "inserted"),
        *((4, report_date, "deleted") for report_date in "abd"),
    )


def test_padded_snapshots_are_revalidated_without_malformed_or_duplicate_records(
    report,
):
    valid_records = [{"report_date": i} for i in range(1000)]
    snapshots = [
        make_snapshot(1, valid_records),
        make_snapshot(2, [*valid_records, 7]),
        make_snapshot(3, [*valid_records[1:], valid_records[1], {}]),
        make_snapshot(4, MIN_VALID_ELEMENTS),
    ]
    assert report(
        "padded_snapshots",
        api_snapshots=[*snapshots, make_snapshot(5, MIN_VALID_ELEMENTS[1:])],
    ) == rows(
        (2, 1, 1001, 1, 0, 1000, "valido"),
        (3, 1, 1001, 1, 1, 999, "nvalido"),
        (4, 1, 1000, 1000, 0, 0, "nvalido"),
    )


def test_freshness_parses_first_ten_characters_of_report_date(report):
    report_dates = [
        "2025-08-15T00:00",
        "2025-08-10",
        "2025-08-10",
        "2025-08-129",
        " 2025-08-11",
        "2025-02-30",
        "0000-01-01",
        None,
    ]
    snapshots = [
        make_snapshot(
            1, [*({"report_date": report_date} for report_date in report_dates), 5]
        ),
        make_snapshot(2, []),
        make_snapshot(3, "{}"),
    ]
    snapshots.append(make_snapshot(4, [{"report_date": "0001-01-01"}]))
    assert report("snapshot_freshness", api_snapshots=snapshots) == rows(
        (1, 1, 5, august(10), MORROW, 3, 2, -1),
        (2, 1, 0, *[None] * 5),
        (4, 1, 0, date.min, date.min, 0, 0, DAY.toordinal() - 1),
    )
