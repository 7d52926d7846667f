"""Test rate reports at their boundary values and with small block sizes."""

from datetime import timedelta
from decimal import Decimal

import pytest

from feedledger.catalog import load_reference_sql
from feedledger.models.trends import fit_trends
from feedledger.quality.stored import find_implausible_quotes
from feedledger.rates import conversion, market, series
from feedledger.sources.tables import read_table
from tests.support import (
    DAY,
    assert_same_table,
    to_multiset,
    make_df,
    make_quote,
    run_sql,
)


def daily(spark, *rate_series):
    """Build a DataFrame of consecutive daily quotes for one feed, with one currency code per list of rates."""
    rows = [
        make_quote(code=code, day=DAY + timedelta(day_offset), rate=str(rate))
        for code, rates in enumerate(rate_series)
        for day_offset, rate in enumerate(rates)
        if rate is not None
    ]
    return make_df(spark, "stored_quotes", rows)


@pytest.mark.parametrize(
    "report, name",
    [
        (conversion.cross_rate_tables, "cross_rates"),
        (market.correlations, "currency_correlations"),
    ],
)
def test_matrix_is_independent_of_block_size(spark, sample_dir, report, name):
    matrix_df = report(
        read_table(spark, sample_dir, "stored_quotes"), codes_per_block=9
    )
    assert_same_table(
        matrix_df.toArrow(), run_sql(load_reference_sql()[name], sample_dir)
    )


def test_spike_must_differ_from_both_neighbours_by_over_ten_percent(spark):
    quotes_df = daily(
        spark,
        [3, "3.3", 3],
        [3, "3.30000001", 3],
        [3, 30, 30],
        [30, 3, 3],
        [3, None, "0.3", 0, 3],
    )
    assert sorted(
        to_multiset(series.detect_spikes(quotes_df), "co_moeda", "direction")
    ) == [(1, "up"), (4, "down")]


def test_relative_change_rounds_half_away_from_zero_to_six_decimals(spark):
    movers_df = series.get_top_movers(
        daily(spark, [2, "2.000001"], [2, "1.999999"], [2, "2.00000099"], [2, 2], [9])
    )
    assert sorted(
        to_multiset(movers_df, "move_rank", "co_moeda", "relative_change")
    ) == [(1, 0, 1e-6), (2, 1, -1e-6), (3, 2, 0)]


def test_rate_exactly_at_tolerance_is_not_an_outlier(spark, any_group_limit):
    rates = ["0.68599999", "0.686", "0.69999999", "0.70000001", "0.714", "0.71400001"]
    quotes_df = make_df(
        spark,
        "stored_quotes",
        [make_quote(feed_id, rate=rate) for feed_id, rate in enumerate(rates)],
    )
    assert to_multiset(
        market.compute_consensus(quotes_df), "consensus_rate", "outlier_feeds"
    ) == {(0.7, 2): 1}


def test_price_exactly_one_percent_off_parity_is_plausible(spark):
    rates = ["0.7", "0.7", "0.7", "0.707", "0.693", "0.70700001"]
    quotes_df = make_df(
        spark,
        "stored_quotes",
        [make_quote(rate=rate, par_compra=1, par_venda=1) for rate in rates],
    )
    assert to_multiset(find_implausible_quotes(quotes_df), "tx_venda", "finding") == {
        (Decimal("0.70700001"), "off_parity"): 1
    }


def test_correlation_is_null_for_zero_variance_on_overlapping_days(spark):
    alternating = [1, 3] * 10 + [1]
    doubling_during_overlap = [*(2**day for day in range(21)), 5]
    quotes_df = daily(
        spark,
        alternating,
        [4 - rate for rate in alternating],
        doubling_during_overlap,
        alternating[:20],
    )
    pairs = sorted(market.correlations(quotes_df, codes_per_block=1).collect())
    assert pairs == [(0, 1, 20, pytest.approx(-1)), (0, 2, 20, None), (1, 2, 20, None)]


def test_trend_uses_calendar_days_and_scales_with_series(spark):
    doubling = [None if day in (3, 4) else 2**day for day in range(12)]
    trends_df = fit_trends(
        daily(
            spark,
            doubling,
            [rate and rate * 10 for rate in doubling],
            [7] * 10,
            [7] * 9,
        )
    )
    fitted = [
        (row.daily_factor, row.forecast_rate)
        for row in trends_df.orderBy("co_moeda").collect()
    ]
    assert fitted == [pytest.approx(pair) for pair in [(2, 4096), (2, 40960), (1, 7)]]


def test_payment_conversion_uses_as_of_rate_with_seven_day_lookback(spark):
    pay_dates = [DAY + timedelta(day_offset) for day_offset in (-1, 0, 1, 2, 9, 10)] + [
        None
    ]
    rows = [
        (payment_id, 1, 0, pay_date, 10.0)
        for payment_id, pay_date in enumerate(pay_dates)
    ]
    payments_df = spark.createDataFrame(
        rows, "id int, feed_id bigint, co_moeda int, pay_date date, amount double"
    )
    converted_df = conversion.convert_payments(
        payments_df, daily(spark, [2, None, 3])
    ).orderBy("id")
    assert [row.home_amount for row in converted_df.collect()] == [
        None,
        20,
        20,
        30,
        30,
        None,
        None,
    ]
