"""Test sketches against exact results, and models against held-out data."""

import math
import os
from datetime import timedelta
from decimal import Decimal
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from feedledger.catalog import prepend_shared_views
from feedledger.models import queries as models
from feedledger.models.anomalies import QuoteBaselines
from feedledger.models.missing_files import MissingFileModel
from feedledger.models.sell_rates import MarkupModel
from feedledger.quality import queries as quality
from feedledger.quality.batches import find_frequent_bad_values
from feedledger.quality.stored import estimate_monthly_coverage
from feedledger.schemas import RATE_COLUMNS
from feedledger.session import materialize, session_settings
from feedledger.sources.tables import read_table
from tests.support import DAY, to_multiset, make_df, make_quote, records, run_sql


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def data_dir(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


def test_spread_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = """SELECT co_moeda, list_sort(list((tx_venda - tx_compra) / tx_venda)) AS spreads
               FROM stored_quotes WHERE tx_compra > 0 AND tx_venda >= tx_compra GROUP BY ALL"""
    spreads_by_code = {
        row["co_moeda"]: row["spreads"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    for row in records(quality.approx_spread_quantiles(spark, data_dir)):
        sorted_spreads = spreads_by_code.pop(row["co_moeda"])
        assert (
            row["quote_count"] == len(sorted_spreads)
            and row["p50"] <= row["p95"] <= row["p99"]
        )
        for percentile in (50, 95, 99):
            min_rank = math.floor((percentile - 0.5) * len(sorted_spreads) / 100)
            max_rank = math.ceil((percentile + 0.5) * len(sorted_spreads) / 100)
            assert (
                sorted_spreads[max(min_rank, 1) - 1] - 1e-12
                <= row[f"p{percentile}"]
                <= sorted_spreads[max_rank - 1] + 1e-12
            )
    assert not spreads_by_code


def test_coverage_is_within_five_percent(spark, data_dir):
    exact_sql = """SELECT coalesce(month, 'all') AS period, count(*), count(DISTINCT feed_id),
                      count(DISTINCT (feed_id, co_moeda)), count(DISTINCT (feed_id, co_moeda, dt_referencia::DATE))
               FROM (SELECT *, strftime(dt_referencia, '%Y-%m') AS month FROM stored_quotes WHERE month IS NOT NULL)
               GROUP BY ROLLUP (month) ORDER BY period"""
    estimates = sorted(quality.approx_monthly_coverage(spark, data_dir).collect())
    for estimate, row in zip(
        estimates, run_sql(exact_sql, data_dir).to_pylist(), strict=True
    ):
        expected = tuple(row.values())
        assert estimate[:2] == expected[:2] and estimate[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_duplicate_rows_do_not_change_coverage(spark, data_dir):
    quotes_df = read_table(spark, data_dir, "stored_quotes")
    duplicated_df = quotes_df.unionByName(quotes_df).repartition(7)
    assert to_multiset(
        estimate_monthly_coverage(duplicated_df).drop("row_count")
    ) == to_multiset(estimate_monthly_coverage(quotes_df).drop("row_count"))


def test_reports_frequent_bad_values_and_omits_rare_ones(spark, data_dir):
    exact_sql = prepend_shared_views(
        """-- uses: raw_cells
        SELECT text, count(*) AS n FROM raw_cells WHERE bad AND field_name NOT LIKE '%moeda' GROUP BY ALL"""
    )
    exact_counts = {
        row["text"]: row["n"] for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    one_percent = sum(exact_counts.values()) / 100
    approx_counts = dict(quality.approx_frequent_bad_values(spark, data_dir).collect())
    assert all(
        text in approx_counts
        for text, count in exact_counts.items()
        if count >= 2 * one_percent
    )
    assert all(
        exact_counts[text] >= one_percent >= abs(count - exact_counts[text])
        for text, count in approx_counts.items()
    )


def test_finds_frequent_bad_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 50 = 0 THEN 'often' WHEN id % 110 = 1 THEN 'seldom' ELSE concat('once', id) END"
    raw_df = spark.range(200_000).selectExpr(
        f"{value_expr} AS dt_referencia",
        *(f"'1' AS {column}" for column in RATE_COLUMNS),
    )
    assert dict(find_frequent_bad_values(raw_df).collect()) == {
        "often": pytest.approx(4000, abs=1000)
    }


def test_imputed_sell_rates_beat_buy_rate_baseline_on_held_out_days(spark, data_dir):
    predictions = records(models.impute_sell_rates(spark, data_dir))
    expected_sql = """SELECT feed_id, co_moeda, dt_referencia, tx_compra, tx_venda FROM stored_quotes
                WHERE tx_compra > 0 AND (tx_venda IS NULL OR dt_referencia >= '2025-08-01')"""
    expected = run_sql(expected_sql, data_dir)
    assert to_multiset(predictions, *expected.column_names) == to_multiset(
        expected.to_pylist(), *expected.column_names
    )
    assert all(0 < row["predicted_venda"] < math.inf for row in predictions)

    def median_relative_error(estimate_column):
        labeled_rows = (row for row in predictions if (row["tx_venda"] or 0) > 0)
        return median(
            abs(float(row[estimate_column]) / float(row["tx_venda"]) - 1)
            for row in labeled_rows
        )

    assert (
        median_relative_error("predicted_venda")
        < median_relative_error("tx_compra") / 5
    )


def test_markup_model_ignores_outlier_and_handles_unseen_series(spark):
    sell_rates = [(1, 1, "1.01"), (1, 1, "1.01"), (1, 1, "10.1"), *[(2, 2, "1.05")] * 3]
    train_df = make_df(
        spark,
        "stored_quotes",
        [
            make_quote(feed, code, tx_venda=Decimal(rate))
            for feed, code, rate in sell_rates
        ],
    )
    test_df = make_df(
        spark,
        "stored_quotes",
        [
            make_quote(*series, rate="100")
            for series in [(1, 1), (1, 9), (9, 2), (9, 9)]
        ],
    )
    predictions_df = (
        MarkupModel.fit(train_df).predict(test_df).orderBy("feed_id", "co_moeda")
    )
    assert [row.predicted_venda for row in predictions_df.collect()] == pytest.approx(
        [101, 101, 105, 103]
    )
    assert to_multiset(
        MarkupModel.fit(train_df.limit(0)).predict(test_df), "predicted_venda"
    ) == {(100,): 4}


def test_missing_file_predictions_beat_base_rate(spark, data_dir):
    labels_sql = """SELECT feed_id, run_date, count(*) FILTER (http_status = 200) = 0 AS is_missing
               FROM quote_fetches GROUP BY ALL HAVING run_date {} '2025-08-25'"""
    train_table, test_table = (
        run_sql(labels_sql.format(operator), data_dir) for operator in ("<", ">=")
    )
    base_rate = fmean(train_table["is_missing"].to_pylist())
    predictions = records(models.predict_missing_files(spark, data_dir))
    assert to_multiset(predictions, *test_table.column_names) == to_multiset(
        test_table.to_pylist(), *test_table.column_names
    )
    assert all(0 <= row["missing_probability"] <= 1 for row in predictions)
    brier_score = fmean(
        (row["missing_probability"] - row["is_missing"]) ** 2 for row in predictions
    )
    assert (
        brier_score
        < fmean((base_rate - row["is_missing"]) ** 2 for row in predictions) / 2
    )


def test_missing_file_model_learns_weekly_pattern_and_ignores_holiday(spark):
    days = [DAY - timedelta(days_ago) for days_ago in range(1, 22)]
    train_rows = [
        (feed, day, day == days[0] or (feed < 3 and day.weekday() == 4))
        for feed in range(20)
        for day in days
    ]
    model = MissingFileModel.fit(
        spark.createDataFrame(
            train_rows, "feed_id bigint, run_date date, is_missing boolean"
        )
    )
    friday = DAY + timedelta(1)
    wednesday = days[0] + timedelta(7)
    feed_days = [(1, friday), (5, friday), (6, wednesday), (99, friday)]
    test_df = spark.createDataFrame(feed_days, "feed_id bigint, run_date date")
    probabilities = [
        row.missing_probability
        for row in model.predict(test_df).orderBy("feed_id").collect()
    ]
    assert probabilities == pytest.approx([1, 0, 0, 3 / 20], abs=0.05)


@pytest.mark.parametrize(
    "query", [models.impute_sell_rates, models.predict_missing_files]
)
def test_estimates_do_not_depend_on_partitioning(spark, sample_dir, query):
    expected = to_multiset(query(spark, sample_dir))
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": "false"},
    ):
        assert to_multiset(query(spark, sample_dir)) == expected


@pytest.fixture(scope="module")
def held_out(spark, sample_dir):
    """Return baselines fitted on quotes through July, and the early August quotes as staged rows."""
    quotes_df = read_table(spark, sample_dir, "stored_quotes")
    august_df = quotes_df.filter("dt_referencia BETWEEN '2025-08-01' AND '2025-08-05'")
    staged_df = materialize(
        august_df.selectExpr("*", "cast(dt_referencia AS date) AS run_date")
    )
    return (
        QuoteBaselines.fit(quotes_df.filter("dt_referencia < '2025-08-01'")),
        staged_df,
    )


def test_anomaly_false_positive_rate_is_low(held_out):
    baselines, staged_df = held_out
    assert fmean(row["suspect"] for row in records(baselines.score(staged_df))) < 0.03


# The injected faults are synthetic.
@pytest.mark.parametrize(
    "fault, basis, reason",
    [
        (
            {"tx_compra": "tx_compra * 10", "tx_venda": "tx_venda * 10"},
            "series",
            "rate",
        ),
        (
            {"par_compra": "par_compra / 2", "par_venda": "par_venda / 2"},
            "series",
            "parity",
        ),
        ({"tx_compra": "tx_venda", "tx_venda": "tx_compra"}, "series", "spread"),
        ({"par_venda": "double('nan')"}, "series", "unusable"),
        (
            {
                "feed_id": "-1",
                "tx_compra": "tx_compra / 10",
                "tx_venda": "tx_venda / 10",
            },
            "market",
            "rate",
        ),
        ({"co_moeda": "-1"}, "none", "unknown_code"),
    ],
)
def test_injected_faults_are_flagged_with_expected_reason(
    held_out, fault, basis, reason
):
    baselines, staged_df = held_out
    reason_counts = to_multiset(
        baselines.score(
            staged_df.withColumns({name: F.expr(sql) for name, sql in fault.items()})
        ),
        "basis",
        "reason",
    )
    assert reason_counts.total() == staged_df.count()
    assert reason_counts[basis, reason] > 0.9 * reason_counts.total()


def history(rates, code=1):
    """Build a daily quote series ending the day before ``DAY``, from ``rates`` ordered newest first."""
    return [
        make_quote(code=code, day=DAY - timedelta(days_ago), rate=rate)
        for days_ago, rate in enumerate(rates, 1)
    ]


def score_staged_rate(spark, quotes, rate, codes):
    staged_rows = [
        {
            "feed_id": 1,
            "run_date": DAY,
            "co_moeda": code,
            **dict.fromkeys(RATE_COLUMNS, rate),
        }
        for code in codes
    ]
    baselines = QuoteBaselines.fit(make_df(spark, "stored_quotes", quotes))
    return to_multiset(
        baselines.score(make_df(spark, "staged_quotes", staged_rows)),
        "co_moeda",
        "basis",
        "reason",
    )


def test_older_history_contributes_to_baseline_volatility(spark):
    quotes = history(["5"] * 45) + history(["5"] * 45 + ["5.5", "5"] * 30, code=2)
    assert score_staged_rate(spark, quotes, 5.5, [1, 2]) == {
        (1, "series", "rate"): 1,
        (2, "series", None): 1,
    }


def test_short_history_falls_back_to_market_baseline(spark):
    quotes = history(["5"] * 4) + history(["5"], code=2) + history(["5"] * 5, code=3)
    expected = {(1, "market", None): 1, (2, "market", None): 1, (3, "series", None): 1}
    assert score_staged_rate(spark, quotes, 5.0, [1, 2, 3]) == expected
