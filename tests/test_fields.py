"""Test parsing of individual field values. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from feedledger.functions.fields import (
    is_unparseable,
    parse_code,
    parse_date,
    parse_rate,
)
from feedledger.functions.times import (
    as_day,
    timestamp_literal,
    parse_file_date,
    hour_start,
    seconds_between,
)
from tests import brute_force
from tests.awkward import EDGE_CASE_CODES, EDGE_CASE_DATES, EDGE_CASE_RATES
from tests.brute_force import BAD

few_examples_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def near_miss_strings(pattern):
    return st.lists(
        st.from_regex(pattern, fullmatch=True) | st.text("019+-.,/eE \t٣", max_size=8),
        min_size=40,
    )


def evaluate(spark, values, *expressions):
    result_df = spark.createDataFrame(pa.table({"x": values})).selectExpr(*expressions)
    return [row[0] if len(row) == 1 else tuple(row) for row in result_df.collect()]


def assert_matches_reference(spark, texts, parser, reference_parser):
    parsed = evaluate(spark, texts, parser("x"), is_unparseable("x", parser("x")))
    for text, (value, is_invalid) in zip(texts, parsed, strict=True):
        assert (BAD if is_invalid else value) == brute_force.parse_field(
            reference_parser, text
        ), text


@few_examples_settings
@given(near_miss_strings(r" ?[0-3]?[0-9]/[01]?[0-9]/[0-9]{4} ?"))
@example([*EDGE_CASE_DATES, None, "29/02/2024", "29/02/1900", "10/10/1582", "7/9/2025"])
def test_parse_date_matches_reference(spark, texts):
    assert_matches_reference(spark, texts, parse_date, brute_force.read_date)


@few_examples_settings
@given(near_miss_strings(r" ?[+-]?[0-9]{1,11} ?"))
@example([*EDGE_CASE_CODES, None, "-2147483648", "0" * 50 + "5", "+"])
def test_parse_code_matches_reference(spark, texts):
    assert_matches_reference(spark, texts, parse_code, brute_force.read_code)


@few_examples_settings
@given(near_miss_strings(r" ?[+-]?[0-9]{0,8}[.,]?[0-9]{0,10}([eE][+-]?[0-9]{1,2})? ?"))
@example(
    [
        *EDGE_CASE_RATES,
        None,
        "9999999,999999995",
        "9999999,999999994",
        "0," + "3" * 60,
        "0" * 60 + "1",
    ]
)
@example(
    ["1e-99999999", "1e99999999", "1e2147483647", "1e-99999999999", "0e99", "1e-300"]
)
def test_parse_rate_matches_reference(spark, texts):
    assert_matches_reference(spark, texts, parse_rate, brute_force.read_rate)


def test_parse_file_date_requires_exact_file_name_format(spark):
    file_names = [
        "20240229.csv",
        "20250229.csv",
        "20250814.CSV",
        " 20250814.csv",
        "20250814.csv\n",
        "00000101.csv",
        None,
    ]
    assert (
        evaluate(spark, file_names, parse_file_date("x"))
        == [date(2024, 2, 29)] + [None] * 6
    )


@pytest.mark.parametrize("text", ["20250230", "2025814", "2025W331", "14/08/2025", ""])
def test_as_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError, match="is not a"):
        as_day(text)


def test_timestamp_functions_ignore_dst_gap(spark):
    gap_timestamp_expr = "cast(x AS timestamp_ntz)"
    duration_expr = seconds_between(
        f"{gap_timestamp_expr} - INTERVAL 2 HOURS",
        f"{gap_timestamp_expr} + INTERVAL 2 HOURS",
    )
    assert evaluate(
        spark, ["2025-09-07 00:40"], hour_start(gap_timestamp_expr), duration_expr
    ) == [(datetime(2025, 9, 7), 4 * 3600)]


def test_timestamp_literal_converts_aware_datetime_to_utc():
    noon = datetime(2025, 1, 1, 12, tzinfo=UTC)
    assert timestamp_literal(
        noon.astimezone(timezone(timedelta(hours=5)))
    ) == timestamp_literal(noon.replace(tzinfo=None))
