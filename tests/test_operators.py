"""Test the generic DataFrame operators against expected results computed in pure Python."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from random import Random
from statistics import median

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from feedledger.operators import cleaning
from feedledger.operators.components import connected_components
from feedledger.operators.counts import validate_row_counts, row_count
from feedledger.operators.groups import get_max_row_per_group, split_hot_groups
from feedledger.operators.medians import compute_group_medians
from feedledger.operators.ordered import (
    with_row_number,
    with_preceding_aggregate,
    with_lag,
)
from tests.support import DAY, at, to_multiset, make_df, make_quote


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (key, position, value) rows, most of which share one hot key."""
    rng = Random(7)
    keys = [rng.choice([0, 0, rng.randrange(40)]) for _ in range(600)]
    return [
        (key, position, rng.choice([None, 5, rng.randrange(100)]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture
def lopsided_rows(spark, lopsided):
    return spark.createDataFrame(
        Random(1).sample(lopsided, len(lopsided)), "key int, position int, value int"
    )


def test_running_totals(lopsided_rows, lopsided, any_group_limit):
    preceding_values, expected = defaultdict(list), {}
    for key, position, value in lopsided:
        expected[position] = (
            sum(preceding_values[key]) if preceding_values[key] else None
        )
        preceding_values[key] += [] if value is None else [value]
    totals_df = with_preceding_aggregate(
        lopsided_rows, ["key"], ["position"], F.sum, "value", "total"
    )
    assert to_multiset(totals_df, "position", "total") == Counter(expected.items())


def test_lag_returns_previous_row_per_key(lopsided_rows, lopsided, any_group_limit):
    last_position, expected = {}, {}
    for key, position, _ in lopsided:
        expected[position], last_position[key] = last_position.get(key), position
    lagged_df = with_lag(lopsided_rows, ["key"], ["position"], "previous")
    assert to_multiset(lagged_df, "position", "previous") == Counter(expected.items())


def test_group_medians(lopsided_rows, lopsided, any_group_limit):
    values_by_key = defaultdict(list)
    for key, _, value in lopsided:
        values_by_key[key] += [] if value is None else [value]
    expected = [
        (key, len(values), median(values))
        for key, values in values_by_key.items()
        if values
    ]
    assert to_multiset(
        compute_group_medians(lopsided_rows, ["key"], "value"),
        "key",
        "value_count",
        "median",
    ) == Counter(expected)


def test_only_groups_above_threshold_are_hot(spark):
    df = spark.range(60_000).selectExpr("if(id < 55000, -1, id) AS key")
    regular_df, hot_df = split_hot_groups(df, ["key"])
    assert (regular_df.count(), to_multiset(hot_df, "key", "group_rows")) == (
        5000,
        {(-1, 55000): 55000},
    )
    assert split_hot_groups(regular_df, ["key"])[1] is None


def test_row_numbers_are_consecutive_in_sort_order(
    lopsided_rows, lopsided, all_groups_hot
):
    numbered_df = with_row_number(
        lopsided_rows, ["key", "position"], "number", first=2**40
    )
    assert to_multiset(numbered_df, "number", "position") == Counter(
        enumerate((row[1] for row in sorted(lopsided)), 2**40)
    )


def test_max_row_per_group_takes_all_columns_from_one_row(spark):
    df = spark.createDataFrame(
        [(1, 2, None), (1, 1, "z"), (1, None, "z")], "key int, rank int, text string"
    )
    assert get_max_row_per_group(
        df, ["key"], ["rank"], F.count("*").alias("rows")
    ).collect() == [(1, 2, None, 3)]


def test_connected_components_on_long_chain_hub_and_isolated_nodes(spark):
    chain = Random(3).sample(range(100, 400), 300)
    rows = [
        (1, node, link) for link, pair in enumerate(pairwise(chain)) for node in pair
    ]
    rows += [(2, node, 0) for node in range(50, 550)] + [
        (1, 7, None),
        (1, 8, None),
        (3, 100, 0),
    ]
    components_df = connected_components(
        spark.createDataFrame(rows, "scope int, id int, link int"),
        "id",
        ["link"],
        ["scope"],
    )
    expected = {
        (1, 100, 300): 300,
        (2, 50, 500): 500,
        (1, 7, 1): 1,
        (1, 8, 1): 1,
        (3, 100, 1): 1,
    }
    assert to_multiset(components_df, "scope", "root", "group_size") == expected


def test_connected_components_on_random_graph(spark):
    rng = Random(5)
    rows = [(rng.randrange(200), rng.randrange(200)) for _ in range(260)]
    components = {node: {node} for node, _ in rows}
    for (node, link), (next_node, next_link) in pairwise(
        sorted(rows, key=lambda row: row[1])
    ):
        if link == next_link:
            merged = components[node] | components[next_node]
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        spark.createDataFrame(rows, "id int, link int"), "id", ["link"]
    )
    assert sorted(result_df.collect()) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_missing_expected_group_counts_zero_and_fails_validation(spark):
    df = spark.range(1999).selectExpr("id % 2 AS id")
    validated_df = validate_row_counts(row_count(df, ["id"], expected=spark.range(3)))
    assert sorted(validated_df.collect()) == [
        (0, 1000, "valido"),
        (1, 999, "nvalido"),
        (2, 0, "nvalido"),
    ]


def test_cleaning_supports_custom_schema(spark):
    rows = [
        ("2/1/2024", "0,123456785"),
        ("31/02/2024", "1"),
        ("3/1/2024", "1.234,56"),
        ("4/1/2024", ""),
    ]
    parsed_df = cleaning.parse_day_first(
        spark.createDataFrame(rows, "day string, price string"), ["day"]
    )
    complete_df = cleaning.drop_incomplete(
        cleaning.parse_decimal_comma(parsed_df, ["price", "absent"])
    )
    timestamped_df = cleaning.add_load_time(complete_df, datetime(2024, 2, 1, 1))
    schema = {
        "price": "decimal(15,8)",
        "unit": "string",
        "day": "date",
        "dt_execucao_dag": "timestamp_ntz",
    }
    expected = Decimal("0.12345679"), None, date(2024, 1, 2), datetime(2024, 1, 31, 22)
    assert cleaning.conform_to_schema(timestamped_df, schema).collect() == [expected]


@pytest.mark.parametrize(
    "parse", [cleaning.parse_day_first, cleaning.parse_decimal_comma]
)
def test_strict_parsing_raises_on_malformed_values_but_allows_blanks(spark, parse):
    assert parse(spark.sql("SELECT ' ' AS x"), ["x"], on_bad="fail").collect() == [
        (None,)
    ]
    with pytest.raises(SparkRuntimeException, match="bad x: n/d"):
        parse(spark.sql("SELECT 'n/d' AS x"), ["x"], on_bad="fail").collect()


def test_sql_transform_allows_literal_braces(spark):
    query = "SELECT id FROM {batch} WHERE string(id) RLIKE '^1{2}$'"
    assert cleaning.sql_transform(spark.range(200), query).collect() == [(11,)]


def test_date_filter_includes_midnight_and_excludes_next_midnight(spark):
    timestamps = [at(DAY, -0.001), at(DAY), at(DAY, 23.999), at(DAY, 24), None]
    quotes_df = make_df(
        spark,
        "stored_quotes",
        [make_quote(code=code, dt_referencia=ts) for code, ts in enumerate(timestamps)],
    )
    assert to_multiset(
        cleaning.on_days(quotes_df, "dt_referencia", [DAY, "20250814"]), "co_moeda"
    ) == {(1,): 1, (2,): 1}
    assert cleaning.on_days(quotes_df, "dt_referencia", []).isEmpty()


def test_preview(lopsided_rows):
    assert [
        row.position
        for row in cleaning.preview(lopsided_rows, order_by=["position"]).collect()
    ] == [0, 1, 2, 3, 4]
