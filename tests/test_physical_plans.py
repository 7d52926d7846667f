"""Test the physical plan properties that let jobs scale to large or skewed tables."""

import re

import pytest

from feedledger.catalog import discover_queries
from feedledger.operators.groups import PARSE_TASKS_SETTING, skew_aware_join, spread
from feedledger.operators.quotes import filter_loadable_quotes
from feedledger.session import session_settings
from feedledger.sinks.quotes import QuoteTable
from feedledger.snapshots.validator import with_verdicts
from feedledger.sources.files import filter_downloaded_files, read_lines
from feedledger.sources.tables import read_table
from tests.support import DAY, executed_plans

QUERIES = discover_queries()
REPORT_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] not in ("plans", "streaming")
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 5000,
            "spark.sql.debug.maxToStringFields": 500,
        },
    ):
        yield


@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_reports_avoid_cross_joins_global_windows_and_python_udfs(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Exchange SinglePartition.*\n(?!.*partial_)", plan)


def test_date_filter_is_pushed_down_and_prunes_partitions(
    spark, sample_dir, store, awkward
):
    plan = get_physical_plan(QUERIES["quotes_on_days"](spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(dt_referencia.*LessThan\(dt_referencia",
        plan,
    )

    store.seed(awkward["stored_quotes"])
    partition_dirs = {
        path.split("/")[-2]
        for path in QuoteTable(spark, store.target).on_days([DAY]).inputFiles()
    }
    assert partition_dirs == {f"quote_date={DAY}"}


@pytest.mark.parametrize(
    "name, unread",
    [
        ("missed_polls", "body"),
        ("feed_arrival_delays", "content"),
        ("monthly_rates", "par_compra"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, unread):
    assert unread not in get_physical_plan(QUERIES[name](spark, sample_dir))


def test_csv_lines_and_json_bodies_are_parsed_once(spark, sample_dir):
    plan = get_physical_plan(
        filter_loadable_quotes(
            read_lines(
                filter_downloaded_files(read_table(spark, sample_dir, "quote_fetches"))
            )
        )
    )
    assert (plan.count("split("), plan.count("RLIKE(")) == (1, 6)
    assert (
        get_physical_plan(
            with_verdicts(read_table(spark, sample_dir, "api_snapshots"))
        ).count("from_json(")
        == 1
    )


@pytest.mark.parametrize(
    "name, step",
    [
        ("snapshot_changes", "api_snapshots.parquet"),
        ("padded_snapshots", "api_snapshots.parquet"),
        ("latest_rates", "stored_quotes.parquet"),
        ("file_line_accounting", "quote_fetches.parquet"),
    ],
)
def test_large_table_is_scanned_once(spark, sample_dir, name, step):
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), executed_plans(spark) as plans:
        QUERIES[name](spark, sample_dir).collect()
    assert "".join(plans).count(step) == 1


@pytest.mark.parametrize("size", [10**3, 10**9])
def test_input_is_repartitioned_only_when_configured_regardless_of_size(spark, size):
    assert "Exchange" not in get_physical_plan(
        spread(spark.range(size, numPartitions=1))
    )
    with session_settings(spark, {PARSE_TASKS_SETTING: 7}):
        assert "RoundRobinPartitioning(7)" in get_physical_plan(
            spread(spark.range(size, numPartitions=1))
        )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, cluster_like_conf):
        df = spark.range(300_000, numPartitions=8).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 1000) AS key"
        )
        totals_df = (
            skew_aware_join(df, df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .sum("id", "count")
        )
        totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)
