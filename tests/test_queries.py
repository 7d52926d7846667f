"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.conf import RuntimeConfig

from feedledger.catalog import load_reference_sql, discover_queries
from feedledger.operators.groups import HOT_GROUP_SETTING
from tests.support import assert_same_table, executed_plans, run_sql, write_tables

QUERIES = discover_queries()
SQL_STATEMENTS = load_reference_sql()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def check(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir).toArrow()
    if name in SQL_STATEMENTS:
        assert_same_table(result, run_sql(SQL_STATEMENTS[name], data_dir))
    return result


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_on_sample_tables(spark, sample_dir, name):
    with executed_plans(spark) as plans:
        assert len(check(spark, name, sample_dir)) > 0
    assert plans and not [
        plan
        for plan in plans
        if re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables(spark, awkward_dir, request, name):
    """Run with default settings, then rerun with every group treated as hot if the query has a hot-group code path."""
    with patch.object(
        RuntimeConfig, "get", autospec=True, side_effect=RuntimeConfig.get
    ) as conf_get_spy:
        assert len(check(spark, name, awkward_dir)) > 0
    if any(HOT_GROUP_SETTING in call.args for call in conf_get_spy.call_args_list):
        request.getfixturevalue("all_groups_hot")
        check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(check(spark, name, empty_dir)) == (
        1 if name == "run_outcome_totals" else 0
    )
