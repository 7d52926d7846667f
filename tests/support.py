"""Helpers for building small test tables and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedledger.schemas import RATE_TYPE, RATE_COLUMNS, TABLES, to_ddl
from feedledger.sinks.audit import AUDIT_ID, AuditTable
from feedledger.sinks.quotes import QuoteTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    RATE_TYPE: pa.decimal128(15, 8),
}

DAY = date(2025, 8, 14)


def at(day, hours=0):
    return datetime.combine(day, time()) + timedelta(hours=hours)


def make_csv_line(code=1, day=DAY, rate="1,5", symbol="AAA"):
    return f"{day:%d/%m/%Y};{code};A;{symbol};{rate};{rate};1;1"


def fetch(fetch_id, lines=(), feed=1, day=DAY, status=200, hour=20, error=None):
    content = "\n".join(lines).encode("latin-1") if status == 200 else None
    values = fetch_id, feed, day, at(day, hour), status, content, error
    return dict(zip(TABLES["quote_fetches"], values))


def make_raw_quote(code=1, rate="1,5", feed=1, day=DAY, hour=20, **overrides):
    values = (
        feed,
        day,
        at(day, hour),
        f"{day:%d/%m/%Y}",
        code,
        "A",
        "AAA",
        rate,
        rate,
        "1",
        "1",
    )
    return {**dict(zip(TABLES["raw_quotes"], values)), **overrides}


def make_snapshot(snapshot_id, elements, hour=0.5, endpoint_id=1):
    body = (
        elements
        if elements is None or isinstance(elements, str)
        else json.dumps(elements)
    )
    return dict(
        zip(
            TABLES["api_snapshots"],
            (snapshot_id, endpoint_id, at(DAY, hour), 200, body),
        )
    )


def make_quote(feed=1, code=1, day=DAY, rate="1", **overrides):
    values = (
        feed,
        code,
        day and at(day),
        None,
        "A",
        "AAA",
        *[Decimal(rate)] * len(RATE_COLUMNS),
    )
    return {**dict(zip(TABLES["stored_quotes"], values)), **overrides}


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in TABLES[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def write_tables(folder, **rows_by_table):
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def records(df):
    return df.toArrow().to_pylist()


def to_multiset(rows, *columns):
    """Convert a DataFrame or a list of dictionaries to a multiset of row tuples."""
    rows = rows if isinstance(rows, list) else records(rows)
    return Counter(tuple(row[name] for name in columns or sorted(row)) for row in rows)


def run_sql(statement, data_dir, table_names=TABLES):
    with duckdb.connect() as connection:
        for table_name in table_names:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, comparing doubles with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.schema.names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        actual_value = to_multiset(actual.to_pylist(), *exact_columns)
        expected_value = to_multiset(expected.to_pylist(), *exact_columns)
        raise AssertionError(
            f"unexpected: {list(actual_value - expected_value)[:3]}\nabsent: {list(expected_value - actual_value)[:3]}"
        )
    for name in double_columns:
        for actual_value, expected_value in zip(
            actual[name].to_pylist(), expected[name].to_pylist()
        ):
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            ), (name, actual_value, expected_value)


class Store:
    """A target table and an audit table in a test's temporary directory."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.target, self.audit = self.path("quotes"), self.path("audit")

    def path(self, name):
        return str(self.folder / name)

    def seed(self, quotes):
        QuoteTable(self.spark, self.target).append(
            make_df(self.spark, "stored_quotes", quotes)
        )

    def quotes(self, *columns):
        return to_multiset(QuoteTable(self.spark, self.target).rows(), *columns)

    def messages(self):
        return [
            row["ds_observacao"]
            for row in records(
                AuditTable(self.spark, self.audit).rows().orderBy(AUDIT_ID)
            )
        ]


@contextmanager
def stopping_in(owner, method, message="stopped"):
    """Simulate a crash by patching ``owner.method`` to raise, and expect the block to fail with that error."""
    with patch.object(owner, method, side_effect=OSError(message)), pytest.raises(
        Exception, match=message
    ):
        yield


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with every physical plan run in the block, including writes and checkpoints."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        all_executions = status_store.executionsList()
        return -1 if all_executions.isEmpty() else all_executions.last().executionId()

    previous_execution_id = get_latest_execution_id()
    yield plans
    executions = map(
        status_store.execution,
        range(previous_execution_id + 1, get_latest_execution_id() + 1),
    )
    plans += (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def list_data_files(folder):
    """Return a table's Parquet data files, for comparison before and after a change."""
    return set(Path(folder).glob("[!_]*/**/*.parquet"))
