"""Generic cleaning transformations for dated feeds. They take column names and do not depend on the quote schema."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.fields import is_unparseable, parse_date, parse_rate
from feedledger.functions.times import (
    LOAD_TIME_OFFSET_HOURS,
    as_day,
    timestamp_literal,
    date_literal,
    load_time,
)
from feedledger.schemas import RATE_TYPE, Schema

ParseErrorMode = Literal["null", "fail"]


def parse_day_first(
    rows: DataFrame, columns: Sequence[str], on_bad: ParseErrorMode = "null"
) -> DataFrame:
    """Parse day/month/year strings as dates. Invalid values become null, or fail the job with ``on_bad='fail'``."""
    return _parse_columns(rows, columns, parse_date, on_bad)


def parse_decimal_comma(
    rows: DataFrame,
    columns: Sequence[str],
    kind: str = RATE_TYPE,
    on_bad: ParseErrorMode = "null",
) -> DataFrame:
    """Parse decimal-comma strings such as ``5,4321`` as numbers. Values with a thousands separator are invalid."""
    return _parse_columns(rows, columns, partial(parse_rate, kind=kind), on_bad)


def drop_incomplete(rows: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any ``subset`` column (all columns by default)."""
    return rows.dropna(subset=subset)


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with nulls."""
    existing_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"cast({name if name in existing_cols else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        )
    )


def sql_transform(rows: DataFrame, query: str) -> DataFrame:
    """Run a SQL query in which ``{batch}`` refers to the input DataFrame. Other braces are treated as literals."""
    template = "{batch}".join(
        part.replace("{", "{{").replace("}", "}}") for part in query.split("{batch}")
    )
    return rows.sparkSession.sql(template, batch=rows)


def add_load_time(
    rows: DataFrame,
    now: datetime | None = None,
    offset_hours: int = LOAD_TIME_OFFSET_HOURS,
) -> DataFrame:
    """Add the load timestamp ``dt_execucao_dag``, with the same value for every row."""
    return rows.withColumn(
        "dt_execucao_dag", F.expr(load_time(timestamp_literal(now), offset_hours))
    )


def on_days(rows: DataFrame, column: str, days: Iterable[date | str]) -> DataFrame:
    """Filter to rows whose date or timestamp falls on one of the given days, ignoring the time of day."""
    date_literals = [date_literal(day) for day in sorted({as_day(day) for day in days})]
    if not date_literals:
        return rows.limit(0)
    # The range predicate uses the uncast column, so it can be pushed down to skip Parquet row groups.
    range_predicate = f"{column} >= {date_literals[0]} AND {column} < date_add({date_literals[-1]}, 1)"
    return rows.filter(
        f"{range_predicate} AND cast({column} AS date) IN ({', '.join(date_literals)})"
    )


def preview(rows: DataFrame, count: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``count`` rows. Pass ``order_by`` for a deterministic result."""
    return (rows.orderBy(*order_by) if order_by else rows).limit(count)


def _parse_columns(
    rows: DataFrame,
    columns: Sequence[str],
    parser: Callable[[str], str],
    on_bad: ParseErrorMode,
) -> DataFrame:
    if on_bad not in ("null", "fail"):
        raise ValueError(f"on_bad must be 'null' or 'fail', not {on_bad!r}")

    def build_parse_expr(name: str) -> str:
        parse_expr = parser(name)
        if on_bad == "null":
            return parse_expr
        return f"if({is_unparseable(name, parse_expr)}, raise_error(concat('bad {name}: ', {name})), {parse_expr})"

    return rows.withColumns(
        {
            name: F.expr(build_parse_expr(name))
            for name in columns
            if name in rows.columns
        }
    )
