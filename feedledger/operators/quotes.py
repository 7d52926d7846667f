"""Parsing and validation of the eight fields in a quote line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.fields import (
    RATE_PATTERN,
    is_unparseable,
    is_blank,
    is_too_long,
    parse_code,
    parse_date,
    parse_rate,
    matches_trimmed,
)
from feedledger.functions.times import load_time
from feedledger.schemas import FILE_FIELDS, LABEL_COLUMNS, RATE_TYPE, RATE_COLUMNS

# Validation flags from ``parse_quotes``, in order of precedence for each rule set.
LINE_RULES = ["bad_date", "bad_code", "bad_rate", "incomplete", "too_long", "other_day"]
STRICT_RULES = ["bad_date", "bad_rate", "incomplete", "bad_code", "too_long"]


def parse_quotes(raw_df: DataFrame, rate_type: str = RATE_TYPE) -> DataFrame:
    """Parse the string fields into typed columns, null if invalid, and add a flag for each validation error.

    The flags are never null: ``bad_date``, ``bad_code``, ``bad_rate``, ``oversized_rate`` (well formed but
    too large), ``incomplete`` (a blank field), ``too_long`` and ``other_day`` (date does not match
    ``run_date``). ``bad_text`` holds the raw text of the first invalid date or rate. Other columns pass through.
    """
    code_is_string = dict(raw_df.dtypes)["co_moeda"] == "string"
    parse_exprs = {
        "co_moeda": parse_code("co_moeda") if code_is_string else "co_moeda",
        "dt_referencia": parse_date("dt_referencia"),
        **{label: f"nullif({label}, '')" for label in LABEL_COLUMNS},
        **{rate: parse_rate(rate, rate_type) for rate in RATE_COLUMNS},
    }
    invalid_exprs = {
        name: is_unparseable(name, f"_{name}")
        for name in ["dt_referencia", *RATE_COLUMNS, "co_moeda"]
    }
    blank_exprs = [
        (
            f"_{name} IS NULL AND {is_blank(name)}"
            if name in invalid_exprs
            else f"_{name} IS NULL"
        )
        for name in FILE_FIELDS
    ]
    overflow_exprs = [
        f"{invalid_exprs[rate]} AND {matches_trimmed(rate, RATE_PATTERN)}"
        for rate in RATE_COLUMNS
    ]
    return raw_df.selectExpr(
        "*", *(f"{expr} AS _{name}" for name, expr in parse_exprs.items())
    ).selectExpr(
        *(name for name in raw_df.columns if name not in parse_exprs),
        *(f"_{name} AS {name}" for name in parse_exprs),
        f"{invalid_exprs['dt_referencia']} AS bad_date",
        f"{invalid_exprs['co_moeda']} AS bad_code",
        f"{' OR '.join(invalid_exprs[rate] for rate in RATE_COLUMNS)} AS bad_rate",
        f"{' OR '.join(overflow_exprs)} AS oversized_rate",
        f"{' OR '.join(blank_exprs)} AS incomplete",
        f"{' OR '.join(map(is_too_long, LABEL_COLUMNS))} AS too_long",
        "NOT (_dt_referencia <=> run_date) AS other_day",
        f"CASE {' '.join(f'WHEN {invalid_exprs[name]} THEN {name}' for name in ['dt_referencia', *RATE_COLUMNS])} END AS bad_text",
    )


def with_defect(parsed_df: DataFrame, rules: Sequence[str] = LINE_RULES) -> DataFrame:
    """Add ``defect``: the name of the first flag in ``rules`` that is set, or null for a valid line."""
    defect_expr = f"CASE {' '.join(f'WHEN {flag} THEN {flag!r}' for flag in rules)} END"
    # The explode blocks predicate pushdown. Without it, a filter on the defect would be
    # rewritten in terms of the raw text and would parse each line many times.
    return parsed_df.selectExpr("*", f"explode(array({defect_expr})) AS defect")


def filter_loadable_quotes(raw_df: DataFrame) -> DataFrame:
    """Return the parsed lines that are complete, fit the target schema and are dated on their ``run_date``."""
    return (
        with_defect(parse_quotes(raw_df))
        .filter("defect IS NULL")
        .select(raw_df.columns)
    )


def with_arrival_load_time(quotes_df: DataFrame, arrival_col: str) -> DataFrame:
    """Derive ``dt_execucao_dag`` from each row's arrival time, so that reloads produce the same timestamp."""
    return quotes_df.withColumn("dt_execucao_dag", F.expr(load_time(arrival_col)))
