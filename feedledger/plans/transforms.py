"""Extract downloaded files into raw batches and parse them with strict or lenient rules."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.fields import parse_date, parse_rate
from feedledger.operators.cleaning import (
    drop_incomplete,
    parse_day_first,
    parse_decimal_comma,
    preview,
    sql_transform,
    add_load_time,
)
from feedledger.operators.groups import spread
from feedledger.operators.quotes import parse_quotes, with_defect
from feedledger.schemas import (
    LABEL_COLUMNS,
    QUOTE_FETCHES,
    RATE_COLUMNS,
    RAW_BATCH_KEY,
    RAW_QUOTES,
)
from feedledger.session import materialize
from feedledger.sinks.locations import spool, write_parquet
from feedledger.sources.files import scan_csv_inferred, scan_fetched
from feedledger.sources.tables import Source, read_source


class StrictParseResult(NamedTuple):
    cleaned: DataFrame
    refused: DataFrame


def extract_files(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Overwrite ``output`` with the lines of all downloaded files as Parquet, and return them."""
    return write_parquet(
        scan_fetched(read_source(spark, source, QUOTE_FETCHES)), output
    )


def try_out_files(
    spark: SparkSession, path: str, count: int = 5, strict: bool = False
) -> DataFrame:
    """Preview how the first lines of CSV files would be parsed, before onboarding a new publisher.

    An invalid date or rate becomes null. With ``strict`` it raises an error, and incomplete lines are dropped.
    """
    on_bad = "fail" if strict else "null"
    lines = scan_csv_inferred(spark, path)
    lines = lines.withColumns(
        {name: F.col(name).cast("string") for name in ["dt_referencia", *RATE_COLUMNS]}
    )
    parsed = parse_decimal_comma(
        parse_day_first(lines, ["dt_referencia"], on_bad), RATE_COLUMNS, on_bad=on_bad
    )
    return preview(drop_incomplete(parsed) if strict else parsed, count)


def clean_strictly(
    spark: SparkSession, source: Source, output: str
) -> StrictParseResult:
    """Write the complete rows of raw batches that have no invalid date or rate, with rates as doubles.

    ``refused`` lists the rejected batches with their ``bad_rows`` count and a sample ``bad_text``.
    """
    parsed = parse_quotes(spread(read_source(spark, source, RAW_QUOTES)), "double")
    flagged = with_defect(parsed, ["bad_date", "bad_rate", "incomplete"])
    flagged = spool(flagged.select(*RAW_QUOTES, "defect", "bad_text"))
    rejected_batches = materialize(
        flagged.filter("defect != 'incomplete'")
        .groupBy(RAW_BATCH_KEY)
        .agg(F.expr("count(*) AS bad_rows"), F.expr("min(bad_text) AS bad_text"))
    )
    cleaned = (
        flagged.filter("defect IS NULL")
        .join(rejected_batches, RAW_BATCH_KEY, "left_anti")
        .select(
            *RAW_BATCH_KEY, "co_moeda", "dt_referencia", *LABEL_COLUMNS, *RATE_COLUMNS
        )
    )
    return StrictParseResult(write_parquet(cleaned, output), rejected_batches)


def lenient_projection(batch_columns: Sequence[str] = RAW_BATCH_KEY) -> str:
    """Build a query over ``{batch}`` that keeps every row, with rates as 32-bit floats and invalid values as null."""
    columns = [
        *batch_columns,
        "co_moeda",
        f"{parse_date('dt_referencia')} AS dt_referencia",
        "dt_execucao_dag",
        *(f"nullif({label}, '') AS {label}" for label in LABEL_COLUMNS),
        *(f"{parse_rate(rate, 'float')} AS {rate}" for rate in RATE_COLUMNS),
    ]
    return f"SELECT {', '.join(columns)} FROM {{batch}}"


def stage_leniently(
    spark: SparkSession,
    source: Source,
    staging: str,
    projection: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Parse raw batches, add the load time, overwrite the staging table and return it.

    ``projection`` overrides the parsing rules. It is a SQL query over ``{batch}``, the raw rows with
    their load time in ``dt_execucao_dag``.
    """
    raw = add_load_time(spread(read_source(spark, source, RAW_QUOTES)), now)
    return write_parquet(
        sql_transform(raw, projection or lenient_projection()), staging
    )
