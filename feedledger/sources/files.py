"""Parsing of daily files: headerless, unquoted Latin-1 text with eight semicolon-delimited fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.fields import parse_code
from feedledger.functions.responses import (
    FIELD_SEPARATOR,
    FILE_ENCODING,
    HAS_FILE,
    file_lines,
)
from feedledger.operators.groups import get_max_row_per_group, spread
from feedledger.schemas import FEED_DAY_KEY, FETCH_ORDER, FILE_FIELDS

RAW_LINE_COLUMNS = ["fetch_id", *FEED_DAY_KEY, *FILE_FIELDS]


def filter_downloaded_files(fetches_df: DataFrame) -> DataFrame:
    """Keep the fetches that returned a file, including empty files and those later redelivered."""
    return fetches_df.filter(HAS_FILE).select(*FEED_DAY_KEY, *FETCH_ORDER, "content")


def get_latest_files(fetches_df: DataFrame) -> DataFrame:
    """Return the latest downloaded file for each feed-day, ignoring any later failed fetches."""
    return get_max_row_per_group(
        filter_downloaded_files(fetches_df), FEED_DAY_KEY, FETCH_ORDER
    )


def read_lines(files_df: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per line, with ``line_no``, ``line_text`` and the eight raw fields.

    Empty or missing fields are null, and extra fields are ignored.
    """
    explode_sql = f"posexplode({file_lines('content')}) AS (_place, line_text)"
    lines_df = spread(files_df).selectExpr("* EXCEPT (content)", explode_sql)
    return with_fields(
        lines_df.selectExpr("* EXCEPT (_place)", "_place + 1 AS line_no")
    )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split ``line_text`` and add its eight fields as columns."""
    split_sql = (
        f"split(line_text, '{FIELD_SEPARATOR}', {len(FILE_FIELDS) + 1}) AS _parts"
    )
    field_exprs = [
        f"nullif(get(_parts, {position}), '') AS {name}"
        for position, name in enumerate(FILE_FIELDS)
    ]
    return lines_df.selectExpr("*", split_sql).selectExpr(
        "* EXCEPT (_parts)", *field_exprs
    )


def scan_fetched(fetches_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Parse all downloaded files into the declared schema: ``co_moeda`` as a number, the other fields as strings."""
    lines_df = read_lines(filter_downloaded_files(fetches_df))
    return lines_df.withColumn("co_moeda", F.expr(parse_code("co_moeda"))).select(
        *RAW_LINE_COLUMNS, *also
    )


def scan_csv_inferred(
    spark: SparkSession, path: str, column_names: Sequence[str] = FILE_FIELDS
) -> DataFrame:
    """Read CSV files with an unfamiliar layout, using schema inference and the given column names."""
    return spark.read.csv(
        path, sep=FIELD_SEPARATOR, encoding=FILE_ENCODING, quote="", inferSchema=True
    ).toDF(*column_names)
