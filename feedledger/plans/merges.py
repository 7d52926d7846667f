"""Idempotent merges of extracted batches into the target: overwrite whole days, or upsert by currency and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators.counts import row_count
from feedledger.operators.groups import get_max_row_per_group, spread
from feedledger.operators.quotes import (
    with_arrival_load_time,
    parse_quotes,
    with_defect,
)
from feedledger.schemas import (
    FEED_DAY_KEY,
    LABEL_COLUMNS,
    RATE_COLUMNS,
    RAW_BATCH_KEY,
    RAW_QUOTES,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TIE_BREAKERS,
)
from feedledger.session import materialize
from feedledger.sinks.locations import spool, write_parquet
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.tables import Source, read_source


def replace_with_newest_batches(
    spark: SparkSession, source: Source, target: str, strays: str
) -> DataFrame:
    """Overwrite each feed-day with the loadable rows of its latest batch, even if there are none.

    Valid rows dated on another day are written to ``strays`` and returned. They are excluded
    from the target because reloading their batch would not delete them.
    """
    raw_df = read_source(spark, source, RAW_QUOTES)
    latest_batches_df = materialize(
        raw_df.groupBy(FEED_DAY_KEY).agg(F.expr("max(extracted_at) AS extracted_at"))
    )
    valid_df = spool(
        _filter_valid_rows(raw_df.join(latest_batches_df, RAW_BATCH_KEY, "left_semi"))
    )
    QuoteTable(spark, target).open().replace_days(
        latest_batches_df,
        with_arrival_load_time(valid_df.filter("defect IS NULL"), "extracted_at"),
    )
    return write_parquet(valid_df.filter("defect = 'other_day'").drop("defect"), strays)


def upsert_corrections(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Upsert the latest valid row for each feed, currency code and quote date, replacing only that key's rows.

    Returns the upserted rows with their ``replaced`` row count and ``merge_action``.
    """
    quote_table = QuoteTable(spark, target).open()
    candidates_df = _filter_valid_rows(
        read_source(spark, source, RAW_QUOTES)
    ).selectExpr(
        *SERIES_KEY,
        "dt_referencia AS quote_date",
        "extracted_at",
        *LABEL_COLUMNS,
        *RATE_COLUMNS
    )
    latest_df = get_max_row_per_group(
        candidates_df, SERIES_DAY_KEY, ["extracted_at", *TIE_BREAKERS]
    )
    latest_df = materialize(latest_df.select(candidates_df.columns))
    latest_df = materialize(
        row_count(
            quote_table.near(latest_df),
            SERIES_DAY_KEY,
            expected=latest_df,
            name="replaced",
        )
    )

    upserts_df = with_arrival_load_time(
        latest_df.withColumnRenamed("quote_date", "dt_referencia"), "extracted_at"
    )
    quote_table.replace(latest_df.select(SERIES_DAY_KEY), upserts_df)
    return latest_df.withColumn(
        "merge_action", F.expr("if(replaced = 0, 'inserted', 'updated')")
    )


def _filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    parsed_df = with_defect(parse_quotes(spread(raw_df)))
    return parsed_df.filter("defect IS NULL OR defect = 'other_day'").select(
        *RAW_QUOTES, "defect"
    )
