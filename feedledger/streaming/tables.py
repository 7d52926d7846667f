"""Tables maintained by streaming jobs: validation verdicts, latest rates, hourly fetch counts and file versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedledger.functions.fields import parse_date, parse_rate
from feedledger.functions.responses import HAS_FILE, fetch_status, file_bytes
from feedledger.functions.times import hour_start
from feedledger.operators.cleaning import conform_to_schema
from feedledger.operators.counts import MIN_ROWS, validate_row_counts
from feedledger.operators.groups import get_max_row_per_group, skew_aware_join
from feedledger.schemas import (
    API_SNAPSHOTS,
    FEED_DAY_KEY,
    QUOTE_FETCHES,
    RATE_TYPE,
    RAW_QUOTES,
    SERIES_KEY,
)
from feedledger.session import session_settings
from feedledger.sinks.locations import spooling
from feedledger.sinks.partitioned import TableLayout, PartitionColumn, PartitionedTable
from feedledger.snapshots.validator import with_verdicts
from feedledger.sources.json_records import count_elements
from feedledger.sources.landing import as_snapshots, stream_files
from feedledger.streaming.runner import StreamConfig

VERDICTS_SCHEMA = {
    "snapshot_id": "bigint",
    "endpoint_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "qtd": "bigint",
    "verdict": "string",
}

FILE_VERDICTS_SCHEMA = {
    "snapshot_id": "bigint",
    "endpoint_id": "bigint",
    "byte_count": "bigint",
    "qtd": "bigint",
    "verdict": "string",
}

LIVE_RATES_LAYOUT = TableLayout(
    {
        "feed_id": "bigint",
        "co_moeda": "int",
        "quote_date": "date",
        "extracted_at": "timestamp_ntz",
        "tx_venda": RATE_TYPE,
    },
    [PartitionColumn("feed_bucket", "int", "pmod(hash(feed_id), 16)")],
    sorted_by=SERIES_KEY,
    settle=lambda rates_df: get_max_row_per_group(
        rates_df, SERIES_KEY, ["quote_date", "extracted_at", "tx_venda"]
    ),
)

HOURLY_HEALTH_LAYOUT = TableLayout(
    {
        "hour_start": "timestamp_ntz",
        "status": "string",
        "fetches": "bigint",
        "byte_count": "bigint",
        "empty_responses": "bigint",
    },
    [
        PartitionColumn(
            "fetch_month", "date", "trunc(cast(hour_start AS date), 'month')"
        )
    ],
    sorted_by=["hour_start"],
)

FILE_VERSIONS_LAYOUT = TableLayout(
    {
        "feed_id": "bigint",
        "run_date": "date",
        "sha256": "string",
        "byte_count": "bigint",
        "content": "binary",
    },
    [PartitionColumn("run_date", "date", "run_date")],
    sorted_by=["feed_id"],
)


def start_validator(
    spark: SparkSession, arrivals: StreamConfig, verdicts: str, min_rows: int = MIN_ROWS
) -> StreamingQuery:
    """Append each incoming snapshot's verdict to a Parquet table. The sink's commit log ensures exactly-once writes."""
    verdicts_df = with_verdicts(arrivals.read(spark, API_SNAPSHOTS), min_rows)
    return arrivals.start(
        verdicts_df.writeStream.format("parquet").option("path", verdicts)
    )


def start_folder_validator(
    spark: SparkSession, arrivals: StreamConfig, verdicts: str, min_rows: int = MIN_ROWS
) -> StreamingQuery:
    """Write one verdict per file landing at ``endpoint_id=N/snapshot_id=N.json``, including empty and malformed files.

    Each micro-batch writes its own partition, named by batch ID and a hash of its file paths, which a replay overwrites.
    """

    def write_verdicts(files_df: DataFrame, batch_id: int) -> None:
        digest = files_df.selectExpr("hex(bit_xor(xxhash64(path)))").first()[0]
        verdicts_df = validate_row_counts(
            count_elements(as_snapshots(files_df)), min_rows
        )
        verdicts_df.write.mode("overwrite").parquet(
            f"{verdicts}/batch={batch_id}-{digest}"
        )

    empty_df = conform_to_schema(spark.range(0, numPartitions=1), FILE_VERDICTS_SCHEMA)
    empty_df.write.mode("ignore").parquet(f"{verdicts}/batch=created")
    return stream_files(spark, arrivals, ".json", write_verdicts)


def start_live_rates(
    spark: SparkSession, arrivals: StreamConfig, table: str
) -> StreamingQuery:
    """Maintain the latest positive sell rate per feed and currency code, from raw lines dated on their run date.

    The table is the only state. Keeping the maximum row per key is order-independent and idempotent,
    so late data and replays need no special handling, and only changed rows are written.
    """
    rates_df = (
        arrivals.read(spark, RAW_QUOTES)
        .filter(f"co_moeda IS NOT NULL AND {parse_date('dt_referencia')} = run_date")
        .selectExpr(
            *SERIES_KEY,
            "run_date AS quote_date",
            "extracted_at",
            f"{parse_rate('tx_venda')} AS tx_venda",
        )
    )

    def upsert_rates(batch_df: DataFrame, _: int) -> None:
        rates_table = PartitionedTable(batch_df.sparkSession, table, LIVE_RATES_LAYOUT)
        rates_table.merge(
            LIVE_RATES_LAYOUT.settle(batch_df.filter("tx_venda > 0")), SERIES_KEY
        )

    PartitionedTable(spark, table, LIVE_RATES_LAYOUT).open()
    return arrivals.start(rates_df.writeStream.foreachBatch(upsert_rates))


def start_fetch_monitor(
    spark: SparkSession, arrivals: StreamConfig, table: str
) -> StreamingQuery:
    """Maintain the response count and total size per clock hour and status.

    Running totals are kept in Spark's state store, at most four rows per hour. The table receives totals
    rather than increments, so a replayed batch does not double count.
    """
    totals_df = (
        arrivals.read(spark, QUOTE_FETCHES)
        .selectExpr(
            f"{hour_start('fetched_at')} AS hour_start",
            f"{fetch_status('http_status')} AS status",
            f"length({file_bytes('content')}) AS size",
        )
        .groupBy("hour_start", "status")
        .agg(
            F.expr("count(*) AS fetches"),
            F.expr("sum(size) AS byte_count"),
            F.expr("count_if(size = 0) AS empty_responses"),
        )
    )

    def upsert_totals(updates_df: DataFrame, _: int) -> None:
        PartitionedTable(updates_df.sparkSession, table, HOURLY_HEALTH_LAYOUT).merge(
            updates_df, ["hour_start", "status"]
        )

    PartitionedTable(spark, table, HOURLY_HEALTH_LAYOUT).open()
    # Each shuffle partition gets its own state store; the state is small, so a few partitions are enough.
    with session_settings(spark, {"spark.sql.shuffle.partitions": 4}):
        return arrivals.start(
            totals_df.writeStream.outputMode("update").foreachBatch(upsert_totals)
        )


def start_edition_filter(
    spark: SparkSession, arrivals: StreamConfig, table: str
) -> StreamingQuery:
    """Append each new version of a daily file, deduplicating by feed, day and content hash.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` on the stream would need unbounded
    state. Instead, each batch is anti-joined against the keys already written for its feed-days.
    """
    version_key = [*FEED_DAY_KEY, "sha256"]
    fetches_df = arrivals.read(spark, QUOTE_FETCHES)
    files_df = fetches_df.filter(HAS_FILE).selectExpr(
        *FEED_DAY_KEY, f"{file_bytes('content')} AS content"
    )

    def append_new_versions(batch_df: DataFrame, _: int) -> None:
        versions_table = PartitionedTable(
            batch_df.sparkSession, table, FILE_VERSIONS_LAYOUT
        )
        with spooling(batch_df.sparkSession) as materialize:
            hashed_df = materialize(
                batch_df.selectExpr(
                    "*", "sha2(content, 256) AS sha256", "length(content) AS byte_count"
                )
            )
            feed_days_df = hashed_df.select(FEED_DAY_KEY).distinct()
            existing_df = skew_aware_join(
                versions_table.near(hashed_df).select(version_key),
                feed_days_df,
                FEED_DAY_KEY,
                "left_semi",
            )
            versions_table.append(
                hashed_df.dropDuplicates(version_key).join(
                    existing_df, version_key, "left_anti"
                )
            )

    PartitionedTable(spark, table, FILE_VERSIONS_LAYOUT).open()
    return arrivals.start(files_df.writeStream.foreachBatch(append_new_versions))
