"""Load daily files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedledger.functions.responses import HAS_FILE
from feedledger.operators.counts import row_count
from feedledger.operators.groups import get_max_row_per_group, skew_aware_join
from feedledger.operators.quotes import filter_loadable_quotes, with_arrival_load_time
from feedledger.schemas import FEED_DAY_KEY, FETCH_ORDER, QUOTE_FETCHES
from feedledger.sinks.audit import AuditTable
from feedledger.sinks.locations import spooling
from feedledger.sinks.partitioned import TableLayout, PartitionColumn, PartitionedTable
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.files import read_lines
from feedledger.sources.landing import as_fetches, stream_files
from feedledger.streaming.runner import StreamConfig

PROCESSED_FETCHES_SCHEMA = {
    name: QUOTE_FETCHES[name] for name in [*FEED_DAY_KEY, *FETCH_ORDER, "http_status"]
}
LEDGER_LAYOUT = TableLayout(
    PROCESSED_FETCHES_SCHEMA,
    [PartitionColumn("run_date", "date", "run_date")],
    ["feed_id"],
)

_OUTCOME_SQL = f"""CASE WHEN http_status IS NULL THEN 'failed' WHEN NOT {HAS_FILE} THEN 'missing'
                    WHEN is_newest THEN 'loaded' ELSE 'superseded' END"""


def start_quote_loader(
    spark: SparkSession, arrivals: StreamConfig, target: str, audit: str, ledger: str
) -> StreamingQuery:
    """Sync each feed-day in the target with the loadable lines of its latest file, and audit each fetch exactly once.

    ``ledger`` is the path of the table of processed fetches. The target alone is not enough to
    detect a stale file, since a newer file may have left that day empty.
    """
    fetches_df = arrivals.read(spark, QUOTE_FETCHES)
    writer = fetches_df.writeStream.foreachBatch(
        lambda batch_df, _: load_micro_batch(batch_df, target, audit, ledger)
    )
    return arrivals.start(writer)


def start_folder_loader(
    spark: SparkSession,
    arrivals: StreamConfig,
    target: str,
    audit: str,
    ledger: str | None = None,
) -> StreamingQuery:
    """Load daily CSV files as they land, including corrections and empty files, and audit each exactly once.

    A correction lands under a new path, ``feed_id=N/fetched_at=T/fetch_id=N/yyyyMMdd.csv``, where
    either middle directory is optional. By default, the ledger is stored in the checkpoint directory.
    """

    def load_batch(files_df: DataFrame, _: int) -> None:
        # Materialize the fetches: the load reads them several times and would otherwise re-parse every path.
        with spooling(files_df.sparkSession) as materialize:
            load_micro_batch(
                materialize(as_fetches(files_df)),
                target,
                audit,
                ledger or f"{arrivals.checkpoint}/ledger",
            )

    return stream_files(spark, arrivals, ".csv", load_batch)


def held_files(spark: SparkSession, target: str, ledger: str) -> DataFrame:
    """Summarize each feed-day that has received files: the currently loaded file, the file count and the stored rows."""
    files_df = (
        PartitionedTable(spark, ledger, LEDGER_LAYOUT)
        .rows()
        .filter(HAS_FILE)
        .drop("http_status")
    )
    latest_df = get_max_row_per_group(
        files_df, FEED_DAY_KEY, FETCH_ORDER, F.expr("count(*) AS file_count")
    ).drop("fetched_at")
    return QuoteTable(spark, target).sum_up_days(latest_df)


def load_micro_batch(batch_df: DataFrame, target: str, audit: str, ledger: str) -> None:
    """Apply one micro-batch of fetches. The batch is safe to replay after a failure at any point.

    Replacing days is idempotent, the audit append is keyed by the batch's fetch IDs, and the
    ledger, which makes later batches skip these fetches, is written last.
    """
    spark = batch_df.sparkSession
    quote_table = QuoteTable(spark, target).open()
    audit_table = AuditTable(spark, audit).open()
    ledger_table = PartitionedTable(spark, ledger, LEDGER_LAYOUT)
    feed_days_df = batch_df.select(FEED_DAY_KEY).distinct()
    processed_df = skew_aware_join(
        ledger_table.near(batch_df), feed_days_df, FEED_DAY_KEY, "left_semi"
    ).select(*PROCESSED_FETCHES_SCHEMA)

    known_files_df = processed_df.unionByName(
        batch_df.select(*PROCESSED_FETCHES_SCHEMA)
    ).filter(HAS_FILE)
    latest_df = get_max_row_per_group(
        known_files_df, FEED_DAY_KEY, FETCH_ORDER
    ).selectExpr("fetch_id", "true AS is_newest")
    new_fetches_df = batch_df.dropDuplicates(["fetch_id"]).join(
        processed_df, "fetch_id", "left_anti"
    )
    batch_key = batch_df.selectExpr(
        "concat_ws('-', 'fetches', count(*), hex(bit_xor(xxhash64(fetch_id))))"
    ).first()[0]

    with spooling(spark) as materialize:
        new_fetches_df = materialize(
            new_fetches_df.join(latest_df, "fetch_id", "left").withColumn(
                "outcome", F.expr(_OUTCOME_SQL)
            )
        )
        files_df = new_fetches_df.filter("outcome = 'loaded'").select(
            *FEED_DAY_KEY, *FETCH_ORDER, "content"
        )
        quotes_df = materialize(
            with_arrival_load_time(
                filter_loadable_quotes(
                    read_lines(files_df).drop("line_no", "line_text")
                ),
                "fetched_at",
            )
        )
        # Only corrections rewrite their day's bucket partition; the first file for a feed-day is appended.
        corrected_days_df = materialize(
            quote_table.count_days(files_df.select(FEED_DAY_KEY), "held").filter(
                "held > 0"
            )
        )
        quote_table.replace_days(corrected_days_df, quotes_df)

        runs_df = new_fetches_df.selectExpr(
            *FEED_DAY_KEY,
            *FETCH_ORDER,
            "outcome",
            "error_text AS error",
            "fetched_at AS dt_execucao",
        )
        audit_table.append(
            row_count(quotes_df, ["fetch_id"], expected=runs_df, name="loaded"),
            FETCH_ORDER,
            key=batch_key,
        )
        ledger_table.append(new_fetches_df)
