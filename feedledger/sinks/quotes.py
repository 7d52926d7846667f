"""The target table of quotes for all feeds, partitioned by date and optionally by feed bucket."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.times import QUOTE_DATE, as_day
from feedledger.operators.counts import row_count
from feedledger.schemas import FEED_DAY_KEY, SERIES_KEY, STORED_QUOTES
from feedledger.sinks.audit import AuditTable
from feedledger.sinks.locations import Folder
from feedledger.sinks.partitioned import TableLayout, PartitionColumn, PartitionedTable

BUCKETS_SETTING = "spark.feedledger.feedBuckets"

_BUCKETS_METADATA_FILE = "_feed_buckets"


class QuoteTable(PartitionedTable):
    """A quote table with no primary key. Duplicates are kept, and no load rewrites the null-date partition.

    A correction rewrites one bucket of its date partition. The bucket count is fixed on first
    write: ``feed_buckets`` if given, otherwise ``spark.feedledger.feedBuckets``, defaulting to one.

    ``feed_days_df`` arguments are DataFrames with ``feed_id`` and ``run_date``.
    """

    def __init__(self, spark: SparkSession, path: str, feed_buckets: int | None = None):
        folder = Folder(spark, path)
        requested_buckets = feed_buckets or spark.conf.get(BUCKETS_SETTING, None)
        self.feed_buckets = int(
            (
                folder.read_note(_BUCKETS_METADATA_FILE)
                if folder.exists()
                else requested_buckets
            )
            or 1
        )
        partition_cols = [PartitionColumn("quote_date", "date", QUOTE_DATE)]
        if self.feed_buckets > 1:
            partition_cols.append(
                PartitionColumn(
                    "feed_bucket",
                    "int",
                    f"pmod(hash(bigint(feed_id)), {self.feed_buckets})",
                )
            )
        super().__init__(
            spark, path, TableLayout(STORED_QUOTES, partition_cols, SERIES_KEY)
        )

    def on_days(self, days: Iterable[date | str]) -> DataFrame:
        """Read the quotes for the given days, pruning all other partitions."""
        return self.read(map(as_day, days)).select(*STORED_QUOTES)

    def around_days(self, feed_days_df: DataFrame) -> DataFrame:
        """Read the quotes for the feed-days. The result may include other feeds from the same partitions."""
        return self.near(_to_stored_day_keys(feed_days_df))

    def count_days(self, feed_days_df: DataFrame, count_col: str) -> DataFrame:
        """Add ``count_col`` with each feed-day's stored row count, or 0 if it has no rows."""
        stored_df = self.around_days(feed_days_df).selectExpr(
            "feed_id", "quote_date AS run_date"
        )
        return row_count(stored_df, FEED_DAY_KEY, expected=feed_days_df, name=count_col)

    def sum_up_days(self, feed_days_df: DataFrame) -> DataFrame:
        """Add the control totals ``stored_rows`` and ``sum_tx_venda`` to each feed-day, for load reconciliation."""
        grouped = self.around_days(feed_days_df).groupBy(
            "feed_id", F.col("quote_date").alias("run_date")
        )
        totals_df = grouped.agg(
            F.expr("count(*) AS stored_rows"), F.expr("sum(tx_venda) AS sum_tx_venda")
        )
        return feed_days_df.join(totals_df, FEED_DAY_KEY, "left").fillna(
            {"stored_rows": 0}
        )

    def replace_days(
        self, feed_days_df: DataFrame, quotes_df: DataFrame | None = None
    ) -> None:
        """Delete all rows for the feed-days, regardless of time of day, and insert ``quotes_df``.

        Only ``feed_days_df`` determines what is deleted, so a day without new rows is cleared and
        a row dated on any other day deletes nothing.
        """
        self.replace(_to_stored_day_keys(feed_days_df), quotes_df)

    def load_days(
        self,
        feed_days_df: DataFrame,
        quotes_df: DataFrame,
        runs_df: DataFrame,
        audit: AuditTable,
        order_by: Sequence[str],
    ) -> None:
        """Replace the feed-days and append the runs to the audit log in one atomic, exactly-once commit."""

        def stage_audit_runs(draft: str) -> dict:
            runs_df.write.parquet(f"{draft}/runs")
            return {
                "audit": {
                    "path": audit.path,
                    "columns": runs_df.schema.toDDL(),
                    "order": list(order_by),
                }
            }

        self.replace(_to_stored_day_keys(feed_days_df), quotes_df, stage_audit_runs)

    def _prepare(self) -> None:
        if self.feed_buckets > 1 and not self._folder.exists():
            self._folder.write_note(_BUCKETS_METADATA_FILE, str(self.feed_buckets))
        super()._prepare()

    def _publish(
        self,
        draft: str,
        refilled: list[str],
        emptied: list[str],
        audit: dict | None = None,
    ) -> None:
        super()._publish(draft, refilled, emptied)
        if audit:
            runs_df = self.spark.read.schema(audit["columns"]).parquet(
                self._folder / f"{draft}/runs"
            )
            AuditTable(self.spark, audit["path"]).append(
                runs_df, audit["order"], key=draft.lstrip("_")
            )


def _to_stored_day_keys(feed_days_df: DataFrame) -> DataFrame:
    return feed_days_df.selectExpr("feed_id", "run_date AS quote_date")
