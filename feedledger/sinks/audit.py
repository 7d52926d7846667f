"""Append-only audit log with one row per run and monotonically increasing IDs."""

import uuid
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.messages import format_audit_message
from feedledger.functions.times import file_name
from feedledger.operators.cleaning import conform_to_schema
from feedledger.operators.ordered import with_row_number
from feedledger.schemas import AUDIT_LOG, to_ddl
from feedledger.sinks.locations import (
    Folder,
    read_max_id,
    parquet_reader,
    spooling,
    write_with_metric,
)

AUDIT_ID = "co_controle_execucao"

_MAX_ID = "_highest_id"


def with_audit_messages(runs: DataFrame) -> DataFrame:
    """Add the file name (``no_arquivo``) and audit message (``ds_observacao``) columns.

    ``runs`` must contain ``run_date``, ``outcome``, ``loaded`` and ``error``. If it also contains
    ``deleted``, load messages report both the deleted and loaded counts.
    """
    deleted_expr = "deleted" if "deleted" in runs.columns else "NULL"
    return runs.selectExpr(
        "*",
        f"{file_name('run_date')} AS no_arquivo",
        f"{format_audit_message('outcome', deleted_expr, 'loaded', 'error')} AS ds_observacao",
    )


class AuditTable:
    """A Parquet audit table with one subdirectory per append. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.address

    def open(self) -> Self:
        """Create the table if it does not exist."""
        if not self._folder.exists():
            self._append_once(lambda _: self.spark.range(0, numPartitions=1), "created")
        return self

    def rows(self) -> DataFrame:
        return self._read(self._folder.path)

    def import_history(self, history: DataFrame) -> None:
        """Import an existing audit log, preserving its IDs. Subsequent imports into the same table are no-ops."""
        self._append_once(lambda _: history, "history")

    def append(
        self, runs: DataFrame, order_by: Sequence[str], key: str | None = None
    ) -> DataFrame:
        """Append the runs with consecutive IDs after the current maximum, and return the new rows.

        ``runs`` must contain ``feed_id``, ``dt_execucao`` and the columns required by ``with_audit_messages``.
        ``key`` is an idempotency key: appending with one that was already written is a no-op, so replays are safe.
        """

        def build_entries(max_id: int) -> DataFrame:
            return with_audit_messages(
                with_row_number(runs, order_by, AUDIT_ID, first=max_id + 1, keep=spool)
            )

        with spooling(self.spark) as spool:
            return self._append_once(build_entries, key or uuid.uuid4().hex)

    def _append_once(
        self, build_entries: Callable[[int], DataFrame], key: str
    ) -> DataFrame:
        """Append entries idempotently, caching the maximum ID in a marker file.

        The marker is cleared before each write and updated after it. Existing log files, however many
        there are, are therefore scanned only if the previous append was interrupted.
        """
        partition_dir = f"append_key={key}"
        if self._folder.exists(f"{partition_dir}/_SUCCESS"):
            return self._read(self._folder / partition_dir)
        marker = self._folder.read_note(_MAX_ID)
        max_id = (
            int(marker)
            if marker.endswith("\n")
            else read_max_id(self.spark, self._folder.path, AUDIT_ID)
        )
        entries = conform_to_schema(build_entries(max_id), AUDIT_LOG)

        self._folder.write_note(_MAX_ID, "")
        max_written_id = write_with_metric(
            entries, self._folder / partition_dir, F.max(AUDIT_ID)
        )
        self._folder.write_note(_MAX_ID, f"{max(max_id, max_written_id or 0)}\n")
        return self._read(self._folder / partition_dir)

    def _read(self, path: str) -> DataFrame:
        return (
            parquet_reader(self.spark, to_ddl(AUDIT_LOG))
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
