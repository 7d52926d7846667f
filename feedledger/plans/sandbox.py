"""Scratch output tables for running a job against a data directory without modifying it."""

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from feedledger.session import is_local, new_scratch_path
from feedledger.sinks.audit import AuditTable
from feedledger.sinks.database import Database
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.tables import read_table, table_path


class Sandbox:
    """Inputs come from ``data_dir``; outputs go to a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._folder = new_scratch_path(spark, "sandbox")

    def source(self, table: str) -> str:
        """Return the path of an input table."""
        return table_path(self._data_dir, table)

    def output(self, name: str) -> str:
        """Return an output path inside the sandbox."""
        return f"{self._folder}/{name}"

    def copy_quotes(self) -> str:
        """Copy the stored quotes from ``data_dir`` into a new target table and return its path."""
        target_path = self.output("quotes")
        QuoteTable(self._spark, target_path).append(
            read_table(self._spark, self._data_dir, "stored_quotes")
        )
        return target_path

    def copy_audit(self) -> str:
        """Copy the audit log from ``data_dir`` into a new audit table and return its path."""
        audit_path = self.output("audit")
        AuditTable(self._spark, audit_path).import_history(
            read_table(self._spark, self._data_dir, "audit_log")
        )
        return audit_path

    def embedded_database(self) -> Database:
        """Create an embedded Derby database in this JVM. Executors in other processes cannot connect to it."""
        if not is_local(self._spark):
            raise ValueError(
                "an embedded database serves only a single-machine session; on a cluster, name your own"
            )
        system_properties = self._spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent("derby.stream.error.file", os.devnull)
        db_uri = urlparse(self.output("database"))
        db_name = db_uri.path if db_uri.scheme == "file" else f"memory:{db_uri.path}"
        # Concurrent Derby writers contend for a table's last page, so a single writer is faster.
        return Database(
            self._spark, f"jdbc:derby:{db_name};create=true", readers=4, writers=1
        )
