"""Parquet tables in which rows are replaced by rewriting only the partitions that hold them."""

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager, suppress
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators.cleaning import conform_to_schema
from feedledger.operators.groups import skew_aware_join
from feedledger.schemas import Schema, to_ddl
from feedledger.session import session_settings, get_task_count
from feedledger.sinks.locations import (
    Folder,
    parquet_reader,
    parquet_writer,
    spooling,
    write_with_metric,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PENDING_COMMIT_FILE = "_pending.json"

# A merge-on-read partition is compacted once it exceeds the file count expected for its size by more than this.
SPARE_FILES = 64
_FILE_BYTES = 2**24


class PendingCommitError(OSError):
    """A change was committed but not fully published. It is not lost: the table's next writer completes it."""


class PartitionColumn(NamedTuple):
    """A date or numeric partition column: its name, data type and the SQL expression that derives it."""

    name: str
    kind: str
    sql: str


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition columns and sort order within each file.

    Setting ``settle`` makes the table merge-on-read: it may store several versions of a row, and
    that function deduplicates them on read. It must be idempotent and independent of row order.
    """

    columns: Schema
    partitions: Sequence[PartitionColumn]
    sorted_by: Sequence[str]
    settle: Callable[[DataFrame], DataFrame] | None = None


class PartitionedTable:
    """A partitioned Parquet table that supports one writer at a time.

    A DataFrame read from the table is valid only until the next write. The methods collect the
    affected partition names to the driver, so use low-cardinality partition columns: days,
    months or a fixed number of buckets.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self._levels = [col.name for col in layout.partitions]
        self._schema = {
            **layout.columns,
            **{col.name: col.kind for col in layout.partitions},
        }

    def open(self) -> Self:
        """Prepare for writing: create the table if it does not exist, and complete any pending commit."""
        is_new = not self._folder.exists()
        self._prepare()
        if is_new:
            self._write_empty(
                "/".join(f"{col}={_NULL_PARTITION}" for col in self._levels)
            )
        return self

    def rows(self) -> DataFrame:
        """Return all rows in the declared schema, deduplicated if the table is merge-on-read."""
        return self._settled(self.read())

    def read(self, values: Iterable[object] | None = None) -> DataFrame:
        """Read the stored rows with their partition columns.

        ``values`` prunes on the first partition column, so other partitions are not even listed.
        """
        return self._read(
            [""]
            if values is None
            else {f"{self._levels[0]}={value}" for value in values}
        )

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read candidate matches for the keys, pruning by partition and by min/max of the first sort column."""
        sort_col = self.layout.sorted_by[0]
        bounds = (
            self._with_partition(keys_df)
            .groupBy(*self._levels)
            .agg(F.min(sort_col), F.max(sort_col))
        )
        bounds = bounds.select(self._folder_name(), *bounds.columns[-2:]).collect()
        partitions, min_values, max_values = (
            zip(*bounds) if bounds else ((), [None], [None])
        )
        return self._read(partitions).filter(
            F.col(sort_col).between(min(min_values), max(max_values))
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows, matching columns by name."""
        self._prepare()
        self._write(self._shaped(df), "append")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._prepare()
        self._write(self._shaped(df), "overwrite")

    def replace(
        self,
        keys_df: DataFrame,
        df: DataFrame | None = None,
        pre_commit_hook: Callable[[str], dict] | None = None,
    ) -> None:
        """Atomically delete the stored rows that match ``keys_df`` on all its columns, and insert ``df``.

        Rows for a partition with no delete keys are appended, so they never trigger a rewrite.
        ``pre_commit_hook`` receives the staging path and may write extra data there. The dict it
        returns is merged into the commit manifest.
        """
        self._prepare()
        keys_df = self._with_partition(keys_df)
        affected_partitions = self._partitions(keys_df)
        content = skew_aware_join(
            self._read(affected_partitions),
            keys_df.distinct(),
            keys_df.columns,
            "left_anti",
        )
        self._change(
            affected_partitions,
            content if df is None else content.unionByName(self._shaped(df)),
            pre_commit_hook,
        )

    def merge(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df``, which must be unique on ``key``. Incoming rows win unless the layout defines ``settle``.

        A merge-on-read table is only appended to, and only with rows that change the deduplicated
        result. A partition is compacted once it has many more files than expected for its size, so
        larger partitions are compacted less often.
        """
        self._prepare()
        with spooling(self.spark) as spool:
            df = spool(self._shaped(df))
            if not self.layout.settle:
                self.replace(df.select(*key, *self._levels), df)
                return
            existing_df = self._settled(
                self.near(df).join(df.select(*key), list(key), "left_semi")
            )
            self.append(
                self._settled(
                    existing_df.unionByName(df.select(existing_df.columns))
                ).subtract(existing_df)
            )
        file_stats = self._folder.file_counts(
            "/".join(f"{col}=*" for col in self._levels)
        )
        self._compact(
            [
                name
                for name, (num_files, size) in file_stats.items()
                if num_files > SPARE_FILES + size / _FILE_BYTES
            ]
        )

    def compact(self, values: Iterable[object]) -> None:
        """Compact the given values of the first partition column into as few sorted files as possible."""
        self._prepare()
        self._compact(self._partitions(self.read(values)))

    def _compact(self, partitions: list[str]) -> None:
        if partitions:
            self._change(
                partitions, self._shaped(self._settled(self._read(partitions)))
            )

    def _prepare(self) -> None:
        if self._folder.has_other_than(f"{self._levels[0]}="):
            raise ValueError(
                f"{self._folder.path} is not stored by {self._levels[0]}; migrate it first"
            )
        if manifest := self._pending():
            self._complete(manifest)

    def _pending(self) -> dict | None:
        """Return the pending commit's manifest, if any. An empty or truncated file counts as no commit."""
        with suppress(json.JSONDecodeError):
            return json.loads(self._folder.read_note(_PENDING_COMMIT_FILE))

    def _change(
        self,
        partitions: list[str],
        content: DataFrame,
        pre_commit_hook: Callable[[str], dict] | None = None,
    ) -> None:
        """Overwrite the partitions with ``content``, which may be derived from them, and append its other rows.

        All data is first written to a staging directory. Writing the manifest that references it is
        the single commit point, so a failure before then leaves the table unchanged. Every later
        step is idempotent, and the next writer retries them until the commit is complete.
        """
        committed = False
        try:
            with self._folder.draft(
                keep_if=self._pending
            ) as draft, _many_files_settings(self.spark):
                manifest = self._save(draft, partitions, content)
                if pre_commit_hook:
                    manifest |= pre_commit_hook(self._folder / draft)
                self._folder.write_note(_PENDING_COMMIT_FILE, json.dumps(manifest))
                committed = True
                self._complete(manifest)
        except Exception as error:
            if committed or self._pending():
                raise PendingCommitError(
                    f"open {self._folder.path} again to complete a change: {error}"
                ) from error
            raise

    def _save(self, draft: str, partitions: list[str], content: DataFrame) -> dict:
        to_rewrite = {name for name in partitions if self._folder.exists(name)}
        populated = set()
        if to_rewrite:
            partitions_metric = F.collect_set(self._folder_name())
            write_options = {"parquet.enable.dictionary": False}
            populated = set(
                write_with_metric(
                    content,
                    self._folder / f"{draft}/rows",
                    partitions_metric,
                    write_options,
                )
            )
            content = self._drafted(draft).filter(
                ~self._folder_name().isin(sorted(to_rewrite))
            )
        if not to_rewrite or populated - to_rewrite:
            self._write(content, "append", f"{draft}/added")
        return {
            "draft": draft,
            "refilled": sorted(to_rewrite & populated),
            "emptied": sorted(to_rewrite - populated),
        }

    def _complete(self, manifest: dict) -> None:
        self._publish(**manifest)
        self._folder.write_note(_PENDING_COMMIT_FILE, "")

    def _publish(self, draft: str, refilled: list[str], emptied: list[str]) -> None:
        if refilled:
            self._write(
                self._drafted(draft).filter(self._folder_name().isin(refilled)),
                "overwrite",
            )
        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        for name in emptied:
            self._write_empty(name)
        # Moving a file removes it from staging, so a retry cannot add it twice.
        self._folder.move_up(
            f"{draft}/added",
            "/".join([*(f"{col}=*" for col in self._levels), "*.parquet"]),
        )

    def _drafted(self, draft: str) -> DataFrame:
        return parquet_reader(self.spark, to_ddl(self._schema)).parquet(
            self._folder / f"{draft}/rows"
        )

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        paths = [
            self._folder / name
            for name in sorted(partitions)
            if self._folder.exists(name)
        ]
        if not paths:
            return conform_to_schema(self.spark.range(1).filter("false"), self._schema)
        with _many_files_settings(self.spark):
            return (
                parquet_reader(self.spark, to_ddl(self._schema))
                .option("basePath", self._folder.path)
                .parquet(*paths)
            )

    def _write(self, df: DataFrame, mode: str, subdir: str = "") -> None:
        """Write sorted files, rebalancing to split large partitions across tasks and keep small ones in one file."""
        rebalanced_df = df.hint("rebalance", *self._levels)
        writer = parquet_writer(
            rebalanced_df.sortWithinPartitions(*self._levels, *self.layout.sorted_by)
        )
        with _many_files_settings(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self._folder / subdir, mode, self._levels
            )

    def _write_empty(self, name: str) -> None:
        parquet_writer(self._read([]).drop(*self._levels)).mode("overwrite").parquet(
            self._folder / name
        )

    def _settled(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.layout.columns)
        return (
            self.layout.settle(df).select(*self.layout.columns)
            if self.layout.settle
            else df
        )

    def _shaped(self, df: DataFrame) -> DataFrame:
        return self._with_partition(conform_to_schema(df, self.layout.columns))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        missing_cols = [
            col for col in self.layout.partitions if col.name not in df.columns
        ]
        return df.selectExpr("*", *(f"{col.sql} AS {col.name}" for col in missing_cols))

    def _partitions(self, df: DataFrame) -> list[str]:
        return sorted(
            row[0]
            for row in df.select(*self._levels)
            .distinct()
            .select(self._folder_name())
            .collect()
        )

    def _folder_name(self) -> Column:
        """Build an expression for each row's Hive-style partition path."""
        parts = (
            f"concat('{col}=', coalesce(string({col}), '{_NULL_PARTITION}'))"
            for col in self._levels
        )
        return F.expr(f"concat_ws('/', {', '.join(parts)})")


def _many_files_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily configure Spark to balance many skewed partitions evenly across tasks."""
    return session_settings(
        spark,
        {
            # List directories with one task per core rather than one per directory.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
            # Pack files into splits by their actual size, so that the largest do not end up together.
            "spark.sql.files.openCostInBytes": "128k",
            # Use fine-grained shuffle partitions and spread even tiny ones across all cores, since
            # opening a file costs more than writing a small one.
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
                256, get_task_count(spark)
            ),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        },
    )
