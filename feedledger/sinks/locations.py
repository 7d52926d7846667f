"""Parquet I/O and directory utilities for any Hadoop-compatible file system."""

import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql.types import StructType

from feedledger.session import new_scratch_path, session_settings, get_shared_dir

MEASURE_WAIT_SECONDS = 5

_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips Hadoop checksum files and relies on Parquet's page checksums.

    On a locally mounted file system, Hadoop would write a checksum file next to each data file, and without
    its native library it spawns a process for every permission it sets. Other file systems are not affected.
    """
    return rows.write.options(**_RAW_LOCAL_FS_OPTIONS)


def parquet_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a reader that verifies Parquet page checksums."""
    return spark.read.schema(schema).option(
        "parquet.page.verify-checksum.enabled", True
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the rows and return a DataFrame backed by the written files."""
    parquet_writer(rows).mode("overwrite").parquet(path)
    return parquet_reader(rows.sparkSession, rows.schema).parquet(path)


def write_with_metric(
    rows: DataFrame,
    path: str,
    metric: Column,
    options: Mapping[str, object] | None = None,
) -> Any:
    """Write the rows like ``write_parquet`` and return an aggregate metric observed during the write.

    Spark reports the metric in a listener event that may be dropped under heavy load. In that case,
    the metric is recomputed from the written files.
    """
    observation = Observation()
    parquet_writer(rows.observe(observation, metric.alias("value"))).options(
        **options or {}
    ).mode("overwrite").parquet(path)
    deadline = time.monotonic() + MEASURE_WAIT_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return observation.get["value"]
        time.sleep(0.002)
    return (
        parquet_reader(rows.sparkSession, rows.schema)
        .parquet(path)
        .agg(metric)
        .first()[0]
    )


def spool(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a Parquet table in the shared directory.

    Unlike a checkpoint, the table is compressed, has size statistics and supports column pruning.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, "spool"))


@contextmanager
def spooling(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``spool`` function whose tables are deleted on exit, so long-running streams do not leak files."""
    folder = Folder(spark, get_shared_dir(spark))
    with folder.draft() as staging_dir:
        yield lambda rows: write_parquet(
            rows, folder / f"{staging_dir}/{uuid.uuid4().hex}"
        )


def write_partitioned(rows: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Write the rows like ``write_parquet``, partitioned by a low-cardinality column, in a single pass."""
    parquet_writer(rows).option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_column
    )
    return (
        parquet_reader(rows.sparkSession, rows.schema)
        .parquet(path)
        .select(rows.columns)
    )


def read_max_id(spark: SparkSession, path: str, column: str) -> int:
    """Return the maximum ID in a Parquet directory, or 0 if it is missing or empty. Only file footers are read."""
    if not Folder(spark, path).exists():
        return 0
    pushdown_settings = {
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.sources.useV1SourceList": "",
    }
    with session_settings(spark, pushdown_settings):
        ids = (
            spark.read.schema(f"{column} bigint")
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        return ids.selectExpr(f"max({column})").first()[0] or 0


class Folder:
    """A Hadoop ``FileSystem`` wrapper for table directory operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def address(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def has_other_than(self, prefix: str) -> bool:
        """Return whether the path is a file, or a directory with a non-hidden entry not starting with ``prefix``."""
        is_file = self._files.isFile(self._hadoop_path(self.path))
        return is_file or len(self._glob("", "[^_.]*")) > len(
            self._glob("", f"{prefix}*")
        )

    def file_counts(self, pattern: str) -> dict[str, tuple[int, int]]:
        """Return the file count and total size in bytes of each directory matching the glob pattern."""
        summaries = {
            name: self._files.getContentSummary(path)
            for name, path in self._matching("", pattern)
        }
        return {
            name: (summary.getFileCount(), summary.getLength())
            for name, summary in summaries.items()
        }

    def move_up(self, subdir: str, pattern: str) -> None:
        """Move files matching the glob pattern from ``subdir`` into this directory, preserving their relative paths."""
        for name, path in self._matching(f"{subdir}/", pattern):
            target = self._hadoop_path(self / name)
            if not (
                self._files.mkdirs(target.getParent())
                and self._files.rename(path, target)
            ):
                raise OSError(f"could not put {self / name} in place")

    def read_note(self, name: str) -> str:
        """Return the contents of a small text file, or an empty string if it does not exist."""
        if not self.exists(name):
            return ""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._hadoop_path(self / name))
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def draft(self, keep_if: Callable[[], object] = bool) -> Iterator[str]:
        """Yield the name of a new hidden staging subdirectory, deleted on exit unless ``keep_if()`` is truthy."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            if not keep_if():
                self._files.delete(self._hadoop_path(self / name), True)

    def _matching(self, subdir: str, pattern: str) -> Iterator[tuple[str, object]]:
        """Yield each glob match's name relative to ``subdir``, and its Hadoop path."""
        for path in (status.getPath() for status in self._glob(subdir, pattern)):
            yield "/".join(path.toString().split("/")[-1 - pattern.count("/") :]), path

    def _glob(self, subdir: str, pattern: str) -> Sequence:
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self / subdir)
        return self._files.globStatus(self._hadoop_path(escaped_path + pattern)) or ()
