"""Distributed listing and reading of large directories, so that no single process holds every file path."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.session import get_task_count
from feedledger.sinks.locations import Folder

# Once a task has listed this many entries under a directory, the remaining subdirectories are redistributed across all tasks.
WALK_ENTRIES = 2_000

_BATCH_ROWS = 10_000
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class FileTree:
    """A directory that executors access through an Arrow filesystem. Paths are those within ``store``, without a scheme."""

    spark: SparkSession
    store: fs.FileSystem
    root: str

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> Self | None:
        """Resolve a location, or return None if it is not a directory (e.g. a glob) or Arrow cannot open its filesystem."""
        uri = Folder(spark, folder).address
        try:
            if uri.startswith("file:"):
                filesystem, root = fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
            else:
                filesystem, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
            return (
                cls(spark, filesystem, root)
                if filesystem.get_file_info(root).type == fs.FileType.Directory
                else None
            )
        except (OSError, pa.ArrowException):
            return None

    def paths(self, suffix: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Recursively list files with the given suffix, returning ``path`` and ``modified`` (in nanoseconds).

        Files and directories that Spark's readers treat as hidden or incomplete are skipped, along with their contents.
        ``keep`` materializes each listing pass, so that later changes to the directory do not affect the result.
        """
        filesystem = self.store
        hidden_pattern = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
        arrow_schema = pa.schema(
            {"path": pa.string(), "modified": pa.int64(), "is_folder": pa.bool_()}
        )

        def walk_directory(start_dir):
            pending_dirs, entry_count = [start_dir], 0
            while pending_dirs and entry_count < WALK_ENTRIES:
                for entry in filesystem.get_file_info(
                    fs.FileSelector(pending_dirs.pop(), allow_not_found=True)
                ):
                    entry_count += 1
                    if hidden_pattern.fullmatch(entry.base_name):
                        continue
                    if entry.is_file:
                        if entry.path.endswith(suffix):
                            yield {
                                "path": entry.path,
                                "modified": entry.mtime_ns,
                                "is_folder": False,
                            }
                    elif entry.type == fs.FileType.Directory:
                        pending_dirs.append(entry.path)
            yield from ({"path": path, "is_folder": True} for path in pending_dirs)

        def list_partition(batches):
            entries = (
                entry
                for batch in batches
                for path in batch["path"].to_pylist()
                for entry in walk_directory(path)
            )
            for rows in batched(entries, _BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        dirs_df = self.spark.range(1, numPartitions=1).select(
            F.lit(self.root).alias("path")
        )
        listings = []
        while True:
            listings.append(
                keep(
                    dirs_df.mapInArrow(
                        list_partition,
                        "path string, modified bigint, is_folder boolean",
                    )
                )
            )
            dirs_df = listings[-1].filter("is_folder").select("path")
            if dirs_df.isEmpty():
                return (
                    reduce(DataFrame.union, listings)
                    .filter("NOT is_folder")
                    .drop("is_folder")
                )
            dirs_df = self._dealt(dirs_df)

    def read(self, paths_df: DataFrame) -> DataFrame:
        """Return the ``path`` and ``content`` of each file, including empty files.

        A file deleted after it was listed raises an error, unless ``spark.sql.files.ignoreMissingFiles`` is set.
        """
        filesystem = self.store
        ignore_missing = (
            self.spark.conf.get("spark.sql.files.ignoreMissingFiles").lower() == "true"
        )
        arrow_schema = pa.schema({"path": pa.string(), "content": pa.binary()})

        def read_partition(batches):
            for batch in batches:
                rows, buffered_bytes = [], 0
                for path in batch["path"].to_pylist():
                    try:
                        with filesystem.open_input_file(path) as file:
                            content = file.read()
                    except FileNotFoundError:
                        if ignore_missing:
                            continue
                        raise
                    rows.append({"path": path, "content": content})
                    buffered_bytes += len(content)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return self._dealt(paths_df.select("path")).mapInArrow(
            read_partition, "path string, content binary"
        )

    def _dealt(self, paths_df: DataFrame) -> DataFrame:
        return paths_df.repartition(
            get_task_count(self.spark), "path"
        ).sortWithinPartitions("path")
