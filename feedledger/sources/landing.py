"""Read whole files, including empty ones, from landing directories written by other programs.

Spark's built-in listing holds every file path in the memory of one process, so executors list and read the
directory instead and the paths are stored in a table. Spark's listing is the fallback for locations Arrow cannot open.

Spark's scans return no row for a zero-byte file, but such files matter here: they clear a day's data or
need a validation verdict. Spark's file stream source does record them in its metadata log for each micro-batch.
The fallback therefore runs even a one-off read as a stream and queries that log like any other table.

Files must appear atomically, for example by a rename, and are identified by their path from then on.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedledger.functions.times import DUE_HOUR, at_hour, parse_file_date
from feedledger.operators.cleaning import conform_to_schema
from feedledger.session import new_scratch_path, session_settings
from feedledger.sinks.locations import (
    Folder,
    parquet_reader,
    parquet_writer,
    spooling,
    write_parquet,
)
from feedledger.sources.folders import FileTree
from feedledger.sources.tables import scan_parquet
from feedledger.streaming.runner import StreamConfig

LANDED_FILES_SCHEMA = {"path": "string", "content": "binary"}

_FILE_LISTING_DIR = "listed"
_MAX_FILE_AGE = "100000d"

_DAILY_FILE_PATTERN = r"/feed_id=(-?\d+)(?:/fetched_at=(\d{8}-\d{6}\.\d{6}))?(?:/fetch_id=(-?\d+))?/([^/]+)$"
_SNAPSHOT_FILE_PATTERN = r"/endpoint_id=(-?\d+)/snapshot_id=(-?\d+)\.json$"


def stream_files(
    spark: SparkSession,
    config: StreamConfig,
    suffix: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch of new files (``path`` and ``content``) and its batch ID."""
    tree = FileTree.find(spark, config.source)
    checkpoint_dir = Folder(spark, config.checkpoint)
    # A checkpoint must keep its original listing method, since switching would treat every file as new.
    if checkpoint_dir.exists(_FILE_LISTING_DIR) and not tree:
        raise ValueError(
            f"{config.source} is not a folder that tasks can open, as this checkpoint needs"
        )
    if tree and (
        checkpoint_dir.exists(_FILE_LISTING_DIR) or not checkpoint_dir.exists("sources")
    ):
        return _stream_file_tree(tree, config, suffix, batch_handler)
    return _stream_file_source(spark, config, suffix, batch_handler)


def _stream_file_tree(
    tree: FileTree,
    config: StreamConfig,
    suffix: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Append new file paths to a table in the checkpoint, stream that table, and read each batch's files.

    The same table tracks known files and feeds the stream, so an interruption never loses or duplicates a file.
    """
    spark = tree.spark
    listing_dir = Folder(tree.spark, f"{config.checkpoint}/{_FILE_LISTING_DIR}")

    def register_new_files(session: SparkSession) -> None:
        # A plain append would also commit leftover task output from a killed write, listing those files twice.
        with spooling(session) as materialize, listing_dir.draft() as staging_dir:
            known_df = parquet_reader(session, "path string").parquet(listing_dir.path)
            new_df = materialize(
                replace(tree, spark=session)
                .paths(suffix, materialize)
                .join(known_df, "path", "left_anti")
            )
            if not new_df.isEmpty():
                writer = parquet_writer(
                    new_df.orderBy("modified", "path")
                    if config.files_per_batch
                    else new_df
                )
                writer.option("maxRecordsPerFile", config.files_per_batch or 0).parquet(
                    listing_dir / staging_dir
                )
                listing_dir.move_up(staging_dir, "*.parquet")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spooling(batch_df.sparkSession) as materialize:
            files_df = materialize(tree.read(batch_df.dropna()))
            if not files_df.isEmpty():
                batch_handler(files_df, batch_id)
        if config.every:
            register_new_files(batch_df.sparkSession)

    listing_dir.write_note("_started", "")
    register_new_files(spark)
    options = {
        "maxFileAge": _MAX_FILE_AGE,
        **({"maxFilesPerTrigger": 1} if config.files_per_batch else {}),
    }
    paths_df = spark.readStream.load(
        listing_dir.path, "parquet", "path string", **options
    )
    # Spark runs no micro-batch without input, so an idle stream needs a heartbeat row to poll the directory again.
    heartbeat_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return config.start(
        paths_df.union(
            heartbeat_df.selectExpr("string(NULL)")
        ).writeStream.foreachBatch(process_batch)
    )


def _stream_file_source(
    spark: SparkSession,
    config: StreamConfig,
    suffix: str,
    batch_handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """List and read files with Spark's file stream source, recovering empty files from its metadata log."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{suffix}",
        "maxFileAge": _MAX_FILE_AGE,
    }
    if config.files_per_batch:
        options["maxFilesPerTrigger"] = config.files_per_batch
    schema = "path string, modificationTime timestamp, length bigint, content binary"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        strip_scheme = "regexp_replace({}, '^[^/]*/+', '/') AS path".format
        log_glob = f"{config.checkpoint}/sources/0/{{{batch_id},{batch_id}.compact}}"
        listed_df = (
            batch_df.sparkSession.read.schema("path string, batchId bigint")
            .json(log_glob)
            .filter(f"batchId = {batch_id}")
        )
        listed_df = listed_df.selectExpr(
            strip_scheme("url_decode(replace(path, '+', '%2B'))"), "X'' AS content"
        )
        with spooling(batch_df.sparkSession) as materialize:
            non_empty_df = materialize(
                batch_df.selectExpr(strip_scheme("path"), "content")
            )
            batch_handler(
                non_empty_df.unionByName(
                    materialize(listed_df.join(non_empty_df, "path", "left_anti"))
                ),
                batch_id,
            )

    # Cap listing parallelism; Spark would otherwise launch one task per new file.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with session_settings(
        spark, {**listing_conf, "spark.sql.files.openCostInBytes": "128k"}
    ):
        files_df = spark.readStream.load(config.source, "binaryFile", schema, **options)
        return config.start(files_df.writeStream.foreachBatch(process_batch))


def read_landed_fetches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the daily files currently in a directory as a fetch log that any job can consume. See ``as_fetches``."""
    scratch_dir = Folder(spark, new_scratch_path(spark, "landed"))
    if tree := FileTree.find(spark, landing_dir):
        with spooling(spark) as materialize:
            return write_parquet(
                as_fetches(tree.read(tree.paths(".csv", materialize))),
                scratch_dir / "fetches",
            )
    config = StreamConfig(landing_dir, scratch_dir / "progress")
    stream_files(
        spark,
        config,
        ".csv",
        lambda files_df, _: files_df.write.parquet(scratch_dir / "files"),
    ).awaitTermination()
    if not scratch_dir.exists("files"):
        return as_fetches(conform_to_schema(spark.range(0), LANDED_FILES_SCHEMA))
    return as_fetches(scan_parquet(spark, scratch_dir / "files", LANDED_FILES_SCHEMA))


def as_fetches(files_df: DataFrame) -> DataFrame:
    """Convert files at ``feed_id=N/[fetched_at=T/][fetch_id=N/]yyyyMMdd.csv`` to fetch records, dropping other paths.

    ``T`` is ``yyyyMMdd-HHmmss.SSSSSS``. If missing from the path, ``fetched_at`` defaults to the file's due time
    and ``fetch_id`` to a hash of the path.
    """
    feed_expr, time_expr, fetch_expr, name_expr = (
        f"nullif(regexp_extract(path, r'{_DAILY_FILE_PATTERN}', {group}), '')"
        for group in (1, 2, 3, 4)
    )
    parsed_df = files_df.selectExpr(
        "*",
        f"try_cast({feed_expr} AS bigint) AS feed_id",
        f"{parse_file_date(name_expr)} AS run_date",
    )
    return parsed_df.dropna(subset=["feed_id", "run_date"]).selectExpr(
        f"coalesce(try_cast({fetch_expr} AS bigint), xxhash64(path)) AS fetch_id",
        "feed_id",
        "run_date",
        f"coalesce({_parse_path_timestamp(time_expr)}, {at_hour('run_date', DUE_HOUR)}) AS fetched_at",
        "200 AS http_status",
        "content",
        "string(NULL) AS error_text",
    )


def as_snapshots(files_df: DataFrame) -> DataFrame:
    """Convert files at ``endpoint_id=N/snapshot_id=N.json`` to snapshots with ``byte_count`` and, if valid UTF-8, ``body``."""
    endpoint_expr, snapshot_expr = (
        f"try_cast(regexp_extract(path, r'{_SNAPSHOT_FILE_PATTERN}', {group}) AS bigint)"
        for group in (1, 2)
    )
    return files_df.selectExpr(
        f"{snapshot_expr} AS snapshot_id",
        f"{endpoint_expr} AS endpoint_id",
        "bigint(length(content)) AS byte_count",
        "try_validate_utf8(string(content)) AS body",
    ).dropna(subset=["snapshot_id", "endpoint_id"])


def _parse_path_timestamp(expr: str) -> str:
    iso_expr = (
        rf"regexp_replace({expr}, r'(....)(..)(..)-(..)(..)(.*)', '$1-$2-$3 $4:$5:$6')"
    )
    return f"try_cast({iso_expr} AS timestamp_ntz)"
