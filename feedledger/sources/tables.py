"""Batch and streaming readers for Parquet tables with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from feedledger.schemas import TABLES, Schema, to_ddl

# Jobs accept each input as either a Parquet table path or a DataFrame.
Source = str | DataFrame


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory. It may be a single file or a directory of files."""
    return f"{data_dir}/{table}.parquet"


def scan_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet path. Passing a schema skips inference and drops any partition columns not in it."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def read_source(spark: SparkSession, source: Source, schema: Schema) -> DataFrame:
    """Select the schema's columns from a Parquet path or a DataFrame."""
    return (
        source.select(*schema)
        if isinstance(source, DataFrame)
        else scan_parquet(spark, str(source), schema)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the tables in ``schemas.TABLES`` from a data directory."""
    return scan_parquet(spark, table_path(data_dir, table), TABLES[table])


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or read a single file as one micro-batch."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain file path but accepts a glob that matches only that file.
    return reader.parquet(
        f"{path[:-1]}[t]" if path.endswith(".parquet") else path
    ).selectExpr(*schema)
