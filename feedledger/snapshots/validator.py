"""Snapshot validation: a snapshot is valid if its body is a JSON array with at least ``min_rows`` elements."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators.counts import (
    INVALID,
    INVALID_MESSAGE,
    MIN_ROWS,
    VALID,
    VALID_MESSAGE,
    validate_row_counts,
)
from feedledger.operators.groups import spread
from feedledger.operators.ordered import with_row_number
from feedledger.schemas import API_SNAPSHOTS, ENDPOINTS
from feedledger.session import new_scratch_path
from feedledger.sinks.locations import read_max_id, write_partitioned
from feedledger.sources.fetch import Transport
from feedledger.sources.json_records import count_elements
from feedledger.sources.tables import Source, read_source, scan_parquet

IS_VALID = f"verdict = '{VALID}'"

POLL_LOG = {**API_SNAPSHOTS, "url": "string", "error_text": "string"}
POLL_COLUMNS = ["snapshot_id", "endpoint_id", "fetched_at"]


class ValidationResult(NamedTuple):
    all: DataFrame
    valid: DataFrame
    invalid: DataFrame


class PollResult(NamedTuple):
    all: DataFrame
    valid: DataFrame
    invalid: DataFrame
    transport_errors: DataFrame


def select_bodies(snapshots: DataFrame) -> DataFrame:
    """Select the snapshot bodies and distribute them for parsing. The HTTP status never affects a verdict."""
    return spread(snapshots.select(*POLL_COLUMNS, "body"))


def with_verdicts(snapshots: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return each snapshot with its element count ``qtd`` (null if the body is not an array) and its ``verdict``."""
    return validate_row_counts(count_elements(select_bodies(snapshots)), min_rows)


def poll_endpoints(
    spark: SparkSession,
    endpoints: Source,
    transport: Transport,
    snapshots: str,
    min_rows: int = MIN_ROWS,
    output: str | None = None,
) -> PollResult:
    """Request each endpoint's ``url`` once, append the responses to the snapshot table, and validate the new rows.

    This poll's results overwrite ``output``, partitioned by verdict. A request that gets no response
    is stored with a null body and marked invalid, without affecting other requests.
    """
    max_snapshot_id = read_max_id(spark, snapshots, "snapshot_id")
    requests_df = with_row_number(
        read_source(spark, endpoints, ENDPOINTS),
        list(ENDPOINTS),
        "snapshot_id",
        max_snapshot_id + 1,
    )
    responses_df = transport(requests_df).withColumn(
        "body", F.expr("make_valid_utf8(string(content))")
    )
    responses_df.select(*POLL_LOG).write.mode("append").parquet(snapshots)

    stored_df = scan_parquet(spark, snapshots, POLL_LOG).filter(
        f"snapshot_id > {max_snapshot_id}"
    )
    verdicts_df = validate_row_counts(
        count_elements(spread(stored_df).withColumn("sha256", F.sha2("body", 256))),
        min_rows,
    )
    result = _write_and_split_verdicts(
        verdicts_df, output or new_scratch_path(spark, "verdicts")
    )
    return PollResult(
        *result,
        result.all.filter("http_status IS NULL").select(*ENDPOINTS, "error_text"),
    )


def run_validation(
    spark: SparkSession, source: Source, output: str, min_rows: int = MIN_ROWS
) -> ValidationResult:
    """Validate the snapshots and overwrite ``output`` with the results, partitioned by verdict.

    An invalid snapshot is an expected outcome and never fails the job.
    """
    verdicts_df = with_verdicts(read_source(spark, source, API_SNAPSHOTS), min_rows)
    verdicts_df = verdicts_df.withColumn(
        "message", F.when(F.expr(IS_VALID), VALID_MESSAGE).otherwise(INVALID_MESSAGE)
    )
    return _write_and_split_verdicts(verdicts_df, output)


def _write_and_split_verdicts(verdicts_df: DataFrame, output: str) -> ValidationResult:
    written_df = write_partitioned(verdicts_df, output, "verdict")
    return ValidationResult(
        written_df,
        written_df.filter(IS_VALID),
        written_df.filter(f"verdict = '{INVALID}'"),
    )
