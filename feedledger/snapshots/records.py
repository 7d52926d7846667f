"""Change data capture over valid snapshots, and a table of the latest version of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators.changes import align_versions
from feedledger.operators.counts import MIN_ROWS, validate_row_counts
from feedledger.operators.groups import get_max_row_per_group
from feedledger.operators.ordered import with_lag
from feedledger.schemas import API_SNAPSHOTS, POLL_ORDER
from feedledger.sinks.locations import spool
from feedledger.sinks.partitioned import TableLayout, PartitionColumn, PartitionedTable
from feedledger.snapshots.validator import POLL_COLUMNS, select_bodies
from feedledger.sources.json_records import scan_json_arrays
from feedledger.sources.tables import Source, read_source

RECORD_KEY = ["endpoint_id", "report_date"]
STORED_FIELDS = ["visit_count", "repair_count"]


def _get_latest_records(records: DataFrame) -> DataFrame:
    latest_df = get_max_row_per_group(
        records,
        RECORD_KEY,
        [*POLL_ORDER, "record_no"],
        F.expr("min(first_seen_at) AS earliest"),
    )
    return latest_df.drop("first_seen_at").withColumnRenamed(
        "earliest", "first_seen_at"
    )


LATEST_RECORDS_LAYOUT = TableLayout(
    {
        "endpoint_id": "bigint",
        "report_date": "string",
        "snapshot_id": "bigint",
        **dict.fromkeys(STORED_FIELDS, "string"),
        "first_seen_at": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
        "record_no": "int",
    },
    [PartitionColumn("endpoint_bucket", "int", "pmod(hash(endpoint_id), 16)")],
    sorted_by=RECORD_KEY,
    settle=_get_latest_records,
)


def get_valid_records(snapshots_df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return the records of valid snapshots with their ``report_date`` key, at least one row per valid snapshot."""
    return scan_json_arrays(select_bodies(snapshots_df), min_rows).selectExpr(
        "*", "fields['report_date'] AS report_date"
    )


def detect_record_changes(
    snapshots_df: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Return the records ``inserted``, ``updated`` or ``deleted`` between consecutive valid snapshots.

    Values are compared as strings, a null equals a missing field, and the last duplicate wins.
    Only a 64-bit hash of each record is shuffled, and each comparison involves just two hashes.
    """
    hash_sql = "xxhash64(sort_array(filter(map_entries(fields), field -> field.value IS NOT NULL))) AS digest"
    hashes_df = spool(
        get_valid_records(snapshots_df, min_rows).selectExpr(
            *POLL_COLUMNS, "report_date", "record_no", hash_sql
        )
    )
    snapshot_pairs_df = with_lag(
        hashes_df.select(POLL_COLUMNS).distinct(),
        ["endpoint_id"],
        POLL_ORDER,
        "previous_snapshot_id",
    )
    records = hashes_df.filter("report_date IS NOT NULL").drop("fetched_at")
    change_kind_sql = "CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'deleted' ELSE 'updated' END"
    change_key = ["endpoint_id", "snapshot_id", "report_date", "previous_snapshot_id"]
    return (
        align_versions(
            records,
            snapshot_pairs_df,
            ["endpoint_id"],
            "snapshot_id",
            "previous_snapshot_id",
        )
        .groupBy(change_key)
        .agg(
            F.expr("max_by(digest, record_no) FILTER (WHERE NOT is_later) AS earlier"),
            F.expr("max_by(digest, record_no) FILTER (WHERE is_later) AS later"),
        )
        .filter("earlier IS DISTINCT FROM later")
        .selectExpr(*change_key, f"{change_kind_sql} AS change_kind")
    )


def find_padded_snapshots(
    snapshots_df: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Find valid snapshots whose count includes duplicate or unkeyed elements, and revalidate without them.

    ``unkeyed`` counts non-records and records with no ``report_date``; ``repeated`` counts duplicates of that key.
    """
    counts_df = (
        get_valid_records(snapshots_df, min_rows)
        .groupBy("snapshot_id", "endpoint_id", "elements")
        .agg(
            F.expr("count(report_date) AS keyed"),
            F.expr("count(DISTINCT report_date) AS qtd"),
        )
        .filter("qtd < elements")
        .selectExpr(
            "* EXCEPT (keyed, qtd)",
            "elements - keyed AS unkeyed",
            "keyed - qtd AS repeated",
            "qtd",
        )
    )
    return validate_row_counts(counts_df, min_rows)


def merge_snapshots(
    spark: SparkSession, source: Source, table: str, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Upsert the valid snapshots into a table of each endpoint's latest records, and return its rows.

    The table stores each record's source snapshot, so merges are idempotent and order-independent.
    Only changed rows are written, and records missing from later snapshots are retained.
    """
    records = get_valid_records(read_source(spark, source, API_SNAPSHOTS), min_rows)
    records = records.filter("report_date IS NOT NULL").selectExpr(
        *RECORD_KEY,
        *POLL_ORDER,
        "record_no",
        *(f"fields['{name}'] AS {name}" for name in STORED_FIELDS),
        "fetched_at AS first_seen_at",
    )
    target_table = PartitionedTable(spark, table, LATEST_RECORDS_LAYOUT).open()
    target_table.merge(_get_latest_records(records), RECORD_KEY)
    return target_table.rows().drop("fetched_at", "record_no")
