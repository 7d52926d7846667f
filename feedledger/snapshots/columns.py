"""Field extraction, column profiling and schema drift detection for snapshot records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.operators.changes import align_versions, flag_presence
from feedledger.operators.groups import skew_aware_join
from feedledger.operators.ordered import with_lag
from feedledger.schemas import POLL_ORDER
from feedledger.session import materialize
from feedledger.snapshots.validator import POLL_COLUMNS, select_bodies
from feedledger.sources.json_records import scan_json_keys, scan_json_records


def explode_record_fields(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per snapshot, record and field, with the value as a string."""
    records_df = scan_json_records(
        select_bodies(snapshots_df).select("snapshot_id", "body")
    )
    return records_df.selectExpr(
        "snapshot_id", "record_no", "explode(fields) AS (field_name, field_value)"
    )


def profile_endpoint_columns(snapshots_df: DataFrame) -> DataFrame:
    """Count the records with a string, null or missing, or other value for each field of each endpoint."""
    keys_df = materialize(
        scan_json_keys(select_bodies(snapshots_df).drop("fetched_at"))
    )
    record_counts_df = keys_df.select(
        "endpoint_id", "snapshot_id", "records"
    ).distinct()
    type_counts_df = (
        keys_df.filter("field_name IS NOT NULL")
        .groupBy("endpoint_id", "field_name")
        .agg(F.expr("sum(strings) AS strings"), F.expr("sum(others) AS others"))
    )
    totals_df = record_counts_df.groupBy("endpoint_id").agg(
        F.expr("sum(records) AS records")
    )
    return skew_aware_join(type_counts_df, totals_df, ["endpoint_id"]).selectExpr(
        "endpoint_id",
        "field_name",
        "records",
        "strings",
        "records - strings - others AS nulls",
        "others",
    )


def detect_schema_drift(snapshots_df: DataFrame) -> DataFrame:
    """Return the fields ``added`` or ``removed`` since the endpoint's previous snapshot that had any fields."""
    fields_df = materialize(
        scan_json_keys(select_bodies(snapshots_df))
        .filter("field_name IS NOT NULL")
        .select(*POLL_COLUMNS, "field_name")
    )
    snapshot_pairs_df = with_lag(
        fields_df.select(POLL_COLUMNS).distinct(),
        ["endpoint_id"],
        POLL_ORDER,
        "previous_snapshot_id",
    )
    aligned_df = align_versions(
        fields_df.drop("fetched_at"),
        snapshot_pairs_df,
        ["endpoint_id"],
        "snapshot_id",
        "previous_snapshot_id",
    )
    change_key = ["endpoint_id", "snapshot_id", "field_name", "previous_snapshot_id"]
    return (
        flag_presence(aligned_df)
        .filter("in_earlier != in_later")
        .selectExpr(*change_key, "if(in_later, 'added', 'removed') AS change_kind")
    )
