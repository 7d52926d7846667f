"""Column names, types and keys of the tables that the jobs read and write."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The eight fields of a daily file, in file order: quote date, currency code, type and symbol,
# buy and sell price, buy and sell parity.
LABEL_COLUMNS = ["tp_moeda", "no_moeda"]
RATE_COLUMNS = ["tx_compra", "tx_venda", "par_compra", "par_venda"]
FILE_FIELDS = ["dt_referencia", "co_moeda", *LABEL_COLUMNS, *RATE_COLUMNS]

# Column type constraints of the target table.
RATE_TYPE = "decimal(15,8)"
LABEL_WIDTH = 3

FEED_DAY_KEY = ["feed_id", "run_date"]
RAW_BATCH_KEY = [*FEED_DAY_KEY, "extracted_at"]
SERIES_KEY = ["feed_id", "co_moeda"]
SERIES_DAY_KEY = [*SERIES_KEY, "quote_date"]
FETCH_ORDER = ["fetched_at", "fetch_id"]
POLL_ORDER = ["fetched_at", "snapshot_id"]
# When duplicate quotes are equally recent, keep the one with the highest values in these columns.
TIE_BREAKERS = [
    "tx_venda",
    "tx_compra",
    "par_venda",
    "par_compra",
    "no_moeda",
    "tp_moeda",
]

FEEDS = {
    "feed_id": "bigint",
    "feed_name": "string",
    "base_url": "string",
    "start_date": "date",
}

QUOTE_FETCHES = {
    "fetch_id": "bigint",
    "feed_id": "bigint",
    "run_date": "date",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "content": "binary",
    "error_text": "string",
}

RAW_FIELDS = {**dict.fromkeys(FILE_FIELDS, "string"), "co_moeda": "int"}

RAW_QUOTES = {
    "feed_id": "bigint",
    "run_date": "date",
    "extracted_at": "timestamp_ntz",
    **RAW_FIELDS,
}

STAGED_QUOTES = {
    "feed_id": "bigint",
    "run_date": "date",
    "co_moeda": "int",
    "dt_referencia": "date",
    "dt_execucao_dag": "timestamp_ntz",
    **dict.fromkeys(LABEL_COLUMNS, "string"),
    **dict.fromkeys(RATE_COLUMNS, "float"),
}

STORED_QUOTES = {
    "feed_id": "bigint",
    "co_moeda": "int",
    "dt_referencia": "timestamp_ntz",
    "dt_execucao_dag": "timestamp_ntz",
    **dict.fromkeys(LABEL_COLUMNS, "string"),
    **dict.fromkeys(RATE_COLUMNS, RATE_TYPE),
}

AUDIT_LOG = {
    "co_controle_execucao": "bigint",
    "feed_id": "bigint",
    "dt_execucao": "timestamp_ntz",
    "no_arquivo": "string",
    "ds_observacao": "string",
}

API_SNAPSHOTS = {
    "snapshot_id": "bigint",
    "endpoint_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

ENDPOINTS = {"endpoint_id": "bigint", "url": "string"}

TABLES = {
    "feeds": FEEDS,
    "quote_fetches": QUOTE_FETCHES,
    "raw_quotes": RAW_QUOTES,
    "staged_quotes": STAGED_QUOTES,
    "stored_quotes": STORED_QUOTES,
    "audit_log": AUDIT_LOG,
    "api_snapshots": API_SNAPSHOTS,
    "endpoints": ENDPOINTS,
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string, as accepted by Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
