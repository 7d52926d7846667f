"""Distributed downloads, run on the executors from a DataFrame of URLs.

A *transport* is any function that takes a DataFrame of requests and returns it with the columns of
``RESPONSE_SCHEMA`` added. ``http_transport`` uses the network, and the recorded transports replay a log.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedledger.functions.responses import HAS_FILE, fetch_status, file_bytes
from feedledger.functions.times import timestamp_literal
from feedledger.operators.groups import get_max_row_per_group, skew_aware_join
from feedledger.schemas import FEED_DAY_KEY, FETCH_ORDER, POLL_ORDER, to_ddl
from feedledger.session import get_task_count
from feedledger.sinks.locations import spool

Transport = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = {
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "content": "binary",
    "error_text": "string",
}


def http_transport(
    timeout_seconds: float = 60,
    tasks: int | None = None,
    threads: int = 8,
    opener: Callable = urlopen,
) -> Transport:
    """Build a transport that GETs each request's ``url``, with at most ``tasks * threads`` requests in flight.

    A request that gets no response has a null status and the reason in ``error_text``, and does not
    affect other requests. ``opener`` is called like ``urllib.request.urlopen``; pass a custom one to add
    a proxy or credentials. The helpers are nested so that executors do not need this package installed.
    """

    def send_request(url: str) -> tuple[int, bytes]:
        if not str(url).lower().startswith(("http://", "https://")):
            raise ValueError(f"not an HTTP address: {url}")
        try:
            response = opener(url, timeout=timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read()

    def fetch_url(url: str) -> tuple:
        try:
            result = *send_request(url), None
        except (OSError, HTTPException, ValueError) as error:
            result = None, None, f"{type(error).__name__}: {error}"
        return datetime.now(UTC).replace(tzinfo=None), *result

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = pa.timestamp("us"), pa.int32(), pa.binary(), pa.string()
        chunk_size = threads * 8
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    response_values = zip(
                        *pool.map(fetch_url, chunk["url"].to_pylist())
                    )
                    columns = [
                        pa.array(values, arrow_type)
                        for values, arrow_type in zip(response_values, arrow_types)
                    ]
                    yield pa.record_batch(
                        [*chunk.columns, *columns],
                        [*chunk.schema.names, *RESPONSE_SCHEMA],
                    )

    def transport(requests_df: DataFrame) -> DataFrame:
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL(to_ddl(RESPONSE_SCHEMA))]
        )
        return requests_df.repartition(
            tasks or get_task_count(requests_df.sparkSession)
        ).mapInArrow(download_batches, schema)

    return transport


def recorded_transport(fetches_df: DataFrame) -> Transport:
    """Build a transport that replays the latest fetch for each requested feed-day, or 404 if there is none."""

    def transport(requests_df: DataFrame) -> DataFrame:
        latest_df = get_max_row_per_group(
            fetches_df.select(*FEED_DAY_KEY, "fetch_id", *RESPONSE_SCHEMA),
            FEED_DAY_KEY,
            FETCH_ORDER,
        ).drop("fetch_id")
        return requests_df.join(latest_df, FEED_DAY_KEY, "left").selectExpr(
            *requests_df.columns,
            f"coalesce(fetched_at, {timestamp_literal()}) AS fetched_at",
            "if(fetched_at IS NULL, 404, http_status) AS http_status",
            "content",
            "error_text",
        )

    return transport


def recorded_poll_transport(
    endpoints_df: DataFrame, snapshots_df: DataFrame, now: datetime | None = None
) -> Transport:
    """Build a transport that replays the latest snapshot of any endpoint with the requested ``url``, or 404 if none."""

    def transport(requests_df: DataFrame) -> DataFrame:
        latest_by_endpoint_df = get_max_row_per_group(
            snapshots_df, ["endpoint_id"], POLL_ORDER
        ).join(endpoints_df, "endpoint_id")
        latest_by_url_df = get_max_row_per_group(
            latest_by_endpoint_df, ["url"], POLL_ORDER
        )
        responses_df = latest_by_url_df.selectExpr(
            "url", "snapshot_id AS replayed", "http_status", "body"
        )
        return skew_aware_join(requests_df, responses_df, ["url"]).selectExpr(
            *requests_df.columns,
            f"{timestamp_literal(now)} AS fetched_at",
            "if(replayed IS NULL, 404, http_status) AS http_status",
            "if(http_status IS NULL, NULL, binary(body)) AS content",
            "if(replayed IS NOT NULL AND http_status IS NULL, 'the recorded poll got no answer', NULL) AS error_text",
        )

    return transport


def classify_fetch(responses_df: DataFrame) -> DataFrame:
    """Add ``status`` and keep ``content`` only for ``ok`` responses. Zero bytes means an empty file; null means no file."""
    return responses_df.withColumns(
        {
            "status": F.expr(fetch_status("http_status")),
            "content": F.expr(f"if({HAS_FILE}, {file_bytes('content')}, NULL)"),
        }
    )


def fetch(requests_df: DataFrame, transport: Transport) -> DataFrame:
    """Send the requests eagerly and materialize the classified responses, so later actions do not resend them."""
    return spool(classify_fetch(transport(requests_df)))
