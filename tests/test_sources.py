"""Test manifests, downloads, landing zone files and JSON parsing. All URLs and responses are synthetic."""

import io
import json
from datetime import date, timedelta
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from feedledger.plans.download import download_range, publish_manifest
from feedledger.plans.transforms import try_out_files
from feedledger.snapshots.validator import with_verdicts, poll_endpoints, run_validation
from feedledger.sources.fetch import fetch, http_transport
from feedledger.sources.files import scan_csv_inferred, scan_fetched
from feedledger.sources.json_records import scan_json_keys, scan_json_records
from feedledger.sources.landing import read_landed_fetches
from feedledger.sources.manifest import list_expected_files
from tests import support
from tests.support import DAY, at, to_multiset, make_df, make_csv_line


def make_fake_opener(call_counter):
    """Return a fake URL opener that picks its response by hostname and counts calls in an accumulator."""

    def opener(url, timeout):
        call_counter.add(1)
        host = url.split("/")[2].removesuffix(".example")
        if host == "down":
            raise URLError(f"no answer in {timeout} s")
        if host in ("404", "503"):
            raise HTTPError(url, int(host), "refused", {}, io.BytesIO(b"<html>"))
        body = {"full": b"\xe7;1", "api": b"[1, 2]"}.get(host, b"")
        return addinfourl(io.BytesIO(body), {}, url, 204 if host == "204" else 200)

    return opener


def make_feeds_df(spark, *hosts):
    urls = (f"https://{host}.example/" for host in hosts)
    rows = [
        {"feed_id": feed_id, "base_url": url, "start_date": DAY}
        for feed_id, url in enumerate(urls)
    ]
    return make_df(spark, "feeds", rows)


def make_snapshots_df(spark, bodies):
    common_fields = {"endpoint_id": 1, "fetched_at": at(DAY)}
    rows = [
        {**common_fields, "snapshot_id": snapshot_id, "body": body}
        for snapshot_id, body in enumerate(bodies)
    ]
    return make_df(spark, "api_snapshots", rows)


@pytest.fixture
def calls(spark):
    return spark.sparkContext.accumulator(0)


def test_rejects_start_date_after_end_date(spark):
    with pytest.raises(ValueError, match="is after"):
        list_expected_files(make_feeds_df(spark, "full"), "20250815", "20250814")


def test_manifest_is_partitioned_by_arrival_status(spark, tmp_path):
    fetches_df = make_df(
        spark,
        "quote_fetches",
        [support.fetch(1, feed=0), support.fetch(2, feed=0, status=500, hour=21)],
    )
    arrived_df, missing_df = publish_manifest(
        spark,
        make_feeds_df(spark, "full"),
        fetches_df,
        "20250801",
        "20250815",
        str(tmp_path),
    )
    assert to_multiset(arrived_df, "url") == {("https://full.example/20250814.csv",): 1}
    assert to_multiset(missing_df, "run_date") == to_multiset(
        spark.read.parquet(f"{tmp_path}/arrived=false"), "run_date"
    )
    assert to_multiset(missing_df, "run_date") == {(date(2025, 8, 15),): 1}


def test_download_classifies_responses_without_duplicate_requests(spark, store, calls):
    feeds_df = make_feeds_df(spark, "full", "empty", "404", "503", "204", "down")
    transport = http_transport(timeout_seconds=5, opener=make_fake_opener(calls))
    responses_df, errors_df = download_range(
        spark, feeds_df, transport, DAY, DAY, store.path("log")
    )

    assert sorted(
        to_multiset(responses_df, "fetch_id", "http_status", "status", "content")
    ) == [
        (1, 200, "ok", b"\xe7;1"),
        (2, 200, "ok", b""),
        (3, 404, "not_found", None),
        (4, 503, "http_error", None),
        (5, 204, "http_error", None),
        (6, None, "transport_error", None),
    ]
    assert "no answer in 5 s" in errors_df.first().error_text
    assert calls.value == 6

    retried_df, _ = download_range(
        spark, feeds_df, transport, DAY, DAY, store.path("log"), only_missing=True
    )
    assert sorted(to_multiset(retried_df, "fetch_id", "feed_id")) == [
        (7, 2),
        (8, 3),
        (9, 4),
        (10, 5),
    ]
    assert calls.value == 10


def test_concurrent_fetch_matches_responses_to_requests(spark, calls):
    requests_df = list_expected_files(
        make_feeds_df(spark, "full", "404"), DAY, DAY + timedelta(99)
    )
    responses_df = fetch(
        requests_df, http_transport(tasks=2, threads=2, opener=make_fake_opener(calls))
    )
    assert to_multiset(responses_df, "feed_id", "status") == {
        (0, "ok"): 100,
        (1, "not_found"): 100,
    }
    assert responses_df.count() == calls.value == 200


def test_http_transport_rejects_file_urls(spark):
    response = fetch(
        spark.createDataFrame([(f"file://{__file__}",)], "url string"), http_transport()
    ).first()
    assert (response.status, response.content) == ("transport_error", None)


def test_poll_appends_snapshots_and_validates_only_new_ones(spark, store, calls):
    urls = [
        (endpoint_id, f"https://{host}.example/")
        for endpoint_id, host in enumerate(["api", "503", "down"])
    ]
    endpoints_df = spark.createDataFrame(urls, "endpoint_id bigint, url string")
    for _ in range(2):
        result = poll_endpoints(
            spark,
            endpoints_df,
            http_transport(opener=make_fake_opener(calls)),
            store.path("polls"),
            2,
        )
    expected = [(4, 2, "valido"), (5, None, "nvalido"), (6, None, "nvalido")]
    assert sorted(to_multiset(result.all, "snapshot_id", "qtd", "verdict")) == expected
    assert [sorted(to_multiset(df, "endpoint_id")) for df in result[1:]] == [
        [(0,)],
        [(1,), (2,)],
        [(2,)],
    ]
    assert calls.value == 6
    assert to_multiset(spark.read.parquet(store.path("polls")), "body") == {
        ("[1, 2]",): 2,
        ("<html>",): 2,
        (None,): 2,
    }


def test_landing_zone_yields_same_rows_as_fetched_content(spark, awkward, tmp_path):
    fetches = [row for row in awkward["quote_fetches"] if row["http_status"] == 200]
    fetches.append(
        {**support.fetch(5000), "content": b"\xef\xbb\xbf" + bytes(range(256))}
    )
    landing_dir = tmp_path / "landing zone"
    for row in fetches:
        path = (
            landing_dir
            / "feed_id={feed_id}/fetch_id={fetch_id}/{run_date:%Y%m%d}.csv".format(
                **row
            )
        )
        path.parent.mkdir(parents=True)
        path.write_bytes(row["content"] or b"")

    landed_df = read_landed_fetches(spark, str(landing_dir))
    assert to_multiset(landed_df, "fetch_id", "feed_id", "run_date") == to_multiset(
        fetches, "fetch_id", "feed_id", "run_date"
    )
    assert to_multiset(scan_fetched(landed_df)) == to_multiset(
        scan_fetched(make_df(spark, "quote_fetches", fetches))
    )


def test_schema_inference_keeps_decimal_commas_as_strings(spark, tmp_path):
    (tmp_path / "20250814.csv").write_bytes(
        make_csv_line(symbol="ÇÃO").encode("latin-1")
    )
    assert scan_csv_inferred(spark, str(tmp_path)).collect() == [
        ("14/08/2025", 1, "A", "ÇÃO", "1,5", "1,5", 1, 1)
    ]


def test_file_preview_supports_lenient_and_strict_modes(spark, tmp_path):
    (tmp_path / "20250814.csv").write_text(
        "\n".join(
            [
                make_csv_line(1),
                make_csv_line(2, rate=""),
                make_csv_line(3, rate="2,25"),
                make_csv_line(4),
            ]
        )
    )
    assert to_multiset(
        try_out_files(spark, str(tmp_path), 2), "dt_referencia", "tx_venda"
    ) == {(DAY, 1.5): 1, (DAY, None): 1}
    strict_df = try_out_files(spark, str(tmp_path), 2, strict=True)
    assert to_multiset(strict_df, "co_moeda", "tx_venda") == {(1, 1.5): 1, (3, 2.25): 1}


def test_validation_routes_snapshots_by_min_row_count(spark, tmp_path):
    snapshots_df = make_snapshots_df(
        spark, [json.dumps([None] * size) for size in (0, 999, 1000, 1001)] + ["<html>"]
    )
    result = run_validation(spark, snapshots_df, str(tmp_path))
    assert to_multiset(result.valid, "qtd", "message") == {
        (1000, "Quantidade OK"): 1,
        (1001, "Quantidade OK"): 1,
    }
    assert to_multiset(result.invalid, "qtd") == {(0,): 1, (999,): 1, (None,): 1}
    assert run_validation(
        spark, snapshots_df, str(tmp_path), min_rows=2000
    ).valid.isEmpty()


def test_validator_and_record_reader_both_reject_malformed_bodies(spark):
    suffixes = ["", "] x", "][]", "],[]", "]]", ",]", "/**/]"]
    suffixes += [",NaN]", ",-Infinity]", ",01]", ",'a']", ',"\t"]', ',"\\x"]']
    bodies = ['[{"a":1}' + suffix for suffix in suffixes]
    bodies += ['\N{BYTE ORDER MARK}[{"a":1}]', '{"a":1}', '"[{}]"', "null", "", None]
    snapshots_df = make_snapshots_df(
        spark, [*bodies, '[{"a":' + "[" * 30_000 + "]" * 29_999 + "}]"]
    )
    assert (
        with_verdicts(snapshots_df, 0)
        .filter("qtd IS NOT NULL OR verdict = 'valido'")
        .collect()
        == []
    )
    assert scan_json_records(snapshots_df).collect() == []


def test_validator_and_record_reader_accept_deep_nesting_and_long_tokens(spark):
    values = [
        "1" * 5001,
        '{"%s":1}' % ("k" * 50_001),
        *("[" * depth + "]" * depth for depth in (990, 1100, 30_000)),
    ]
    snapshots_df = make_snapshots_df(
        spark, [f'\t[{{"a": {value}}}, {{"b": 1}}]\r\n' for value in values]
    )
    assert to_multiset(with_verdicts(snapshots_df, 2), "qtd", "verdict") == {
        (2, "valido"): len(values)
    }
    parsed_rows = (
        scan_json_records(snapshots_df).orderBy("snapshot_id", "record_no").collect()
    )
    assert [row.fields for row in parsed_rows] == [
        record for value in values for record in ({"a": value}, {"b": "1"})
    ]


def test_json_values_are_read_as_strings(spark):
    body = r""" [ "{\"a\": 1}", {}, {"a": 1, "a": "x\n", "A": 1.50, "b": {"z": [1e3, null], "y": "é"}},
                  [{"a": 1}], {"a": null, "": true, "half": "\ud83d", "whole": "🚲"} ] """
    snapshots_df = make_snapshots_df(spark, [body])
    assert with_verdicts(snapshots_df).first().qtd == 5
    assert {
        row.record_no: row.fields for row in scan_json_records(snapshots_df).collect()
    } == {
        2: {},
        3: {"a": "x\n", "A": "1.50", "b": '{"z":[1e3,null],"y":"é"}'},
        5: {"a": None, "": "true", "half": "?", "whole": "🚲"},
    }
    keys_df = scan_json_keys(snapshots_df).filter("lower(field_name) = 'a'")
    assert sorted(
        to_multiset(keys_df, "field_name", "records", "strings", "others")
    ) == [("A", 3, 0, 1), ("a", 3, 1, 0)]
