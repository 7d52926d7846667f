"""Test the CLI in-process, using the shared test Spark session."""

import pytest

from feedledger.catalog import discover_queries
from feedledger.cli import JOBS, main
from feedledger.sources.tables import table_path


def run(command, *flags, **options):
    return main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert f"feedledger {command}" in capsys.readouterr().out


def test_lists_and_runs_queries(spark, sample_dir, store, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    assert (
        run(
            "query",
            name="latest_rates",
            data_dir=sample_dir,
            output=store.path("rates"),
        )
        == 0
    )
    assert "days_behind" in spark.read.parquet(store.path("rates")).columns


def test_failed_runs_exit_nonzero_after_loading_successful_runs(
    awkward, awkward_dir, store, capsys
):
    source = table_path(awkward_dir, "quote_fetches")
    assert (
        run("load-direct", source=source, target=store.target, audit=store.audit) == 1
    )
    assert "runs failed" in capsys.readouterr().err
    assert store.quotes() and len(store.messages()) == len(awkward["quote_fetches"])


def test_unknown_query_reports_error(spark, sample_dir, capsys):
    assert run("query", name="unheard_of", data_dir=sample_dir) == 2
    assert "no query is named 'unheard_of'" in capsys.readouterr().err


def test_backfill_creates_missing_tables(awkward_dir, store):
    inputs = {
        "feeds": table_path(awkward_dir, "feeds"),
        "fetches": table_path(awkward_dir, "quote_fetches"),
    }
    date_range = {"first_day": "20250801", "last_day": "2025-08-02"}
    assert (
        run(
            "backfill",
            "--resume",
            **inputs,
            **date_range,
            target=store.target,
            audit=store.audit,
        )
        == 0
    )
    assert len(store.messages()) == 4


def test_invalid_snapshots_do_not_fail_the_job(spark, awkward_dir, store):
    options = {"source": table_path(awkward_dir, "api_snapshots"), "min_rows": 5000}
    assert run("validate", **options, output=store.path("batch")) == 0
    assert (
        run(
            "stream-verdicts",
            **options,
            checkpoint=store.path("checkpoint"),
            verdicts=store.path("stream"),
        )
        == 0
    )
    for output in ("batch", "stream"):
        assert spark.read.parquet(store.path(output)).select(
            "verdict"
        ).distinct().collect() == [("nvalido",)]
