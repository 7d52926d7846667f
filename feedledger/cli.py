"""Command-line interface. Each job is a subcommand whose options are derived from its function signature."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedledger.catalog import discover_queries
from feedledger.plans import (
    backfill,
    direct,
    download,
    merges,
    quarantine,
    staged,
    transforms,
    upkeep,
)
from feedledger.plans.relational import QuoteDatabase
from feedledger.plans.runs import LoadFailed, LoadReport
from feedledger.session import build_session
from feedledger.sinks.database import Database
from feedledger.snapshots import records, validator
from feedledger.sources.fetch import http_transport
from feedledger.streaming import loader, tables
from feedledger.streaming.runner import StreamConfig


def load_database(
    spark: SparkSession, staging: str, url: str, properties_file: str | None = None
) -> LoadReport:
    """Promote staged batches in the database at a JDBC URL.

    The properties file is a JSON object of connection properties, which keeps passwords off the command line.
    """
    properties = (
        json.loads(Path(properties_file).read_text(encoding="utf-8"))
        if properties_file
        else {}
    )
    return QuoteDatabase(Database(spark, url, properties)).load(staging)


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a data directory, and preview the result or write it to a new Parquet directory."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"no query is named {name!r}; see the list command")
    result = queries[name](spark, data_dir)
    return result.write.parquet(output) if output else result


JOBS: dict[str, Callable] = {
    "manifest": download.publish_manifest,
    "download": download.download_range,
    "daily": direct.run_daily_load,
    "backfill": backfill.run_backfill,
    "reload-stale": backfill.reload_stale,
    "load-folder": direct.run_folder_load,
    "load-direct": direct.run_direct_load,
    "load-staged": staged.run_staged_load,
    "load-quarantined": quarantine.run_quarantined_load,
    "load-database": load_database,
    "try-files": transforms.try_out_files,
    "extract": transforms.extract_files,
    "clean": transforms.clean_strictly,
    "stage": transforms.stage_leniently,
    "check-staging": staged.check_staging,
    "delete-days": staged.delete_staged_days,
    "promote": staged.promote_staged_batches,
    "replace-days": merges.replace_with_newest_batches,
    "upsert": merges.upsert_corrections,
    "audit-fetches": backfill.audit_fetches,
    "migrate": upkeep.migrate_history,
    "compact": upkeep.compact_days,
    "compact-audit": upkeep.compact_audit,
    "repair": upkeep.repair_repeats,
    "poll": validator.poll_endpoints,
    "validate": validator.run_validation,
    "merge-snapshots": records.merge_snapshots,
    "stream-quotes": loader.start_quote_loader,
    "stream-folder": loader.start_folder_loader,
    "held-files": loader.held_files,
    "stream-verdicts": tables.start_validator,
    "stream-json-folder": tables.start_folder_validator,
    "stream-rates": tables.start_live_rates,
    "stream-health": tables.start_fetch_monitor,
    "stream-editions": tables.start_edition_filter,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if any run or download failed, and 2 if the job's input is invalid."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:<28}{_get_docstring_summary(query)}")
        return 0
    try:
        _run_job(JOBS[command], options)
    except LoadFailed as error:
        print(error, file=sys.stderr)
        return 1
    except ValueError as error:
        print(f"feedledger {command}: {error}", file=sys.stderr)
        return 2
    return 0


def _run_job(job: Callable, options: dict) -> None:
    spark = SparkSession.getActiveSession() or build_session()
    parameters = inspect.signature(job).parameters
    if "transport" in parameters:
        options["transport"] = http_transport(options.pop("timeout_seconds"))
    if "arrivals" in parameters:
        stream_config = StreamConfig(
            *(
                options.pop(name)
                for name in ("source", "checkpoint", "every", "files_per_batch")
            )
        )
        job(spark, stream_config, **options).awaitTermination()
    else:
        _report_result(job(spark, **options))


def _report_result(result: object) -> None:
    match result:
        case LoadReport():
            result.runs.groupBy("outcome").count().show()
            result.raise_if_failed()
        case download.DownloadResult():
            result.responses.groupBy("status").count().show()
            _raise_on_transport_errors(result.transport_errors)
        case validator.PollResult():
            result.all.groupBy("verdict").count().show()
            _raise_on_transport_errors(result.transport_errors)
        case DataFrame():
            result.show()
        case tuple():
            for name, df in result._asdict().items():
                print(name)
                df.show()


def _raise_on_transport_errors(transport_errors: DataFrame) -> None:
    if error_count := transport_errors.count():
        raise LoadFailed(f"{error_count} requests got no answer")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedledger", description="Fetch, load, audit and check dated feeds on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.name in ("spark", "now"):
        return
    if parameter.name == "transport":
        subparser.add_argument("--timeout-seconds", type=float, default=60)
    elif parameter.name == "arrivals":
        subparser.add_argument("--source", required=True)
        subparser.add_argument("--checkpoint", required=True)
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        subparser.add_argument("--files-per-batch", type=int)
    elif default is inspect.Parameter.empty:
        subparser.add_argument(flag, required=True)
    elif default is False:
        subparser.add_argument(flag, action="store_true")
    else:
        subparser.add_argument(
            flag, default=default, type=str if default is None else type(default)
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
