"""Catalog of the library's named queries, with reference SQL for most of them."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("plans", "streaming", "snapshots", "quality", "monitoring", "rates", "models")

_PACKAGE = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module. Each takes a session and a data directory."""
    modules = [import_module(f"feedledger.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Return the DuckDB reference SQL for each query that has it. The SQL reads views named after the tables."""
    statements = _read_sql_files()
    return {
        name: prepend_shared_views(statements[name])
        for name in discover_queries()
        if name in statements
    }


def prepend_shared_views(statement: str) -> str:
    """Prepend a CTE for each view on the statement's ``-- uses:`` line, loaded from the SQL file of that name."""
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not uses_match:
        return statement
    ctes = (
        f"{name} AS (\n{prepend_shared_views(_read_sql_files()[name])})"
        for name in uses_match[1].split(", ")
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE.glob("*/sql/*.sql")
    }
