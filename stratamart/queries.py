"""Discovery of the library's queries and their reference SQL.

A query is a function of `(spark, data_dir)` that runs one job on a directory of input tables and returns its result.

A query that can be expressed in SQL has a `.sql` file of the same name next to its module. The SQL is a simple
reference implementation, not optimized for scale, and the tests compare the query's output against it. It uses the
DuckDB dialect, where nulls sort last in both directions, and references the input tables by name.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "dimension",
    "facts",
    "quality",
    "marts",
    "streaming",
    "models",
)


@cache
def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name."""
    packages = [import_module(f"stratamart.{name}") for name in _PACKAGES]
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_query(member)
    }


def get_sql_statement(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL file."""
    package, _, _ = query.__module__.rpartition(".")
    sql_file = files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
