"""Discover the named queries and the reference SQL that defines their expected results.

A query is a function of `(spark, data_dir)` in a package's `queries` module. If its result can be
expressed in SQL, `sql/<name>.sql` next to that module holds the equivalent DuckDB query, written
against views named after the datasets.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "operators", "plans", "streaming", "quality", "reports")
_SHARED_SQL = Path(__file__).parent / "sources" / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{name}.queries") for name in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query_function(function)
    }


def expected_sql(query: Query) -> str | None:
    """Return a query's reference SQL, if any, expanding each `${name}` to a shared subquery."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_template(sql_path) if sql_path.exists() else None


def _is_query_function(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame


def _expand_sql_template(sql_path: Path) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return _expand_sql_template(_SHARED_SQL / f"{match[1]}.sql")

    return re.sub(
        r"\$\{(\w+)\}", expand_placeholder, sql_path.read_text(encoding="utf-8")
    )
