"""Named queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or models also take an
``output`` directory, which defaults to a new one under the shared directory. Where a query can be expressed in plain
SQL, a ``.sql`` file of the same name sits alongside it, in the DuckDB dialect, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

_AREAS = ("ingest", "warehouse", "analytics", "premium")


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__name__}.{area}.queries") for area in _AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent SQL for each query, keyed by query name.

    A file may include another as a subquery with ``{name}``. Files whose names start with an underscore are
    include-only and are not returned.
    """
    sql_by_name = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for area in _AREAS
        for entry in resources.files(f"{__name__}.{area}").iterdir()
        if entry.name.endswith(".sql")
    }

    def expand_includes(sql: str) -> str:
        for name, subquery in sql_by_name.items():
            if f"{{{name}}}" in sql:
                sql = sql.replace(f"{{{name}}}", f"(\n{expand_includes(subquery)})")
        return sql

    return {
        name: expand_includes(sql)
        for name, sql in sorted(sql_by_name.items())
        if not name.startswith("_")
    }
