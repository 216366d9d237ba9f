"""Query discovery and reference SQL lookup."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillroll import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all queries in the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in iter_modules(package.__path__)
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def load_reference_sql(query: Query) -> str | None:
    """Load the DuckDB reference SQL for ``query``, or return None if it has no SQL equivalent.

    The SQL matches the query's default options and is stored in the ``sql`` directory next to its
    module. It is written to be easy to verify, not to scale.
    """
    package = query.__module__.rpartition(".")[0]
    sql_path = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
