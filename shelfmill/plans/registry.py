"""Query registry, plus the reference SQL used to validate some of the queries."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

from shelfmill.plans import catalog, crawl, jobs, models, pages, reviews, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (jobs, pages, crawl, catalog, reviews, streams, models)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _load_sql_statements(*path_parts: str) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in files("shelfmill.plans").joinpath(*path_parts).iterdir()
        if file.name.endswith(".sql")
    }


def load_equivalent_sql() -> dict[str, str]:
    """Load the equivalent DuckDB SQL over the input tables for each query that has one.

    A ``$name`` placeholder is replaced with the common table expression in ``sql/shared/<name>.sql``.
    """
    shared_ctes = _load_sql_statements("sql", "shared")
    return {
        name: Template(sql).safe_substitute(shared_ctes)
        for name, sql in sorted(_load_sql_statements("sql").items())
    }
