"""Discover named queries and load the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

PACKAGES = ("ingest", "warehouse", "quality", "reports", "models", "plans", "streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"tillstar.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Map query names to equivalent DuckDB statements over the tables in a data directory.

    The statements are stored in each package's ``sql`` directory and are written for clarity, not speed. A
    ``-- uses: a, b AS c`` directive includes the statements ``a`` and ``b`` as CTEs named ``a`` and ``c``.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in (files("tillstar") / package / "sql").iterdir()
    }

    def resolve_dependencies(name: str) -> dict[str, str]:
        ctes = {}
        for line in re.findall(r"^-- uses: (.*)$", sql_by_name[name], re.MULTILINE):
            for dependency, _, alias in (
                entry.partition(" AS ") for entry in line.split(", ")
            ):
                ctes.update(resolve_dependencies(dependency))
                ctes[alias or dependency] = sql_by_name[dependency]
        return ctes

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in resolve_dependencies(name).items()
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {
        name: build_statement(name)
        for name in discover_queries()
        if name in sql_by_name
    }
