"""Look up predefined queries and their equivalent SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rowferry.plans import (
    applying,
    auditing,
    capturing,
    consuming,
    housekeeping,
    integrity,
    monitoring,
    operating,
    publishing,
    repairing,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    capturing,
    publishing,
    consuming,
    applying,
    integrity,
    streams,
    housekeeping,
    repairing,
    operating,
)
_REPORT_MODULES = (monitoring, auditing)


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imports."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: query
        for module in _JOB_MODULES + _REPORT_MODULES
        for name, query in public_functions(module).items()
    }


def equivalent_sql() -> dict[str, str]:
    """Return each query's equivalent DuckDB SQL, where available. The SQL reads views named after the exported tables."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in sorted(files, key=lambda file: file.name)
    }
