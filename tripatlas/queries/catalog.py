"""Discovery of the named queries."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripatlas.queries import (
    answers,
    audits,
    builds,
    conversions,
    maintenance,
    networks,
    predictions,
    raw_files,
    reports,
    streams,
    summaries,
)

_QUERY_MODULES = (
    builds,
    raw_files,
    conversions,
    answers,
    maintenance,
    audits,
    reports,
    summaries,
    streams,
    networks,
    predictions,
)


@dataclass(frozen=True)
class Query:
    name: str
    topic: str
    purpose: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function defined in a query module, keyed by name."""
    return {
        name: Query(
            name=name,
            topic=module.__name__.rpartition(".")[2],
            purpose=inspect.getdoc(function).splitlines()[0],
            run=function,
            sql=getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
