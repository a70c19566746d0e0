"""Registry for looking up predefined queries by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from candlewick.queries import (
    bars,
    datasets,
    evaluation,
    indicators,
    ingestion,
    modelling,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (ingestion, bars, indicators, datasets, evaluation, modelling, streams)


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in MODULES
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the module's queries by name. Every public function it defines is treated as a query."""
    return {
        name: value
        for name, value in vars(module).items()
        if isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
