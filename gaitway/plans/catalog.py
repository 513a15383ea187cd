"""Catalog for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "detection",
    "storage",
    "dashboard",
    "audits",
    "tuning",
    "signals",
    "reports",
    "monitoring",
    "models",
)


def area_queries(area: str) -> dict[str, Query]:
    """Return the public functions of an area's ``queries`` module, in definition order."""
    module = import_module(f"{__package__}.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {name: query for area in AREAS for name, query in area_queries(area).items()}
