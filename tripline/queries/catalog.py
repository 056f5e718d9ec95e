"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripline.queries import (
    audits,
    conversions,
    corrections,
    estimates,
    exchange,
    ingestion,
    marts,
    models,
    monitoring,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    conversions,
    models,
    quality,
    monitoring,
    marts,
    corrections,
    audits,
    estimates,
    exchange,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
