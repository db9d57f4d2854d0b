"""Query registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    bronze,
    chunks,
    estimates,
    landed,
    marts,
    raw_zone,
    streams,
    uploads,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name and in pipeline order."""
    return {
        name: function
        for module in (
            uploads,
            chunks,
            raw_zone,
            landed,
            bronze,
            marts,
            streams,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
