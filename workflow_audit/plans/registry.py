"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from workflow_audit.plans import (
    changes,
    competition,
    estimates,
    graphs,
    reports,
    runs,
    scans,
    streams,
    timelines,
    tracking,
)

QUERY_MODULES = (
    scans,
    changes,
    competition,
    tracking,
    runs,
    reports,
    timelines,
    graphs,
    estimates,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
