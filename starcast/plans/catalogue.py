"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect

from starcast.plans import (
    blends,
    deliveries,
    factors,
    neighbours,
    predictions,
    profiling,
    splits,
    validation,
)

_QUERY_MODULES = (
    profiling,
    deliveries,
    splits,
    predictions,
    neighbours,
    factors,
    validation,
    blends,
)

QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
