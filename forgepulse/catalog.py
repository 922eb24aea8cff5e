"""Registry of the queries that run on a dataset folder, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgepulse.dashboard import queries as dashboard
from forgepulse.graph import queries as graph
from forgepulse.insights import queries as insights
from forgepulse.jobs import queries as jobs
from forgepulse.models import queries as models
from forgepulse.operators import queries as operators
from forgepulse.periods import Period
from forgepulse.plans import queries as plans
from forgepulse.quality import queries as quality
from forgepulse.sketches import queries as sketches
from forgepulse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    operators,
    plans,
    jobs,
    dashboard,
    quality,
    insights,
    streaming,
    sketches,
    graph,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENT_PARSERS = {Period: Period.parse, date: date.fromisoformat, int: int, str: str}


def configure_query(name: str, overrides: Iterable[str] = ()) -> Query:
    """Bind overrides such as `n=5` to the named query; raise `ValueError` if any is invalid."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    parsers = {
        p.name: _ARGUMENT_PARSERS[type(p.default)]
        for p in parameters
        if p.default is not p.empty
    }
    kwargs = {}
    for override in overrides:
        argument, _, raw_value = override.partition("=")
        if argument not in parsers:
            raise ValueError(
                f"{name} has no argument {argument!r}; it has {list(parsers)}"
            )
        kwargs[argument] = parsers[argument](raw_value)
    if "month" in kwargs:
        Period.month(kwargs["month"])
    if kwargs.get("n", 0) < 0:
        raise ValueError("n must not be negative")
    return partial(QUERIES[name], **kwargs)
