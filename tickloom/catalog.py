"""Registry of named queries, built from the public functions of each ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tickloom.plans.learning import queries as learning
from tickloom.plans.market import queries as market
from tickloom.plans.models import queries as models
from tickloom.plans.quality import queries as quality
from tickloom.plans.serving import queries as serving
from tickloom.plans.upkeep import queries as upkeep
from tickloom.streaming import queries as streaming

Query = Callable[..., DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


QUERIES_BY_SUBJECT = {
    "streaming": _discover_queries(streaming),
    "models": _discover_queries(models),
    "serving": _discover_queries(serving),
    "quality": _discover_queries(quality),
    "upkeep": _discover_queries(upkeep),
    "market": _discover_queries(market),
    "learning": _discover_queries(learning),
}
QUERIES = {
    name: query
    for queries in QUERIES_BY_SUBJECT.values()
    for name, query in queries.items()
}
