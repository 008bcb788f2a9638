"""Catalog for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkloom.queries import (
    audit,
    dumps,
    estimates,
    learning,
    ranking,
    scores,
    searches,
    similarity,
    steps,
    streams,
    structure,
    updates,
)

_QUERY_MODULES = (
    ranking,
    steps,
    dumps,
    updates,
    searches,
    audit,
    similarity,
    scores,
    structure,
    estimates,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for ``query`` with its default arguments, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
