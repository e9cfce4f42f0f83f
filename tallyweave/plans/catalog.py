"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyweave.plans import (
    affinities,
    estimates,
    friends,
    graph,
    learned,
    logs,
    purchases,
    reports,
    sequences,
    streams,
    text,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        reports,
        text,
        logs,
        sequences,
        affinities,
        purchases,
        friends,
        graph,
        streams,
        estimates,
        learned,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_sql_definition(name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def accepts_output_folder(name: str) -> bool:
    """Return whether the query accepts an ``output`` folder for the tables it writes."""
    return "output" in inspect.signature(QUERIES[name]).parameters
