"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seatloom.queries import (
    allocation,
    audits,
    changes,
    dependencies,
    intake,
    inventory,
    normalization,
    repairs,
    reports,
    streams,
    travellers,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    intake,
    inventory,
    allocation,
    changes,
    audits,
    repairs,
    reports,
    travellers,
    dependencies,
    normalization,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
