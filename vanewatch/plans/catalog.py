"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vanewatch.plans import (
    dashboard,
    dated_archive,
    flat_archive,
    geography,
    ingest,
    polling,
    series,
    streams,
    traffic,
    upkeep,
)

_MODULES = (
    ingest,
    streams,
    dashboard,
    series,
    upkeep,
    traffic,
    polling,
    flat_archive,
    dated_archive,
    geography,
)


@dataclass(frozen=True)
class Query:
    """A query over a data directory, with its equivalent reference SQL if there is one."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
