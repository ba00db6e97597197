"""General helpers for building column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns in a single-row generator for use in `select`.

    This stops predicate pushdown from copying the expressions into every downstream filter that references them.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def array_literal(values: Iterable[str | int], element_type: str) -> Column:
    """Build an array literal from a single JSON string, since `lit` would make several JVM calls per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def null_safe_key(col_name: str) -> Column:
    """Encode a string column as a null-safe key, where null matches only null."""
    return F.coalesce(F.concat(F.lit("="), col_name), F.lit(""))
