"""Compact series summaries for the dashboard that can be persisted and updated incrementally."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Extract:
    """A mergeable summary that replaces the full series in dashboard queries.

    The `rows` column of `size` sums to the series' row count. `newest` contains at least the result of `newest_rows`,
    and `latest` contains at least the row with each city's latest value. Both may contain additional rows.
    """

    size: DataFrame
    newest: DataFrame
    latest: DataFrame

    @classmethod
    def of(cls, series: DataFrame) -> "Extract":
        return cls(series.agg(F.count("*").alias("rows")), series, series)

    def __add__(self, other: "Extract") -> "Extract":
        """Merge the extracts of two parts of a series."""
        return Extract(
            self.size.union(other.size),
            self.newest.union(other.newest),
            self.latest.union(other.latest),
        )


def newest_rows(series: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows by `window_start`, including all ties at the cutoff.

    The cutoff is computed from `window_start` alone, so the scan of the other columns can skip older data.
    """
    start = F.col("window_start")
    return series.where(
        start
        >= series.select(start)
        .orderBy(start.desc())
        .limit(limit)
        .agg(F.min(start))
        .scalar()
    )
