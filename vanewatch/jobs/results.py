"""Readers for streaming job outputs that are stored as versions or batches rather than as one plain Parquet table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vanewatch.streaming import alerts, city_tables, measurements

# Keyed by the name of the command that writes the table.
READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "track-conditions": city_tables.read_current_conditions,
    "track-averages": city_tables.read_city_averages,
    "track-publishing": measurements.read_publish_ledger,
    "first-copies": measurements.read_first_copies,
    "alert-jumps": alerts.read_jump_alerts,
    "alert-departures": alerts.read_departure_alerts,
}


def read_result(spark: SparkSession, job: str, table: str) -> DataFrame:
    """Read the current rows of a tracking or alerting job's output table. Safe to call while the job is running."""
    return READERS[job](spark, table)
