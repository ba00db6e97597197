"""Spark session creation and library-specific configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SizeThreshold:
    """A size threshold at which operators switch execution strategy. Configurable through the Spark conf `key`."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a table that is broadcast to the executors.
BROADCAST_BYTES = SizeThreshold("spark.vanewatch.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows per key processed as one group. Skewed keys above this limit are split across tasks.
GROUP_ROWS = SizeThreshold("spark.vanewatch.groupRows", 200_000)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time a micro-batch spends building its plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run unattended; their history is in the event log.
    "spark.ui.enabled": "false",
}


def get_or_create_session(app_name: str = "vanewatch") -> SparkSession:
    """Return the active session, or create one with `SESSION_SETTINGS`. `spark-submit` sets master and connectors."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `values` to the Spark conf, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply `defaults` to the Spark conf without overriding keys the user has set."""
    return settings(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    )
