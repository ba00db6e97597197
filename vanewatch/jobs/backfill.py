"""Backfill a stored series from retained messages, including late messages that the stream dropped.

The serving tables are append-only and owned by their streams, so backfills write to a time-partitioned copy. The
`action` column records what has happened to each row since it was copied: `kept`, `updated` or `inserted`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.functions.clock import DAY, HOUR, period_start, add_seconds
from vanewatch.operators.observations import parse_timed_readings
from vanewatch.operators.windows import (
    AVERAGE_WINDOW_S,
    COUNT_WINDOW_S,
    average_per_window,
    count_per_window,
)
from vanewatch.sources.files import Location
from vanewatch.sources.messages import MessageStore
from vanewatch.sources.serving import COUNT_SERIES, TEMP_SERIES, ServingStore
from vanewatch.sources.tables import read_partitions, overwrite_partitions
from vanewatch.sources.workspace import materialize_to_temp_table

_PERIOD_COLUMN = "from_epoch_s"


def backfill_counts(
    spark: SparkSession, source: MessageStore, serving: ServingStore, target: str
) -> DataFrame:
    """Recount all retained messages and upsert the counts into a copy of the count series."""
    series = WritableSeries(spark, target, "events", COUNT_WINDOW_S, folder_seconds=DAY)
    series.start_from(serving.read(spark, COUNT_SERIES))
    return series.upsert(count_per_window(source.read(spark)))


def backfill_temperatures(
    spark: SparkSession, source: MessageStore, serving: ServingStore, target: str
) -> DataFrame:
    """Recompute minute averages from all retained messages and upsert them into a copy of the temperature series."""
    series = WritableSeries(
        spark, target, "avg_temp_c", AVERAGE_WINDOW_S, folder_seconds=HOUR
    )
    series.start_from(serving.read(spark, TEMP_SERIES))
    return series.upsert(average_per_window(parse_timed_readings(source.read(spark))))


@dataclass(frozen=True)
class WritableSeries:
    """A series table with one row per key. The key is every column except the `value` column and `action`."""

    spark: SparkSession
    path: str
    value: str
    window_seconds: int
    folder_seconds: int

    def start_from(self, serving_df: DataFrame) -> None:
        """Initialise from a serving table, keeping the maximum value per key. No-op if a copy already completed."""
        copy_marker = Location(self.spark, self.path) / "_copied"
        if not copy_marker.exists():
            # A window is identified by its start, so recompute the end instead of trusting the stored one.
            windows_df = serving_df.withColumn(
                "window_end", add_seconds("window_start", self.window_seconds)
            )
            deduplicated_df = windows_df.groupBy(*self._key(windows_df)).agg(
                F.max(self.value).alias(self.value)
            )
            overwrite_partitions(
                self._filed(deduplicated_df).withColumn("action", F.lit("kept")),
                self.path,
                _PERIOD_COLUMN,
            )
            copy_marker.touch()

    def upsert(self, recomputed_df: DataFrame) -> DataFrame:
        """Upsert rows by key and return the full series. The operation is idempotent.

        Only the partitions present in `recomputed_df` are read and rewritten.
        """
        updates_df = materialize_to_temp_table(self._filed(recomputed_df)).withColumn(
            "action", F.lit(None).cast("string")
        )

        # Union plus groupBy acts as a null-safe full outer join (null cities match) in a single shuffle.
        is_incoming = F.col("action").isNull()
        stored_action = F.max("action")
        action = F.when(~F.bool_or(is_incoming), stored_action).when(
            stored_action.isin("kept", "updated"), "updated"
        )
        merged_df = (
            read_partitions(self.path, _PERIOD_COLUMN, touched_by=updates_df)
            .unionByName(updates_df)
            .groupBy(*self._key(updates_df))
            .agg(
                F.max_by(self.value, is_incoming).alias(self.value),
                action.otherwise("inserted").alias("action"),
            )
        )
        return overwrite_partitions(merged_df, self.path, _PERIOD_COLUMN).drop(
            _PERIOD_COLUMN
        )

    def _key(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in (self.value, "action")]

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _PERIOD_COLUMN,
            F.unix_seconds(period_start("window_start", self.folder_seconds)),
        )
