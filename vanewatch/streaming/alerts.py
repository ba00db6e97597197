"""Streaming jobs that append temperature alerts as messages arrive."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch import schemas
from vanewatch.operators.alerts import (
    DEPARTURE_THRESHOLD_C,
    JUMP_THRESHOLD_C,
    compute_city_normals,
    detect_departures_from_normal,
    detect_temperature_jumps,
)
from vanewatch.operators.observations import parse_timed_readings
from vanewatch.sources.archives import read_parquet_archive
from vanewatch.sources.batch_tables import BatchLog, VersionedTable
from vanewatch.sources.messages import MessageStore
from vanewatch.sources.sinks import Sink
from vanewatch.sources.workspace import short_lived_tables
from vanewatch.streaming.runner import run_streams

# Sentinel below every 32-bit delivery number, so a reading restored from state sorts before all incoming readings.
_STATE_MARKER = -(2**32)


def alert_on_jumps(
    spark: SparkSession,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
    jump_c: float = JUMP_THRESHOLD_C,
) -> None:
    """Alert when a city's temperature jumps between consecutive messages.

    Each city's last reading is stored in a state table under `progress`. Keyed streaming state would also work, but
    would send all messages for a high-volume city to a single Python task.
    """
    alert_log = BatchLog(spark, target, schemas.JUMP_ALERTS)
    state_table = VersionedTable(
        spark, posixpath.join(progress, "last_readings"), schemas.LAST_READINGS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_alerts_and_update_state(state_df: DataFrame) -> DataFrame:
            readings_df = batch_df.unionByName(
                state_df.withColumn("delivery_no", F.lit(_STATE_MARKER))
            )
            jumps_df, new_state_df = detect_temperature_jumps(readings_df, jump_c)
            # Write alerts first: once the new state is committed, a retry skips this batch.
            alert_log.append(jumps_df, batch_id)
            return new_state_df

        with short_lived_tables():
            state_table.revise(batch_id, write_alerts_and_update_state)

    valid_df = parse_timed_readings(source.stream(spark)).dropna(
        subset=["city", "temperature_c"]
    )
    run_streams(
        spark,
        {"jumps": Sink(valid_df.writeStream.foreachBatch(process_batch), target)},
        progress,
        every,
    )


def read_jump_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by `alert_on_jumps`."""
    return BatchLog(spark, target, schemas.JUMP_ALERTS).read()


def alert_on_departures(
    spark: SparkSession,
    archive: str,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
    departure_c: float = DEPARTURE_THRESHOLD_C,
) -> None:
    """Alert on readings that deviate from their city's mean in the Parquet archive. Means are refreshed on restart."""
    alert_log = BatchLog(spark, target, schemas.DEPARTURE_ALERTS)
    normals_df = compute_city_normals(read_parquet_archive(spark, archive))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alert_log.append(
            detect_departures_from_normal(batch_df, normals_df, departure_c), batch_id
        )

    readings_df = parse_timed_readings(source.stream(spark))
    run_streams(
        spark,
        {
            "departures": Sink(
                readings_df.writeStream.foreachBatch(process_batch), target
            )
        },
        progress,
        every,
    )


def read_departure_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by `alert_on_departures`."""
    return BatchLog(spark, target, schemas.DEPARTURE_ALERTS).read()
