"""Stateless, shuffle-free ingestion jobs that publish, relay, validate, archive and subscribe to messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch import schemas
from vanewatch.operators.observations import (
    flatten_observations,
    stamp_observations,
    parse_timed_readings,
)
from vanewatch.operators.quality import CLEAN, QUARANTINE, with_quarantine_reason
from vanewatch.operators.responses import get_accepted_messages, get_rejected_responses
from vanewatch.sources.archives import json_archive_sink
from vanewatch.sources.files import Location
from vanewatch.sources.messages import KafkaTopic, MessageStore
from vanewatch.sources.sinks import parquet_sink
from vanewatch.sources.tables import read_files, read_file_stream
from vanewatch.streaming.runner import run_streams


def publish_responses(
    spark: SparkSession,
    responses: str,
    messages: MessageStore,
    quarantine: str,
    progress: str,
    every: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Publish the bodies of accepted API responses as messages, and quarantine all other responses."""
    responses_df = read_file_stream(spark, responses, schemas.RESPONSES, file_format)
    sinks = {
        "published": messages.sink(get_accepted_messages(responses_df)),
        "rejected": parquet_sink(get_rejected_responses(responses_df), quarantine),
    }
    run_streams(spark, sinks, progress, every)


def relay_messages(
    spark: SparkSession,
    source: MessageStore,
    messages: MessageStore,
    progress: str,
    every: str | None = None,
) -> None:
    """Forward messages, preserving their IDs and event times, e.g. from a Kafka topic to a directory."""
    run_streams(
        spark, {"relayed": messages.sink(source.stream(spark))}, progress, every
    )


def archive_as_parquet(
    spark: SparkSession,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Append each message to the Parquet archive as a flattened observation, exactly once."""
    observations_df = flatten_observations(source.stream(spark))
    run_streams(
        spark,
        {"parquet_archive": parquet_sink(observations_df, target)},
        progress,
        every,
    )


def archive_as_json(
    spark: SparkSession,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Append each message to the date-partitioned JSON archive exactly once, flattened and with its arrival time."""
    observations_df = flatten_observations(source.stream(spark), keep=["received_at"])
    timestamped_df = stamp_observations(observations_df, clock=F.col("received_at"))
    run_streams(
        spark,
        {"json_archive": json_archive_sink(timestamped_df, target)},
        progress,
        every,
    )


def screen_messages(
    spark: SparkSession,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Validate messages and route them, with their raw payloads, to `outcome=clean` or `outcome=quarantine`.

    Both partitions share a root path and a commit log, so each payload is parsed once and committed to exactly one.
    """
    outcome_col = F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE)
    validated_df = with_quarantine_reason(source.stream(spark)).withColumn(
        "outcome", outcome_col
    )
    run_streams(
        spark,
        {"screened": parquet_sink(validated_df, target, "outcome")},
        progress,
        every,
    )


def read_validation_output(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    """Read the `CLEAN` or `QUARANTINE` partition that `screen_messages` writes under `target`."""
    return (
        read_files(spark, target, schemas.SCREENED_MESSAGES)
        .where(F.col("outcome") == outcome)
        .drop("outcome")
    )


def subscribe_to_readings(
    spark: SparkSession,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Append a timestamped reading for each message received after the first start, including during downtime."""
    readings_df = parse_timed_readings(source.stream(spark)).select(
        "message_id", F.col("message_ts").alias("event_time"), "city", "temperature_c"
    )
    subscribed_marker = Location(spark, progress) / "subscribed"
    if not isinstance(source, KafkaTopic) and not subscribed_marker.exists():
        # A file source has no latest offset to start from, so run once with no rows to mark existing files as seen.
        run_streams(
            spark,
            {"readings": parquet_sink(readings_df.where(F.lit(False)), target)},
            progress,
        )
        subscribed_marker.touch()
    run_streams(spark, {"readings": parquet_sink(readings_df, target)}, progress, every)
