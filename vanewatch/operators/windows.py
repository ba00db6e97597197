"""Event-time window aggregations over messages, for batch DataFrames and, after `with_watermark`, for streams.

Windows are epoch-aligned, with an inclusive start and an exclusive end. All of them use partial aggregation before
the shuffle, so a hot city or window shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.clock import HOUR, MINUTE

COUNT_WINDOW_S = 10
AVERAGE_WINDOW_S = MINUTE
ALLOWED_LATENESS_S = 2 * MINUTE

_TIME_SCALE_FACTOR = 1_000
_MAX_EPOCH_MICROS = 9 * 10**15


def with_watermark(
    messages_df: DataFrame, lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Add a watermark that keeps windows open until the latest message from any city is `lateness_s` past their end."""
    return messages_df.withWatermark("message_ts", _format_duration(lateness_s))


def count_per_window(
    messages_df: DataFrame, window_seconds: int = COUNT_WINDOW_S
) -> DataFrame:
    """Count messages per tumbling window. Malformed messages are included, so payloads are never read."""
    return _flatten_window_bounds(
        messages_df.groupBy(
            F.window("message_ts", _format_duration(window_seconds))
        ).agg(F.count("*").alias("events"))
    )


def average_per_window(
    readings_df: DataFrame, window_seconds: int = AVERAGE_WINDOW_S
) -> DataFrame:
    """Return the mean temperature per city and tumbling window, or null if no message had a temperature."""
    grouped = readings_df.groupBy(
        F.window("message_ts", _format_duration(window_seconds)), "city"
    )
    return _flatten_window_bounds(
        grouped.agg(F.avg("temperature_c").alias("avg_temp_c"))
    )


def compute_sliding_averages(
    readings_df: DataFrame,
    window_seconds: int = 10 * MINUTE,
    slide_seconds: int = 2 * MINUTE,
) -> DataFrame:
    """Return the message count and the mean, minimum and maximum temperature per city and sliding window."""
    grouped = readings_df.groupBy(
        F.window(
            "message_ts",
            _format_duration(window_seconds),
            _format_duration(slide_seconds),
        ),
        "city",
    )
    return _flatten_window_bounds(
        grouped.agg(
            F.count("*").alias("messages"),
            F.avg("temperature_c").alias("avg_temp_c"),
            F.min("temperature_c").alias("min_temp_c"),
            F.max("temperature_c").alias("max_temp_c"),
        )
    )


def reporting_sessions(
    readings_df: DataFrame,
    gap_seconds: int = 2 * MINUTE,
    lateness_s: int = ALLOWED_LATENESS_S,
) -> DataFrame:
    """Group each city's readings into sessions with no gap longer than `gap_seconds`. Sets its own watermark.

    Session bounds have microsecond precision, but watermarks only have millisecond precision. Timestamps are therefore
    scaled so that each microsecond becomes a millisecond, and times outside the years 1685 to 2255 are clamped.
    """
    clamped_micros = F.greatest(
        F.least(F.unix_micros("message_ts"), F.lit(_MAX_EPOCH_MICROS)),
        F.lit(-_MAX_EPOCH_MICROS),
    )
    return (
        readings_df.withColumn("stretched_ts", F.timestamp_millis(clamped_micros))
        .withWatermark(
            "stretched_ts", _format_duration(lateness_s * _TIME_SCALE_FACTOR)
        )
        .groupBy(
            "city",
            F.session_window(
                "stretched_ts", _format_duration(gap_seconds * _TIME_SCALE_FACTOR)
            ),
        )
        .agg(
            F.min("message_ts").alias("first_ts"),
            F.max("message_ts").alias("last_ts"),
            F.count("*").alias("messages"),
        )
        .drop("session_window")
    )


def rollup_hourly(readings_df: DataFrame) -> DataFrame:
    """Roll up minute averages into hourly statistics, weighting each minute equally regardless of polling frequency."""
    minute_df = readings_df.groupBy(
        F.window("message_ts", _format_duration(MINUTE)), "city"
    ).agg(F.avg("temperature_c").alias("minute_c"))
    hourly_df = minute_df.groupBy(
        F.window("window", _format_duration(HOUR)), "city"
    ).agg(
        F.count("minute_c").alias("minutes"),
        F.avg("minute_c").alias("avg_temp_c"),
        F.min("minute_c").alias("min_minute_c"),
        F.max("minute_c").alias("max_minute_c"),
    )
    # Filter after aggregating, because messages without a temperature must still advance the watermark.
    return hourly_df.where(F.col("minutes") > 0).select(
        F.col("window.start").alias("hour_start"), *hourly_df.columns[1:]
    )


def _flatten_window_bounds(windowed_df: DataFrame) -> DataFrame:
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return windowed_df.select(*bounds, "*").drop("window")


def _format_duration(seconds: int) -> str:
    return f"{seconds} seconds"
