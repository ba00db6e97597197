"""Late-data analysis that reconstructs the watermark from retained messages and their delivery numbers.

A delivery's watermark is the maximum event time of all earlier deliveries minus the allowed lateness. A message is
dropped from a series when its window in that series ends at or before the watermark.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_end,
    period_start,
    seconds_between,
    add_seconds,
)
from vanewatch.operators.observations import parse_timed_readings, with_payload_fields
from vanewatch.operators.skew import LookupTable
from vanewatch.operators.windows import (
    ALLOWED_LATENESS_S,
    AVERAGE_WINDOW_S,
    COUNT_WINDOW_S,
)
from vanewatch.sources.workspace import checkpoint_eagerly

ALLOWED_LATENESS_OPTIONS_S = (0, 30, 120, 300, 900, 3_600)

# Delivery numbers are 32-bit. Splitting at 16 bits caps the window partitions at both levels of the running maximum
# at 65,536 rows.
_BLOCK_BITS = 16


def compute_event_time_progress(messages: DataFrame) -> LookupTable:
    """Map each `delivery_no` to `newest_before`, the maximum event time of earlier deliveries (null for the first)."""
    deliveries = (
        messages.groupBy("delivery_no")
        .agg(F.max("message_ts").alias("newest"))
        .withColumn("block", F.shiftright("delivery_no", _BLOCK_BITS))
    )
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = deliveries.groupBy("block").agg(
        F.max(F.max("newest")).over(preceding_blocks).alias("before_block")
    )
    preceding_in_block = (
        Window.partitionBy("block")
        .orderBy("delivery_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_ts = F.greatest("before_block", F.max("newest").over(preceding_in_block))
    return LookupTable(
        deliveries.join(blocks, "block").select(
            "delivery_no", prior_max_ts.alias("newest_before")
        )
    )


def find_late_messages(
    messages: DataFrame, allowed_lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Return messages behind their watermark and flag which series dropped them. Only their payloads are parsed."""
    late_messages = (
        _with_event_time_progress(messages, messages)
        .withColumn("watermark_ts", add_seconds("newest_before", -allowed_lateness_s))
        .where(F.col("message_ts") < F.col("watermark_ts"))
    )
    return with_payload_fields(late_messages, ("city",)).select(
        "message_id",
        "delivery_no",
        "city",
        "message_ts",
        "watermark_ts",
        _is_dropped(COUNT_WINDOW_S, allowed_lateness_s).alias("dropped_from_counts"),
        _is_dropped(AVERAGE_WINDOW_S, allowed_lateness_s).alias(
            "dropped_from_averages"
        ),
    )


def find_incomplete_averages(
    messages: DataFrame, allowed_lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Return the per-city windows that dropped messages, with both the streamed and the complete average."""
    is_dropped = F.coalesce(
        _is_dropped(AVERAGE_WINDOW_S, allowed_lateness_s), F.lit(False)
    )
    return (
        _with_event_time_progress(parse_timed_readings(messages), messages)
        .groupBy(
            period_start("message_ts", AVERAGE_WINDOW_S).alias("window_start"), "city"
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_dropped).alias("dropped"),
            F.avg(F.when(~is_dropped, F.col("temperature_c"))).alias("streamed_avg_c"),
            F.avg("temperature_c").alias("complete_avg_c"),
        )
        .where(F.col("dropped") > 0)
    )


def compute_lateness_tradeoff(
    messages: DataFrame,
    window_sizes_s: Sequence[int] = (COUNT_WINDOW_S, AVERAGE_WINDOW_S),
    lateness_options_s: Sequence[int] = ALLOWED_LATENESS_OPTIONS_S,
) -> DataFrame:
    """Count dropped messages and affected windows for each combination of window size and allowed lateness."""
    combinations = [
        F.struct(
            F.lit(window_s).alias("window_s"),
            F.lit(allowed_lateness_s).alias("allowance_s"),
        )
        for window_s in window_sizes_s
        for allowed_lateness_s in lateness_options_s
    ]
    settings = F.inline(F.array(*combinations))
    window_s = F.col("window_s")
    affected_windows = (
        _with_event_time_progress(messages, messages)
        .where(F.col("message_ts") < F.col("newest_before"))
        .select("message_ts", "newest_before", settings)
        .where(_is_dropped(window_s, F.col("allowance_s")))
        .groupBy(
            "window_s",
            "allowance_s",
            period_start("message_ts", window_s).alias("window_start"),
        )
        .agg(F.count("*").alias("lost"))
    )
    # One extra row per combination supplies the total and keeps combinations with no drops in the result.
    totals = messages.agg(F.count("*").alias("total")).select(settings, "total")
    dropped_count = F.coalesce(F.sum("lost"), F.lit(0))
    return (
        affected_windows.unionByName(totals, allowMissingColumns=True)
        .groupBy("window_s", "allowance_s")
        .agg(
            dropped_count.alias("dropped"),
            F.count("window_start").alias("windows_hit"),
            F.try_divide(dropped_count, F.max("total")).alias("dropped_share"),
        )
    )


def compute_arrival_delays(messages: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate the hourly p50, p95 and p99 delay from event time to arrival, with a rank error of 1/`accuracy`."""
    quantiles = F.percentile_approx(
        seconds_between("message_ts", "received_at"), [0.5, 0.95, 0.99], accuracy
    )
    return messages.groupBy(period_start("message_ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("messages"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(["p50_s", "p95_s", "p99_s"])
        ],
    )


def compute_backlog(messages: DataFrame) -> DataFrame:
    """For each minute with traffic, return sent and received counts, the closing backlog and its oldest event time.

    This avoids exploding each message over the minutes it waits. The backlog after a minute is the number received
    minus the number sent in later minutes, and its oldest message is the oldest received in any later minute. These
    running aggregates are computed within each day and then across days.
    """
    sent_minute = period_start("message_ts", MINUTE)
    received_minute = period_start("received_at", MINUTE)
    is_arrival = F.col("is_arrival") == 1
    is_delayed = sent_minute < received_minute
    minute_stats = checkpoint_eagerly(
        messages.select(
            "*",
            F.posexplode(F.array(sent_minute, received_minute)).alias(
                "is_arrival", "minute_start"
            ),
        )
        .groupBy("minute_start", period_start("minute_start", DAY).alias("day"))
        .agg(
            F.count_if(~is_arrival).alias("sent"),
            F.count_if(is_arrival).alias("received"),
            F.zeroifnull(F.sum(F.when(is_arrival, F.length("payload")))).alias(
                "received_bytes"
            ),
            (
                F.count_if(is_delayed & is_arrival)
                - F.count_if(is_delayed & ~is_arrival)
            ).alias("cleared"),
            F.min(F.when(is_delayed & is_arrival, F.col("message_ts"))).alias("oldest"),
        )
    )

    def aggregate_later_rows(
        prefix: str, time_col: str, *partition_cols: str
    ) -> list[Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc(time_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            F.sum("cleared").over(window).alias(f"{prefix}_cleared"),
            F.min("oldest").over(window).alias(prefix),
        ]

    day_stats = minute_stats.groupBy("day").agg(
        F.sum("cleared").alias("cleared"), F.min("oldest").alias("oldest")
    )
    intraday_stats = minute_stats.select(
        "*", *aggregate_later_rows("same_day", "minute_start", "day")
    )
    backlog = F.zeroifnull("same_day_cleared") + F.zeroifnull("later_days_cleared")
    return intraday_stats.join(
        day_stats.select("day", *aggregate_later_rows("later_days", "day")), "day"
    ).select(
        "minute_start",
        "sent",
        "received",
        "received_bytes",
        backlog.alias("waiting"),
        F.when(backlog > 0, F.least("same_day", "later_days")).alias(
            "oldest_waiting_ts"
        ),
    )


def detect_clock_skew(
    messages: DataFrame, allowed_lateness_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    """Summarize, per city, messages whose event time is after their arrival time. Only their payloads are parsed.

    All cities share one watermark, so clock skew in one reduces the effective allowed lateness for all. A message
    counted in `beyond_allowance` can close windows that are still in progress.
    """
    skew_s = seconds_between("received_at", "message_ts")
    future_dated = with_payload_fields(
        messages.where(F.col("message_ts") > F.col("received_at")), ("city",)
    )
    return future_dated.groupBy("city").agg(
        F.count("*").alias("messages"),
        F.max(skew_s).alias("largest_lead_s"),
        F.count_if(skew_s > allowed_lateness_s).alias("beyond_allowance"),
        F.max("received_at").alias("last_received_at"),
    )


def _with_event_time_progress(df: DataFrame, messages: DataFrame) -> DataFrame:
    return compute_event_time_progress(messages).attach(
        df, ["delivery_no"], spread_by="message_id"
    )


def _is_dropped(window_s: Column | int, allowed_lateness_s: Column | int) -> Column:
    return period_end("message_ts", window_s) <= add_seconds(
        "newest_before", -allowed_lateness_s
    )
