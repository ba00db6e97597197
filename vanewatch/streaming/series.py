"""Windowed aggregation jobs. Each window is appended once, when the watermark closes it; open ones survive restarts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from vanewatch import schemas
from vanewatch.operators import windows
from vanewatch.operators.observations import parse_timed_readings
from vanewatch.operators.windows import ALLOWED_LATENESS_S, with_watermark
from vanewatch.sources.messages import MessageStore
from vanewatch.sources.serving import COUNT_SERIES, TEMP_SERIES, ServingStore
from vanewatch.sources.sinks import parquet_sink
from vanewatch.sources.tables import create_empty_df, read_files
from vanewatch.streaming.runner import run_streams

# Views available to `track_windows`. Each takes a readings DataFrame and the allowed lateness in seconds.
WINDOW_VIEWS: dict[str, Callable[[DataFrame, int], DataFrame]] = {
    "sliding_averages": lambda df, lateness_s: windows.compute_sliding_averages(
        with_watermark(df, lateness_s)
    ),
    "reporting_sessions": lambda df, lateness_s: windows.reporting_sessions(
        df, lateness_s=lateness_s
    ),
    "hourly_rollup": lambda df, lateness_s: windows.rollup_hourly(
        with_watermark(df, lateness_s)
    ),
}


def serve_series(
    spark: SparkSession,
    source: MessageStore,
    serving: ServingStore,
    progress: str,
    every: str | None = None,
    series: Sequence[str] = (COUNT_SERIES, TEMP_SERIES),
    lateness_s: int = ALLOWED_LATENESS_S,
    upkeep: Callable[[], None] | None = None,
) -> None:
    """Write message counts per 10 seconds and mean temperature per city and minute to the serving tables.

    Late messages whose window has closed are dropped. Each series runs as a separate query, so the count query never
    reads or parses payloads; the job fails if either query fails. `upkeep` is called when windows may have been added.
    """
    messages_df = with_watermark(source.stream(spark), lateness_s)
    series_dfs = {
        COUNT_SERIES: windows.count_per_window(messages_df),
        TEMP_SERIES: windows.average_per_window(parse_timed_readings(messages_df)),
    }
    sinks = {name: serving.sink(series_dfs[name], name) for name in series}
    run_streams(
        spark, sinks, progress, every, small_state=[COUNT_SERIES], upkeep=upkeep
    )


def track_windows(
    spark: SparkSession,
    source: MessageStore,
    view: str,
    target: str,
    progress: str,
    every: str | None = None,
    lateness_s: int = ALLOWED_LATENESS_S,
) -> None:
    """Append a windowed view of the readings to a table: `sliding_averages`, `reporting_sessions` or `hourly_rollup`."""
    windowed_df = WINDOW_VIEWS[view](
        parse_timed_readings(source.stream(spark)), lateness_s
    )
    run_streams(spark, {view: parquet_sink(windowed_df, target)}, progress, every)


def read_window_table(spark: SparkSession, view: str, target: str) -> DataFrame:
    """Read the table written by `track_windows`."""
    schema = WINDOW_VIEWS[view](
        create_empty_df(spark, schemas.LAST_READINGS), ALLOWED_LATENESS_S
    ).schema
    return read_files(spark, target, schema)
