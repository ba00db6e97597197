"""Start, monitor and stop a job's streaming queries."""

import logging
import math
import posixpath
from collections.abc import Callable, Container, Mapping
from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from vanewatch.session import SHUFFLE_PARTITIONS, default_settings, settings
from vanewatch.sources.sinks import Sink
from vanewatch.sources.tables import PARQUET_SETTINGS

_LOG = logging.getLogger(__name__)

_SPARK_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_DEFAULT_STREAMING_CONF = {
    # State grows with the number of cities and measurements, so keep it on disk in RocksDB and upload only changelogs.
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to limit skew; otherwise all messages for a high-volume city go to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_SMALL_STATE_FRACTION = 1 / 16
_POLL_INTERVAL_SECONDS = 1


def run_streams(
    spark: SparkSession,
    sinks: Mapping[str, Sink],
    checkpoint_root: str,
    every: str | None = None,
    small_state: Container[str] = (),
    upkeep: Callable[[], None] | None = None,
) -> None:
    """Run the named sinks concurrently, each checkpointing to its own subdirectory of `checkpoint_root`.

    With a trigger interval such as `every="10 seconds"`, the queries run until interrupted. Without one, they process
    all available data and return, and the next call resumes from the checkpoint. If a query fails, the others are
    stopped and its error is raised. A sink whose output does not match its checkpoint is rejected before any query
    starts. The `upkeep` callback runs once the queries have caught up or, with a trigger interval, after every round
    of micro-batches.

    Every state partition commits files in every micro-batch, and adaptive query execution cannot coalesce them. Sinks
    named in `small_state` therefore use only a fraction of the configured shuffle partitions.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    for name, sink in sinks.items():
        sink.claim(spark, posixpath.join(checkpoint_root, name))
    with default_settings(
        spark, _DEFAULT_STREAMING_CONF | PARQUET_SETTINGS
    ), ExitStack() as cleanup_stack:
        small_state_partitions = math.ceil(
            int(spark.conf.get(SHUFFLE_PARTITIONS)) * _SMALL_STATE_FRACTION
        )
        active_queries: dict[str, StreamingQuery] = {}
        for name, sink in sinks.items():
            with settings(
                spark,
                (
                    {SHUFFLE_PARTITIONS: str(small_state_partitions)}
                    if name in small_state
                    else {}
                ),
            ):
                active_queries[name] = sink.writer.trigger(**trigger).start(
                    checkpointLocation=posixpath.join(checkpoint_root, name)
                )
            cleanup_stack.callback(active_queries[name].stop)
        _monitor_queries(active_queries, upkeep if every else None)
    if upkeep and not every:
        upkeep()


def _monitor_queries(
    active_queries: dict[str, StreamingQuery], on_progress: Callable[[], None] | None
) -> None:
    """Block until all queries terminate or one fails, logging micro-batch progress while waiting."""
    last_batch_ids = dict.fromkeys(active_queries, -1)
    while active_queries:
        previous_batch_ids = dict(last_batch_ids)
        for name, query in list(active_queries.items()):
            if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                del active_queries[name]
            if on_progress or _LOG.isEnabledFor(logging.INFO):
                last_batch_ids[name] = _log_batch_progress(
                    name, query, after=last_batch_ids[name]
                )
        if on_progress and last_batch_ids != previous_batch_ids:
            on_progress()


def _log_batch_progress(query_name: str, query: StreamingQuery, after: int) -> int:
    """Log completed micro-batches with an ID greater than `after`, and return the latest batch ID."""
    for batch_progress in query.recentProgress:
        # An idle query also reports progress, under the next batch's ID, so check that the batch actually ran.
        if batch_progress.batchId > after and "addBatch" in batch_progress.durationMs:
            after = batch_progress.batchId
            _LOG.info(
                "%s: batch %d read %d rows in %d ms, watermark %s, %d late groups dropped",
                query_name,
                batch_progress.batchId,
                batch_progress.numInputRows,
                batch_progress.batchDuration,
                batch_progress.eventTime.get("watermark", "none"),
                sum(
                    operator.numRowsDroppedByWatermark
                    for operator in batch_progress.stateOperators
                ),
            )
    return after
