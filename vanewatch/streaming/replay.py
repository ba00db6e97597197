"""Replay retained messages to a streaming job in their original arrival order.

Each replay moves deliveries into a new landing directory and yields it after every step; run the job inside the loop.
The directory holds a copy of the messages and is deleted when the loop ends. Empty input still yields one step.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from vanewatch.sources.files import Location
from vanewatch.sources.messages import MessageFolder
from vanewatch.sources.tables import write_table
from vanewatch.sources.workspace import Workspace

_PARTITION_DIR_PREFIX = "delivery_no="

# Parsing costs far more than reading, so keep row groups small enough to split a file across several tasks.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 1024 * 1024,
    "parquet.enable.dictionary": "false",
}


def replay_deliveries(
    messages_df: DataFrame,
) -> Iterator[tuple[int | None, MessageFolder]]:
    """Yield the delivery number and the landing directory after each delivery."""
    return (
        (delivery_no, source)
        for delivery_no, _, source in _simulate_deliveries(messages_df)
    )


def replay_with_restart(messages_df: DataFrame) -> Iterator[MessageFolder]:
    """Simulate a restart: yield after the first delivery, then again after the rest arrive while the job is stopped."""
    return (
        source
        for step, (_, is_last, source) in enumerate(_simulate_deliveries(messages_df))
        if step == 0 or is_last
    )


def _simulate_deliveries(
    messages_df: DataFrame,
) -> Iterator[tuple[int | None, bool, MessageFolder]]:
    spark = messages_df.sparkSession
    with Workspace(spark, "replay") as workspace:
        staging_dir = Location(spark, workspace / "waiting")
        landing_dir = Location(spark, workspace / "landed")
        write_table(
            messages_df,
            staging_dir.uri,
            partition_by="delivery_no",
            **_PARQUET_WRITE_OPTIONS,
        )
        landing_dir.make_folder()
        partition_names = staging_dir.names(f"{_PARTITION_DIR_PREFIX}*")
        deliveries = sorted(
            (int(name.removeprefix(_PARTITION_DIR_PREFIX)), name)
            for name in partition_names
        )
        if not deliveries:
            yield None, True, MessageFolder(landing_dir.uri)
        for delivery_no, name in deliveries:
            (staging_dir / name).move_to(landing_dir / name)
            yield delivery_no, delivery_no == deliveries[-1][0], MessageFolder(
                landing_dir.uri
            )
