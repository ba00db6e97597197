"""Streaming sinks, and validation that an output directory matches its streaming checkpoint."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vanewatch.sources.files import Location

_STREAM_ID_FILE = "_stream_id"


@dataclass(frozen=True)
class Sink:
    """A configured stream writer and its output directory, if it has one."""

    writer: DataStreamWriter
    folder: str | None = None

    def claim(self, spark: SparkSession, checkpoint_path: str) -> None:
        """Bind the output directory to `checkpoint_path` with a shared stream ID, or raise if they do not match.

        Tables detect retried micro-batches by batch ID, and a new checkpoint restarts from 0, so its batches would be
        skipped or would overwrite earlier ones. A new table with an old checkpoint would be missing all earlier rows.
        """
        if self.folder is None:
            return
        table = Location(spark, self.folder)
        checkpoint = Location(spark, checkpoint_path)
        owner_id = _read_stream_id(table)
        stream_id = _read_stream_id(checkpoint)
        if (
            owner_id != stream_id
            if owner_id
            else bool(table.names("*")) != bool(checkpoint.names("offsets/[0-9]*"))
        ):
            raise ValueError(
                f"{self.folder} was not written under {checkpoint_path}; a table and its progress folder must be kept together"
            )
        if not stream_id:
            (checkpoint / _STREAM_ID_FILE).write_bytes(
                stream_id := uuid.uuid4().hex.encode()
            )
        if not owner_id:
            (table / _STREAM_ID_FILE).write_bytes(stream_id)


def parquet_sink(stream_df: DataFrame, path: str, *partition_by: str) -> Sink:
    """Build a sink that appends a stream to a Parquet table with exactly-once semantics."""
    return Sink(
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        path,
    )


def is_streaming_sink_path(spark: SparkSession, path: str) -> bool:
    """Whether a folder belongs to a stream. Readers would not see files that anyone else adds to it."""
    return any(
        (Location(spark, path) / name).exists()
        for name in (_STREAM_ID_FILE, "_spark_metadata")
    )


def _read_stream_id(directory: Location) -> bytes | None:
    return (
        (directory / _STREAM_ID_FILE).read_bytes()
        if (directory / _STREAM_ID_FILE).exists()
        else None
    )
