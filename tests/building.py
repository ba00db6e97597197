"""Helpers for building small test inputs."""

import json
import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vanewatch import schemas
from vanewatch.sources.messages import MessageFolder
from vanewatch.sources.tables import get_table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return a naive UTC timestamp at the given offset from 2024-01-01 00:00."""
    return datetime(2024, 1, 1) + timedelta(minutes=minutes, seconds=seconds)


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from the given rows, interpreting timestamps as UTC."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_rows(directory: str | Path, schema: str, rows: Sequence[tuple]) -> None:
    """Write the rows to a new Parquet file in a directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so that a streaming query never reads a partial file.
    temp_path = Path(directory) / "_unfinished"
    pq.write_table(make_arrow_table(schema, rows), temp_path)
    temp_path.rename(Path(directory) / f"{uuid.uuid4().hex}.parquet")


def write_data_dir(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table to a data directory and return its path. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        write_rows(get_table_path(str(data_dir), name), schema, tables.get(name, []))
    return str(data_dir)


def remove_last_commit(checkpoint_dir: str) -> None:
    """Simulate a crash between writing a micro-batch and committing it, so that the batch is replayed on restart."""
    for commits_dir in Path(checkpoint_dir).glob("*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for commit_file in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            commit_file.unlink()


def make_payload(city, temperature, **extra_fields) -> str:
    return json.dumps({"name": city, "main": {"temp": temperature}, **extra_fields})


def make_message(
    message_id: int,
    event_time: datetime,
    city,
    temperature,
    delivery: int = 1,
    **extra_fields,
) -> tuple:
    """Build a `schemas.MESSAGES` row with no ingestion delay."""
    return (
        message_id,
        delivery,
        event_time,
        event_time,
        make_payload(city, temperature, **extra_fields).encode(),
    )


def write_messages(topic: MessageFolder, *messages: tuple) -> None:
    """Write messages to the topic directory as a single file."""
    write_rows(topic.path, schemas.MESSAGES, messages)


def make_response(
    response_id: int,
    timestamp: datetime,
    city: str,
    status: int | None,
    body: str | None,
    error=None,
) -> tuple:
    """Build a `schemas.RESPONSES` row."""
    return response_id, timestamp, city, status, body, error


def make_observation(
    city, temperature, humidity=50, wind=1.0, description="fog"
) -> tuple:
    """Build a `schemas.OBSERVATIONS` row."""
    return city, "XA", temperature, humidity, wind, description


def make_archive_object(
    event_time: datetime, city, temperature, **extra_fields
) -> tuple:
    """Build a `schemas.ARCHIVE_OBJECTS` row in the partition for its event date."""
    record = {
        "city": city,
        "temperature_c": temperature,
        "event_time": f"{event_time.isoformat()}+00:00",
        **extra_fields,
    }
    return f"{event_time:year=%Y/month=%m/day=%d/%H%M%S_%f}_{city}.json", json.dumps(
        record
    )


def make_temp_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Build `schemas.TEMP_SERIES` rows from `(minute, city, value)` tuples."""
    return [(at(minute), at(minute + 1), city, value) for minute, city, value in rows]


def temp_series(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, schemas.TEMP_SERIES, make_temp_rows(rows))
