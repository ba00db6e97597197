"""Raw message stores backed by a Kafka topic or a directory. Both read and write rows of `schemas.MESSAGES`."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch import schemas
from vanewatch.sources.files import Location
from vanewatch.sources.sinks import Sink, is_streaming_sink_path, parquet_sink
from vanewatch.sources.tables import (
    read_files,
    read_file_stream,
    get_table_path,
    write_table,
)

# Kafka headers for the message ID and the event time in microseconds, both encoded as decimal strings.
_ID_HEADER = "message_id"
_TIME_HEADER = "message_ts"

# Records without an ID header get a fallback ID with the offset in the low bits and the partition in the high bits.
_OFFSET_BITS = 48

_ADDITIONS_DIR = "additions"


@dataclass(frozen=True)
class MessageFolder:
    """Messages stored as Parquet files.

    `options` are passed through to the file stream, e.g. `maxFilesPerTrigger` to process a backlog incrementally.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        return read_files(spark, self.path, schemas.MESSAGES)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as they arrive, starting with the existing files."""
        return read_file_stream(spark, self.path, schemas.MESSAGES, **self.options)

    def from_earliest(self) -> "MessageFolder":
        """Return this store unchanged, since a file stream always starts from the beginning."""
        return self

    def sink(self, messages_df: DataFrame) -> Sink:
        """Return an exactly-once sink for a stream of messages."""
        return parquet_sink(messages_df, self.path)

    def append(self, messages_df: DataFrame) -> None:
        """Append a batch of messages."""
        if is_streaming_sink_path(messages_df.sparkSession, self.path):
            raise ValueError(
                f"{self.path} belongs to a stream; name a folder for additions with ?{_ADDITIONS_DIR}=FOLDER"
            )
        write_table(messages_df, self.path, "append")


@dataclass(frozen=True)
class KafkaTopic:
    """Messages on a Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, e.g. `startingOffsets` or `maxOffsetsPerTrigger`.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        return records_as_messages(
            spark.read.load(**self._subscription() | {"startingOffsets": "earliest"})
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as they arrive. By the connector's default, a new consumer starts at the latest offsets."""
        return records_as_messages(spark.readStream.load(**self._subscription()))

    def from_earliest(self) -> "KafkaTopic":
        """Return a copy whose new consumers start at the earliest offsets, unless `options` set a starting position."""
        return replace(self, options={"startingOffsets": "earliest", **self.options})

    def sink(self, messages_df: DataFrame) -> Sink:
        """Return an at-least-once sink for a stream of messages."""
        writer = messages_as_records(messages_df).writeStream
        return Sink(
            writer.format("kafka").options(topic=self.topic, **self._connection())
        )

    def append(self, messages_df: DataFrame) -> None:
        """Publish a batch of messages with at-least-once delivery."""
        messages_as_records(messages_df).write.format("kafka").options(
            topic=self.topic, **self._connection()
        ).save()

    def _subscription(self) -> dict[str, str]:
        return {
            "format": "kafka",
            "subscribe": self.topic,
            "includeHeaders": "true",
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class ExtendedFolder:
    """A folder that is read-only or belongs to a stream, and a second one that takes its `additions`, read as one."""

    original: MessageFolder
    additions: MessageFolder

    def read(self, spark: SparkSession) -> DataFrame:
        return self.original.read(spark).union(
            self._existing_additions(spark).read(spark)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.original.stream(spark).unionByName(
            self._existing_additions(spark).stream(spark)
        )

    def from_earliest(self) -> "ExtendedFolder":
        return self

    def sink(self, messages_df: DataFrame) -> Sink:
        return self.original.sink(messages_df)

    def append(self, messages_df: DataFrame) -> None:
        self.additions.append(messages_df)

    def _existing_additions(self, spark: SparkSession) -> MessageFolder:
        Location(spark, self.additions.path).make_folder()
        return self.additions


MessageStore = MessageFolder | ExtendedFolder | KafkaTopic


def open_messages(location: str) -> MessageStore:
    """Open a topic for `kafka://host:port[,host:port]/topic`, otherwise a directory.

    Either may end in `?option=value&...`. A directory with the option `additions=FOLDER` opens as an `ExtendedFolder`.
    """
    address, _, query = location.partition("?")
    parsed_url = urlsplit(address)
    options = dict(parse_qsl(query))
    if parsed_url.scheme != "kafka":
        additions_path = options.pop(_ADDITIONS_DIR, None)
        folder = MessageFolder(address, options)
        return (
            ExtendedFolder(folder, MessageFolder(additions_path, options))
            if additions_path
            else folder
        )
    topic = parsed_url.path.strip("/")
    if not parsed_url.netloc or not topic:
        raise ValueError("a topic is written kafka://host:port/topic")
    return KafkaTopic(parsed_url.netloc, topic, options)


def open_retained_messages(data_dir: str) -> MessageFolder:
    """Open the raw messages retained in a data directory."""
    return MessageFolder(get_table_path(data_dir, "raw_messages"))


def messages_as_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Records have no key, so a high-volume city cannot cause a hot partition."""

    def build_header(name: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )

    headers = F.array(
        build_header(_ID_HEADER, F.col("message_id")),
        build_header(_TIME_HEADER, F.unix_micros("message_ts")),
    )
    return messages_df.select(F.col("payload").alias("value"), headers.alias("headers"))


def records_as_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using partition, offset and record timestamp if headers are missing or invalid.

    Each read is treated as a single fetch, so its records share a delivery number and arrival time.
    """

    def parse_header(name: str) -> Column:
        last_header = F.try_element_at(
            F.filter("headers", lambda header: header["key"] == name), F.lit(-1)
        )
        return last_header["value"].cast("string").try_cast("long")

    fallback_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records_df.select(
        F.coalesce(parse_header(_ID_HEADER), fallback_id).alias("message_id"),
        F.lit(0).alias("delivery_no"),
        F.coalesce(F.timestamp_micros(parse_header(_TIME_HEADER)), "timestamp").alias(
            "message_ts"
        ),
        F.current_timestamp().alias("received_at"),
        F.col("value").alias("payload"),
    )
