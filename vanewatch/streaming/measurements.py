"""Jobs that deduplicate and reconcile measurements. A measurement is the provider's reading for one location and time.

Duplicates and matching records can arrive arbitrarily late, so these jobs have no watermark and keep one small state
row per measurement. Both are aggregations, so duplicates are partially aggregated in each task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch import schemas
from vanewatch.operators.observations import MEASUREMENT_KEY, extract_measurements
from vanewatch.operators.responses import HTTP_OK
from vanewatch.sources.batch_tables import BatchLog, KeyedLog
from vanewatch.sources.messages import MessageStore
from vanewatch.sources.sinks import Sink
from vanewatch.sources.tables import read_file_stream
from vanewatch.streaming.runner import run_streams


def pass_first_copies(
    spark: SparkSession,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Deduplicate measurements, appending the first message for each by delivery number, event time and message ID.

    `dropDuplicates` would keep an arbitrary row, and duplicates can differ in their non-key columns.
    """
    measurements_df = extract_measurements(
        source.stream(spark), ("city", "temperature_c")
    )
    # In a stream, current_timestamp() is the micro-batch start time and stays the same when the batch is retried.
    timestamped_df = measurements_df.withColumn("batch_time", F.current_timestamp())
    deduplicated_df = timestamped_df.groupBy(*MEASUREMENT_KEY).agg(
        F.min(
            F.struct("delivery_no", "message_ts", "message_id", "city", "temperature_c")
        ).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    new_df = (
        deduplicated_df.where("is_new")
        .select(*MEASUREMENT_KEY, "first.*")
        .drop("delivery_no")
    )
    writer = new_df.writeStream.outputMode("update").foreachBatch(
        BatchLog(spark, target, schemas.MEASUREMENTS).append
    )
    run_streams(spark, {"first_copies": Sink(writer, target)}, progress, every)


def read_first_copies(spark: SparkSession, target: str) -> DataFrame:
    """Read the deduplicated measurements written by `pass_first_copies`."""
    return BatchLog(spark, target, schemas.MEASUREMENTS).read()


def track_publishing(
    spark: SparkSession,
    responses: str,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Maintain a ledger of publish counts per fetched measurement, updated whenever either stream has new data.

    The two streams are unioned and aggregated. A stream-stream join would keep every row of both in state and fan out
    on duplicate measurements.
    """
    ok_responses_df = read_file_stream(
        spark, responses, schemas.RESPONSES, file_format
    ).where(F.col("status_code") == HTTP_OK)
    fetched_df = extract_measurements(ok_responses_df, source="body").select(
        *MEASUREMENT_KEY, "polled_at"
    )
    published_df = extract_measurements(source.stream(spark)).select(
        *MEASUREMENT_KEY, "message_ts"
    )
    ledger_df = (
        fetched_df.unionByName(published_df, allowMissingColumns=True)
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            F.count("polled_at").alias("fetched"),
            F.min("polled_at").alias("first_polled_at"),
            F.count("message_ts").alias("published"),
            F.min("message_ts").alias("first_message_ts"),
        )
        .where(F.col("fetched") > 0)
    )
    writer = ledger_df.writeStream.outputMode("update").foreachBatch(
        _get_publish_ledger(spark, target).append
    )
    run_streams(spark, {"ledger": Sink(writer, target)}, progress, every)


def read_publish_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Read the current state of the `track_publishing` ledger, flagging measurements not yet published as `lost`."""
    return (
        _get_publish_ledger(spark, target)
        .read()
        .withColumn("lost", F.col("published") == 0)
    )


def _get_publish_ledger(spark: SparkSession, target: str) -> KeyedLog:
    return KeyedLog(spark, target, schemas.PUBLISH_LEDGER, MEASUREMENT_KEY)
