"""Tables with one row per city, upserted from the message stream.

Each micro-batch is reduced to one row per city and merged into a `VersionedTable`. Earlier input is never reprocessed,
and there is no watermark, so late messages are still processed.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch import schemas
from vanewatch.operators.observations import (
    flatten_observations,
    get_latest_message_per_city,
    parse_timed_readings,
)
from vanewatch.sources.archives import read_parquet_archive
from vanewatch.sources.batch_tables import VersionedTable
from vanewatch.sources.messages import MessageStore
from vanewatch.sources.sinks import Sink
from vanewatch.streaming.runner import run_streams


def track_current_conditions(
    spark: SparkSession,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Upsert each city's latest observation with a non-null temperature. Late data never overwrites a newer row."""
    table = VersionedTable(spark, target, schemas.CURRENT_CONDITIONS)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.revise(
            batch_id,
            lambda current_df: get_latest_message_per_city(
                batch_df.unionByName(current_df)
            ),
        )

    observations_df = flatten_observations(
        source.stream(spark), keep=["message_id", "message_ts"]
    )
    valid_df = observations_df.dropna(subset=["city", "temperature_c"])
    run_streams(
        spark,
        {"current_conditions": Sink(valid_df.writeStream.foreachBatch(upsert), target)},
        progress,
        every,
    )


def read_current_conditions(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by `track_current_conditions`."""
    return VersionedTable(spark, target, schemas.CURRENT_CONDITIONS).read()


def track_city_averages(
    spark: SparkSession,
    archive: str,
    source: MessageStore,
    target: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Maintain all-time city averages: bootstrap from the Parquet archive, then merge in each micro-batch."""
    table = VersionedTable(spark, target, schemas.CITY_TOTALS)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        # Version 0 is the initial load from the archive, so micro-batch versions start at 1.
        table.revise(
            batch_id + 1,
            lambda current_df: _merge_city_totals(
                _aggregate_city_totals(batch_df).unionByName(current_df)
            ),
        )

    sink_name = "city_averages"
    sink = Sink(
        parse_timed_readings(source.stream(spark)).writeStream.foreachBatch(upsert),
        target,
    )
    if not table.exists():
        sink.claim(spark, posixpath.join(progress, sink_name))
        table.replace(_aggregate_city_totals(read_parquet_archive(spark, archive)))
    run_streams(spark, {sink_name: sink}, progress, every)


def read_city_averages(spark: SparkSession, target: str) -> DataFrame:
    """Return city averages from the latest snapshot of the totals maintained by `track_city_averages`."""
    totals_df = VersionedTable(spark, target, schemas.CITY_TOTALS).read()
    return totals_df.withColumn(
        "avg_temp_c", F.try_divide("temp_sum_c", "temperatures")
    ).drop("temp_sum_c")


def _aggregate_city_totals(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy("city").agg(
        F.count("*").alias("observations"),
        F.count("temperature_c").alias("temperatures"),
        F.sum("temperature_c").alias("temp_sum_c"),
    )


def _merge_city_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("city").agg(
        *[F.sum(name).alias(name) for name in totals_df.columns if name != "city"]
    )
