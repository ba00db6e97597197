"""Maintenance jobs for the stored time series."""

from pyspark.sql import DataFrame, SparkSession

from vanewatch import schemas
from vanewatch.functions.clock import utc_date
from vanewatch.operators.series import deduplicate, downsample
from vanewatch.operators.spellings import merge_spellings
from vanewatch.operators.traffic import (
    estimate_active_cities,
    merge_sketches,
    build_minute_sketches,
)
from vanewatch.sources.files import Location
from vanewatch.sources.messages import MessageStore
from vanewatch.sources.serving import TEMP_SERIES, ServingStore
from vanewatch.sources.tables import (
    create_table,
    read_files,
    read_partitions,
    overwrite_partitions,
)
from vanewatch.sources.workspace import materialize_to_temp_table


def write_deduplicated(
    spark: SparkSession, serving: ServingStore, target: str
) -> DataFrame:
    """Write the deduplicated temperature series to a new table, and return it."""
    return create_table(deduplicate(serving.read(spark, TEMP_SERIES)), target)


def write_downsampled(
    spark: SparkSession, serving: ServingStore, target: str, recent_hours: int = 2
) -> DataFrame:
    """Write the temperature series to a new table with older minute rows rolled up to hours, and return it."""
    return create_table(
        downsample(serving.read(spark, TEMP_SERIES), recent_hours), target
    )


def write_respelt(
    spark: SparkSession, serving: ServingStore, roster: str, target: str
) -> DataFrame:
    """Write the temperature series to a new table with city names normalised to the roster's, and return it."""
    merged_df = merge_spellings(
        serving.read(spark, TEMP_SERIES), read_files(spark, roster, schemas.ROSTER)
    )
    return create_table(merged_df, target)


def count_active_cities(
    spark: SparkSession, source: MessageStore, sketches: str
) -> DataFrame:
    """Store a cardinality sketch of each minute's cities, and estimate distinct cities from all stored sketches.

    New sketches are merged into the stored ones, so minutes whose messages have since expired still count.
    """
    sketches_df = build_minute_sketches(source.read(spark)).withColumn(
        "minute_date", utc_date("minute_start")
    )
    if Location(spark, sketches).exists():
        new_sketches_df = materialize_to_temp_table(sketches_df)
        sketches_df = merge_sketches(
            new_sketches_df.unionByName(
                read_partitions(sketches, "minute_date", touched_by=new_sketches_df)
            )
        )
    return estimate_active_cities(
        overwrite_partitions(sketches_df, sketches, "minute_date")
    )
