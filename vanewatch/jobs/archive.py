"""Batch jobs over the archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.functions.clock import utc_date
from vanewatch.operators.climate import (
    compute_city_averages,
    summarize_daily_totals,
    compute_daily_totals,
)
from vanewatch.operators.observations import (
    OBSERVATION_FIELDS,
    object_partition_date,
    object_partition_path,
    parse_archive_objects,
)
from vanewatch.operators.quality import (
    CLEAN,
    QUARANTINE,
    build_quality_report,
    with_failed_checks,
)
from vanewatch.sources.archives import (
    Days,
    count_files_per_day,
    read_archive_objects,
    read_parquet_archive,
)
from vanewatch.sources.day_tables import DayPartitionedTable, ArchivePartitions
from vanewatch.sources.files import Location
from vanewatch.sources.tables import overwrite_table, validate_no_nested_paths
from vanewatch.sources.workspace import short_lived_tables, materialize_to_temp_table

_DAILY_TOTALS_PATH = "_totals/days"


def rebuild_snapshot(spark: SparkSession, archive: str, snapshot: str) -> DataFrame:
    """Overwrite the snapshot with each city's mean temperature from the Parquet archive, and return it."""
    validate_no_nested_paths(spark, archive, snapshot)
    return overwrite_table(
        compute_city_averages(read_parquet_archive(spark, archive)), snapshot
    )


def validate_archive(spark: SparkSession, archive: str, target: str) -> DataFrame:
    """Partition the Parquet archive into `outcome=clean` and `outcome=quarantine`, and return a per-city report.

    Quarantined rows list their `failed_checks`. The archive is scanned once; the report reads two output columns.
    """
    validate_no_nested_paths(spark, archive, target)
    outcome = F.when(F.size("failed_checks") == 0, CLEAN).otherwise(QUARANTINE)
    checked_df = with_failed_checks(read_parquet_archive(spark, archive)).withColumn(
        "outcome", outcome
    )
    return build_quality_report(
        overwrite_table(checked_df, target, partition_by="outcome")
    )


def compact_objects(
    spark: SparkSession,
    objects: str,
    target: str,
    quarantine: str,
    layout: str = "table",
    days: Days = None,
) -> DataFrame:
    """Compact small JSON objects into a typed Parquet table partitioned by day, and return it.

    Unparseable objects are quarantined with their key and raw text, by archive partition date. The input can be any
    set of complete archive partitions. In both outputs, a run replaces only the rows derived from those partitions.
    """
    validate_no_nested_paths(spark, objects, target, quarantine)
    is_parsed = F.col("event_time").isNotNull()
    target_table = DayPartitionedTable(spark, target, "event_date")
    parsed_df = parse_archive_objects(
        read_archive_objects(spark, objects, layout, days)
    )
    with short_lived_tables():
        # Materialize so both outputs share one parse, keeping the raw JSON only for quarantined rows.
        staged_df = materialize_to_temp_table(
            parsed_df.withColumn("json_text", F.when(~is_parsed, F.col("json_text")))
        )
        source_partitions = ArchivePartitions(staged_df)
        quarantine_df = staged_df.where(~is_parsed).select(
            "object_key", "json_text", object_partition_date().alias("filed_date")
        )
        DayPartitionedTable(spark, quarantine, "filed_date").replace(
            source_partitions, quarantine_df
        )
        readings_df = staged_df.where(is_parsed).select(
            "object_key",
            "event_time",
            utc_date("event_time").alias("event_date"),
            *OBSERVATION_FIELDS,
        )
        target_table.replace(source_partitions, readings_df)
        return target_table.read(like=readings_df)


def summarise_days(
    spark: SparkSession,
    objects: str,
    target: str,
    layout: str = "table",
    days: Days = None,
) -> DataFrame:
    """Write the daily weather summary per city, partitioned by day, and return the table.

    The input can be any set of complete archive partitions. Partial aggregates per archive partition are stored with
    the table, so a day's result is the same whether its readings were processed in one run or incrementally.
    """
    validate_no_nested_paths(spark, objects, target)
    root = Location(spark, target)
    if root.names("event_date=*") and not (root / _DAILY_TOTALS_PATH).exists():
        raise ValueError(
            f"{target} holds days without their totals, and cannot be added to; use a new folder"
        )
    parsed_df = parse_archive_objects(
        read_archive_objects(spark, objects, layout, days)
    )
    summary_table, totals_table = (
        DayPartitionedTable(spark, location.uri, "event_date")
        for location in (root, root / _DAILY_TOTALS_PATH)
    )
    with short_lived_tables():
        new_totals_df = materialize_to_temp_table(
            compute_daily_totals(
                parsed_df,
                F.concat(object_partition_path(), F.lit("/")).alias("object_key"),
            )
        )
        changed_days = totals_table.replace(
            ArchivePartitions(new_totals_df), new_totals_df.dropna(subset="event_date")
        )
        current_totals_df = totals_table.read(like=new_totals_df, days=changed_days)
        empty_days = changed_days - {
            day for day, in current_totals_df.select("event_date").distinct().collect()
        }
        summary_table.replace_days(
            summary_df := summarize_daily_totals(current_totals_df), empty_days
        )
    return summary_table.read(like=summary_df)


def summarise_new_days(spark: SparkSession, objects: str, target: str) -> DataFrame:
    """Run `summarise_days` on the days of a streamed JSON archive that have new files since the last run."""
    marker_dir = Location(spark, target) / "_summarised"
    markers_by_day = {
        day: f"{day}_{file_count}"
        for day, file_count in count_files_per_day(spark, objects).items()
    }
    existing_markers = {*marker_dir.names("*")}
    pending_days = [
        day for day, marker in markers_by_day.items() if marker not in existing_markers
    ]
    summary_df = summarise_days(spark, objects, target, "lines", pending_days)
    for day in pending_days:
        (marker_dir / markers_by_day[day]).touch()
    return summary_df
