"""Day-partitioned tables built incrementally from partitions of the JSON archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vanewatch.operators.observations import (
    object_partition_date,
    object_partition_path,
)
from vanewatch.operators.skew import LookupTable
from vanewatch.sources.files import Location
from vanewatch.sources.tables import read_files, overwrite_partitions, write_table

Day = date | None

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ArchivePartitions:
    """The archive partitions that contain the given objects, and their partition dates."""

    def __init__(self, objects: DataFrame):
        self._folders = LookupTable(
            objects.select(
                object_partition_path().alias("_folder"),
                object_partition_date().alias("day"),
            ).distinct()
        )
        self.days: set[Day] = {
            row.day for row in self._folders.table.select("day").distinct().collect()
        }

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `object_key` is outside these partitions."""
        keyed_df = df.withColumn("_folder", object_partition_path())
        return self._folders.attach(
            keyed_df, ["_folder"], spread_by="object_key", how="left_anti"
        ).drop("_folder")


class DayPartitionedTable:
    """A table partitioned by a date column, where `object_key` identifies each row's source object.

    An archive partition can contain objects from other days, so a day is never blindly overwritten: only rows from the
    same archive partitions are replaced. Marker files track lineage from archive days to table days, so that a run
    reads and writes only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._column = partition_column

    def replace(self, partitions: ArchivePartitions, df: DataFrame) -> set[Day]:
        """Replace all rows sourced from `partitions` with `df`. Return the days that may have changed."""
        lineage = df.select(object_partition_date(), self._column).distinct().collect()
        lineage_dir = self._root / "_fed_by"
        lineage_dir.make_folder()
        for archive_day, day in lineage:
            (
                lineage_dir
                / _format_partition_value(archive_day)
                / _format_partition_value(day)
            ).touch()
        days = {
            _parse_partition_value(name)
            for archive_day in partitions.days
            for name in lineage_dir.names(f"{_format_partition_value(archive_day)}/*")
        }

        retained_df = partitions.others(self.read(df, days))
        non_empty_days = {day for _, day in lineage} | {
            day for day, in retained_df.select(self._column).distinct().collect()
        }
        self.replace_days(retained_df.unionByName(df), emptied=days - non_empty_days)
        return days

    def replace_days(self, df: DataFrame, emptied: set[Day]) -> None:
        """Overwrite the partitions present in `df` and truncate those listed in `emptied`."""
        overwrite_partitions(df, self._root.uri, self._column)
        for day in emptied:
            write_table(
                df.drop(self._column).limit(0), self._folder(day).uri, "overwrite"
            )

    def read(self, like: DataFrame, days: set[Day] | None = None) -> DataFrame:
        """Read the partitions for `days` (all by default) using the schema of `like`."""
        if days is None:
            return read_files(self._spark, self._root.uri, like.schema)
        paths = [
            partition_dir.uri
            for partition_dir in map(self._folder, days)
            if partition_dir.exists()
        ]
        if not paths:
            return like.limit(0)
        reader = self._spark.read.schema(like.schema).option("basePath", self._root.uri)
        return reader.parquet(*paths).select(like.columns)

    def _folder(self, day: Day) -> Location:
        return self._root / f"{self._column}={_format_partition_value(day)}"


def _format_partition_value(day: Day) -> str:
    return day.isoformat() if day else _NULL_PARTITION


def _parse_partition_value(value: str) -> Day:
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
