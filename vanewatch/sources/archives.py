"""Readers and writers for the observation archives: Parquet and date-partitioned JSON."""

import re
from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch import schemas
from vanewatch.sources.files import Location
from vanewatch.sources.sinks import Sink
from vanewatch.sources.tables import create_empty_df, read_files

Days = Sequence[date] | None

_DAY_PARTITION_PATTERN = re.compile(r"year=(\d+)/month=(\d+)/day=(\d+)/part-")


def read_parquet_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed rows of the Parquet archive."""
    return read_files(spark, path, schemas.OBSERVATIONS)


def json_archive_sink(observations_df: DataFrame, path: str) -> Sink:
    """Return an exactly-once sink that appends JSON Lines under `year=YYYY/month=MM/day=DD`, including null fields."""
    writer = observations_df.writeStream.format("json").partitionBy(
        "year", "month", "day"
    )
    return Sink(writer.options(path=path, ignoreNullFields="false"), path)


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed rows of the JSON archive. Filters on the date columns prune partitions."""
    return read_files(spark, path, schemas.STAMPED_OBSERVATIONS, "json")


def read_archive_objects(
    spark: SparkSession, path: str, layout: str = "table", days: Days = None
) -> DataFrame:
    """Read a JSON archive as unparsed rows of `schemas.ARCHIVE_OBJECTS`. `layout` is one of `OBJECT_LAYOUTS`.

    If `days` is given, only the partitions for those days are read.
    """
    folders = (
        None
        if days is None
        else [f"year={day.year:04}/month={day:%m}/day={day:%d}/" for day in days]
    )
    return OBJECT_LAYOUTS[layout](spark, path, folders)


def count_files_per_day(spark: SparkSession, path: str) -> Counter[date]:
    """Count the files `json_archive_sink` has committed for each day, without opening them."""
    # Fetch the paths as a single string, since `inputFiles` would make one JVM call per path.
    input_files = read_json_archive(spark, path)._jdf.inputFiles()
    joined_paths = spark._jvm.org.apache.hadoop.util.StringUtils.arrayToString(
        input_files
    )
    return Counter(
        date(*map(int, date_parts))
        for date_parts in _DAY_PARTITION_PATTERN.findall(joined_paths)
    )


def _read_objects_from_table(
    spark: SparkSession, path: str, folders: list[str] | None
) -> DataFrame:
    """Read a Parquet table of object keys and their JSON text."""
    return _filter_by_partitions(
        read_files(spark, path, schemas.ARCHIVE_OBJECTS), folders
    )


def _read_objects_from_json_lines(
    spark: SparkSession, path: str, folders: list[str] | None
) -> DataFrame:
    """Read the output of `json_archive_sink`. Malformed lines with no readable key fall back to their file path."""
    lines_df = spark.read.text(path)
    if folders is not None and "year" in lines_df.columns:
        date_cols = (F.col(name).cast("int") for name in ("year", "month", "day"))
        lines_df = lines_df.where(
            F.format_string("year=%04d/month=%02d/day=%02d/", *date_cols).isin(folders)
        )
        folders = None
    file_key = F.regexp_extract(
        F.col("_metadata.file_path"), r"year=[^/]*/month=[^/]*/day=[^/]*/[^/]*$", 0
    )
    object_key = F.coalesce(F.get_json_object("value", "$.object_key"), file_key)
    return _filter_by_partitions(
        lines_df.select(
            object_key.alias("object_key"), F.col("value").alias("json_text")
        ),
        folders,
    )


def _read_objects_from_files(
    spark: SparkSession, path: str, folders: list[str] | None
) -> DataFrame:
    """Read a directory tree with one object per file, keyed by its path starting at the year partition."""
    base_dir = Location(spark, path)
    root = re.sub(
        r"year=\d+/(month=\d+/(day=\d+/)?)?$",
        "",
        base_dir.qualified().rstrip("/") + "/",
    )
    paths = (
        [path]
        if folders is None
        else [
            (base_dir / folder).uri
            for folder in folders
            if (base_dir / folder).exists()
        ]
    )
    if not paths:
        return create_empty_df(spark, schemas.ARCHIVE_OBJECTS)
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter="*.json")
        .load(paths)
    )
    return files_df.select(
        F.substr("path", F.lit(len(root) + 1)).alias("object_key"),
        F.col("content").cast("string").alias("json_text"),
    )


def _filter_by_partitions(
    objects_df: DataFrame, folders: list[str] | None
) -> DataFrame:
    if not folders:
        return objects_df if folders is None else objects_df.limit(0)
    # The range predicate lets a Parquet scan skip row groups. "0" is the character after "/".
    key = F.col("object_key")
    in_range = (key >= min(folders)) & (key < max(folders)[:-1] + "0")
    return objects_df.where(in_range & key.substr(1, len(folders[0])).isin(folders))


OBJECT_LAYOUTS = {
    "table": _read_objects_from_table,
    "lines": _read_objects_from_json_lines,
    "files": _read_objects_from_files,
}
