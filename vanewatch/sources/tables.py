"""Batch and streaming I/O for file-based tables."""

import posixpath
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vanewatch import schemas
from vanewatch.session import default_settings
from vanewatch.sources.files import Location

# Spark's default timestamp encoding (INT96) has no usable statistics, so time filters could not skip row groups.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# By default, Spark silently skips files over a week older than the newest it has seen, e.g. in a restored backlog.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of `table_name` under `data_dir`."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` using its registered schema."""
    return read_files(
        spark, get_table_path(data_dir, table_name), schemas.TABLES[table_name]
    )


def read_files(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a file-based table with its columns, including partition columns, in schema order.

    For a table written by a stream, pass its root path: Spark then uses the sink's commit log and skips files left by
    failed tasks, which a glob or a subdirectory would pick up.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in struct_type.names]
    return (
        spark.read.format(file_format)
        .schema(struct_type)
        .load(path)
        .select(*quoted_names)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune the input instead of running tasks for it."""
    return spark.createDataFrame([], schema).limit(0)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a directory or a single file as a stream. By default, each micro-batch reads all unprocessed files.

    Files are read regardless of age. Set `maxFileAge` to let the stream evict old entries from its seen-files cache.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**_UNLIMITED_FILE_AGE_OPTIONS)
        .options(**options)
    )
    if not Location(spark, path).is_file():
        return reader.load(path)
    # The file stream source only accepts directories and globs.
    parent_dir, file_name = posixpath.split(path)
    return reader.load(posixpath.join(parent_dir, f"{{{file_name}}}"))


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: str | None = None,
    **options: str | int,
) -> None:
    """Write `df` as Parquet with `PARQUET_SETTINGS`. `mode` and `options` are passed to the `DataFrameWriter`."""
    with default_settings(df.sparkSession, PARQUET_SETTINGS):
        df.write.options(**options).parquet(path, mode=mode, partitionBy=partition_by)


def create_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if `path` already exists."""
    write_table(df, path)
    return read_files(df.sparkSession, path, df.schema)


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite an entire Parquet table and read it back. Raises if `path` contains unrelated files."""
    target = Location(df.sparkSession, path)
    allowed_prefixes = ("_", ".", f"{partition_by}=" if partition_by else "part-")
    if target.is_file() or not all(
        name.startswith(allowed_prefixes) for name in target.names("*")
    ):
        raise ValueError(
            f"{path} holds something other than an earlier result of this job"
        )
    write_table(df, path, "overwrite", partition_by, partitionOverwriteMode="static")
    return read_files(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in `df` and read the full table back.

    The rebalance hint coalesces a small partition into one file and splits a large one across many tasks.
    """
    write_table(
        df.hint("rebalance", partition_col),
        path,
        "overwrite",
        partition_col,
        partitionOverwriteMode="dynamic",
    )
    return read_files(df.sparkSession, path, df.schema)


def read_partitions(path: str, partition_col: str, touched_by: DataFrame) -> DataFrame:
    """Read the partitions that `touched_by` would be written to. The table must have the same schema."""
    partition_values = [
        row[partition_col]
        for row in touched_by.select(partition_col).distinct().collect()
    ]
    return read_files(touched_by.sparkSession, path, touched_by.schema).where(
        F.col(partition_col).isin(partition_values)
    )


def validate_no_nested_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if any two paths overlap, so that a job cannot overwrite its own input."""
    for path_a, path_b in combinations(paths, 2):
        if Location(spark, path_a).overlaps(Location(spark, path_b)):
            raise ValueError(
                f"{path_a} and {path_b} overlap; a job's inputs and outputs must be separate folders"
            )
