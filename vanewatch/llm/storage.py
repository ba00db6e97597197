"""Storage for binary files written directly by Spark tasks, in formats that Spark has no writer for.

A file is renamed to its final name only once it is complete, and that name includes a content hash, so task retries
are idempotent. The directory's `manifest`, a table committed by Spark, is the authoritative list of output files.
"""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from vanewatch.llm.tasks import choose_num_partitions
from vanewatch.sources.files import Location
from vanewatch.sources.tables import create_table, read_files


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified URI.

    Raises `FileExistsError` if `path` is a file or a non-empty directory.
    """
    folder = Location(spark, path)
    if folder.is_file() or folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    return folder.qualified()


def commit_manifest(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Run the tasks that write the files and commit their output rows as the manifest table."""
    return create_table(manifest_df, posixpath.join(folder, "manifest"))


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest and repartition it so that the listed files are read in parallel."""
    manifest_df = read_files(spark, posixpath.join(folder, "manifest"), schema)
    return manifest_df.repartition(
        choose_num_partitions(spark, manifest_df.count(), rows_each=1)
    )


def write_file(folder: str, name: str, content: bytes | memoryview | pa.Buffer) -> None:
    """Write a file from a task, using a temporary name until it is complete."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = posixpath.join(path, f".{name}.{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, posixpath.join(path, name))


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads from a task."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(posixpath.join(path, name))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
