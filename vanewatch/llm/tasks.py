"""Helpers for running this package's code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import vanewatch
from vanewatch.llm.ragged import run_start_mask
from vanewatch.session import SHUFFLE_PARTITIONS
from vanewatch.sources.files import Location
from vanewatch.sources.workspace import Workspace

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")

# Bytes of text processed per slice. Intermediate arrays are roughly 20 times this size.
SLICE_BYTES = 4 * 1024 * 1024

_ARCHIVE_NAME = "vanewatch-tasks.zip"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def select_ids_and_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by the empty string."""
    return docs_df.select(F.col("doc_id").cast("long"), text_or_empty())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first shipping this package to the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to each slice of about `SLICE_BYTES`. It must return a dict of output columns by name."""
    return map_batches(
        df,
        lambda batches: (
            pa.record_batch(func(s)) for s in slice_batches(batches, sized_by)
        ),
        schema,
    )


def map_cogroups(
    build_df: DataFrame,
    stream_df: DataFrame,
    func: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Cogroup on the long column `place`, calling `func` with both sides' rows for each key present in both.

    The `build_df` rows for a key are buffered in memory and must be bounded in size. Unlike in Spark's cogroup, the
    `stream_df` rows are streamed.
    """

    def split_by_key_and_side(batches: Batches) -> Batches:
        for batch in batches:
            is_start = run_start_mask(batch["place"].to_numpy()) | run_start_mask(
                batch["visits"].to_numpy()
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([*np.flatnonzero(is_start), len(batch)])
            )

    def process_partition(batches: Batches) -> Batches:
        for _, key_batches in groupby(
            split_by_key_and_side(batches), lambda batch: batch["place"][0]
        ):
            build_batch = None
            for is_stream_side, side_batches in groupby(
                key_batches, lambda batch: batch["visits"][0].as_py()
            ):
                if not is_stream_side:
                    build_batch = pa.concat_batches(list(side_batches))
                elif build_batch is not None:
                    yield from func(build_batch, side_batches)

    union_df = build_df.withColumn("visits", F.lit(0)).unionByName(
        stream_df.withColumn("visits", F.lit(1)), True
    )
    return map_batches(
        union_df.repartition("place").sortWithinPartitions("place", "visits"),
        process_partition,
        schema,
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable:
    """Create a single-column Arrow UDF that applies `func` one slice at a time."""
    _ship_package(spark)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch[0])
                for batch in slice_batches(
                    [pa.record_batch({"value": values})], "value"
                )
            ]
        )

    return F.arrow_udf(process_batch, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str, target_size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with at most `target_size` bytes or list items in column `sized_by`, plus one row."""
    for batch in batches:
        for start, end in chunk_ranges(_value_lengths(batch[sized_by]), target_size):
            yield batch[start:end]
            # Arrow's memory pool would otherwise retain the memory freed by this slice, so NumPy could not reuse it.
            pa.default_memory_pool().release_unused()


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive `(start, end)` ranges of items whose sizes total at most `target_size`, plus one item."""
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes, dtype=np.int64) - sizes) // target_size)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def chunk_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each chunk once its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        if (chunk_size := chunk_size + size_of(item)) >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def align_batches_to_groups(batches: Batches, key_col: str) -> Batches:
    """Rebatch input sorted by the numeric `key_col` so that no group spans batches. Groups must be bounded in size."""
    pending = []
    for batch in batches:
        keys = batch[key_col].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def choose_num_partitions(spark: SparkSession, num_rows: int, rows_each: int) -> int:
    """Return `ceil(num_rows / rows_each)`, clamped between 1 and the session's shuffle partition count."""
    return max(
        1, min(-(-num_rows // rows_each), int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def _value_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(values.type):
        return np.full(len(values), values.type.byte_width)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so it need not be installed on them."""
    sc = spark.sparkContext
    if not any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        archive = Location(spark, Workspace(spark, "code") / _ARCHIVE_NAME)
        archive.write_bytes(_build_package_archive())
        sc.addPyFile(archive.qualified())


@cache
def _build_package_archive() -> bytes:
    package_dir = Path(vanewatch.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
