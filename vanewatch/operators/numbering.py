"""Distributed row numbering and range expansion for inputs of any size."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions.columns import array_literal
from vanewatch.sources.workspace import checkpoint_eagerly

# `monotonically_increasing_id` stores the per-partition row index in its low bits and the partition ID above them.
_ROW_BITS = 33

_MAX_ARRAY_LENGTH = 4_096


def add_row_numbers(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Add a 1-based `position` column following the given total order. Return the result and its row count.

    After a range sort, each partition numbers its own rows, offset by the sizes of the preceding partitions. The sort
    is checkpointed because its boundaries are sampled: sizes and row numbers must come from the same run.
    """
    sorted_df = checkpoint_eagerly(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = F.get(array_literal(offsets, "bigint"), partition_id)
    return (
        sorted_df.withColumn(
            "position", offset + F.col("_id") % (1 << _ROW_BITS) + 1
        ).drop("_id"),
        offsets[-1],
    )


def get_top_rows(
    df: DataFrame,
    limit: int,
    order_by: list[Column],
    shown_in: list[Column] | None = None,
) -> DataFrame:
    """Return the top `limit` rows by `order_by`, sorted and numbered as `position` by `shown_in` (default `order_by`).

    Each task keeps only its local top rows, and the unpartitioned window processes at most `limit` rows.
    """
    position = F.row_number().over(Window.orderBy(*(shown_in or order_by)))
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(position.alias("position"), *df.columns)
    )


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column, spread: bool = False
) -> DataFrame:
    """Repeat each row for every integer from `first` to `last` inclusive, stored in `output_col`.

    Ranges are exploded in bounded chunks, so their length is not limited by memory. Set `spread` to repartition the
    chunks first when a few input rows produce all of the output.
    """
    chunks = df.where(first <= last).withColumn(
        "_piece", F.explode(F.sequence(first, last, F.lit(_MAX_ARRAY_LENGTH)))
    )
    if spread:
        chunks = chunks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_piece"
        )
    chunk_start = F.col("_piece")
    chunk_values = F.sequence(
        chunk_start, F.least(chunk_start + (_MAX_ARRAY_LENGTH - 1), last)
    )
    return chunks.withColumn(output_col, F.explode(chunk_values)).drop("_piece")
