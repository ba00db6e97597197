"""Joins and aggregations for skewed data, where one key may account for a large share of all rows.

Sizes are measured, never assumed. The thresholds in `session` select the execution plan and never affect results.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from vanewatch.session import BROADCAST_BYTES, GROUP_ROWS
from vanewatch.sources.workspace import checkpoint_eagerly, materialize_to_temp_table

# Maximum number of hot keys to track. Any other key accounts for less than 1 / BUSIEST_KEYS of the rows.
BUSIEST_KEYS = 10_000

_WORD = 8


class LookupTable:
    """A table with few rows per key, computed and sized once, for joining to large tables.

    Up to `BROADCAST_BYTES` it is broadcast, so the large side is never shuffled. Above that both sides are shuffled,
    and the large side's hot keys are salted into buckets of about `GROUP_ROWS` rows. Callers that can guarantee the
    table is small for any input can pass that upper bound as `most_bytes` to skip size estimation.
    """

    def __init__(self, table: DataFrame, most_bytes: float = math.inf):
        broadcast_threshold = BROADCAST_BYTES.of(table.sparkSession)
        if most_bytes > broadcast_threshold:
            table = checkpoint_eagerly(table)
            most_bytes = (
                table.agg(
                    F.sum(_estimate_size_bytes(F.struct(*table.columns), table.schema))
                ).first()[0]
                or 0
            )
        self.table = table
        self._is_broadcast = most_bytes <= broadcast_threshold

    def attach(
        self, df: DataFrame, keys: list[str], spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join the lookup table to `df`. `spread_by` is the column of `df` to salt on and should vary within a key."""
        if self._is_broadcast:
            return df.join(F.broadcast(self.table), keys, how)

        rows_per_bucket = GROUP_ROWS.of(df.sparkSession)
        hot_keys = F.broadcast(
            checkpoint_eagerly(_find_hot_keys(df, keys, rows_per_bucket))
        )
        num_buckets = F.coalesce(F.ceil(F.col("_rows") / rows_per_bucket), F.lit(1))
        replicated = self.table.join(hot_keys, keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        # Rows with a null join key never match, so they can go to any partition.
        salt_hash = F.xxhash64(spread_by)
        has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
        salt = F.when(has_null_key, salt_hash).otherwise(F.pmod(salt_hash, num_buckets))
        salted = df.join(hot_keys, keys, "left").withColumn("_salt", salt)
        return (
            salted.drop("_rows")
            .join(replicated.drop("_rows").hint("merge"), [*keys, "_salt"], how)
            .drop("_salt")
        )


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, but without shuffling a whole group to one task.

    `df` is read twice. Its `key` must not be null.
    """
    aggregated = df.groupBy(key).agg(
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()]
    )
    return LookupTable(aggregated).attach(df, [key], spread_by)


def split_large_groups(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and oversized groups (None if there are none). No group is in both.

    `df` is computed once. Its `key` must not be null. If the number of hot keys reaches `BUSIEST_KEYS`, every group is
    treated as large.
    """
    df = materialize_to_temp_table(df)
    hot_keys = [
        row[key]
        for row in _find_hot_keys(df, [key], GROUP_ROWS.of(df.sparkSession)).collect()
    ]
    if not hot_keys:
        return df, None
    is_large = (
        F.col(key).isin(hot_keys) if len(hot_keys) < BUSIEST_KEYS else F.lit(True)
    )
    return df.where(~is_large), df.where(is_large)


def _find_hot_keys(df: DataFrame, keys: list[str], row_threshold: int) -> DataFrame:
    hot_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > row_threshold)
    )
    return hot_keys.orderBy(F.desc("_rows")).limit(BUSIEST_KEYS)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a broadcast table: one word, plus any variable-length or nested content."""
    word_size = F.lit(_WORD).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return word_size + F.coalesce(F.octet_length(value), F.lit(0))
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                start=word_size,
            )
        case ArrayType(elementType=element_type):
            return F.coalesce(
                F.aggregate(
                    value,
                    word_size,
                    lambda acc, x: acc + _estimate_size_bytes(x, element_type),
                ),
                word_size,
            )
    return word_size
