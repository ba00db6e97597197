"""Two-stage Bloom filtering to find hashes that may occur more than once in a table.

The filter of *seen* hashes grows with the table and is never collected to the driver. It is partitioned into ranges,
uses one hash function and is so sparse that tasks emit only the cells they hit, four bytes each and at most twice per
cell. A hot key that fills a third of the table therefore costs no more than a single duplicate pair. Each range's
reducer inserts the cells hit more than once into its partition of the dense filter of *duplicate* hashes. Only the
dense filter is broadcast, and its size depends only on the number of duplicated hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vanewatch.llm.ragged import Ragged, run_start_mask
from vanewatch.llm.tasks import (
    Batches,
    chunk_by_size,
    make_arrow_udf,
    map_batches,
    choose_num_partitions,
)

# A range has 2**32 cells, so at most about 1 in 500 of its unique rows collides with another.
_FEWEST_RANGE_ROWS = 10_000
_MOST_RANGE_ROWS = 8_000_000
_ROWS_PER_BATCH = 500_000

# Odd multipliers, one per hash function of the dense filter.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93],
    np.uint64,
)


@dataclass(frozen=True)
class BloomFilterSize:
    """Sizing for the dense filter. At 16 bits per duplicated value, the false positive rate is about 1 in 400.

    The filter is broadcast, so it is capped at `most_bytes`. Exceeding its capacity only adds false positives.
    """

    bits_per_value: int = 16
    most_bytes: int = 256 * 1024 * 1024


def build_duplicate_prefilter(
    df: DataFrame, key: Column, size: BloomFilterSize = BloomFilterSize()
) -> Column:
    """Scan `df` eagerly and return a predicate for a second pass that is true wherever the 64-bit `key` is duplicated.

    The predicate may have false positives, but no false negatives.
    """
    spark, row_count = df.sparkSession, df.count()
    ranges = max(
        choose_num_partitions(spark, row_count, _FEWEST_RANGE_ROWS),
        -(-row_count // _MOST_RANGE_ROWS),
    )

    def build_range_filter(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells = np.sort(
            np.concatenate(
                [
                    batch["cells"].flatten().to_numpy().view(np.uint32)
                    for batch in batches
                ]
            )
        )
        bits = _build_bloom_filter(
            np.unique(cells[~run_start_mask(cells)]),
            size.bits_per_value,
            size.most_bytes // ranges,
        )
        yield pa.record_batch({"range": [key[0].as_py()], "bits": [bits.tobytes()]})

    hits_df = map_batches(
        df.select(key.alias("key")),
        partial(_count_cell_hits, ranges),
        "range long, cells array<int>",
    )
    bits_by_range = dict(
        hits_df.groupBy("range")
        .applyInArrow(build_range_filter, "range long, bits binary")
        .collect()
    )
    filters = [bits_by_range.get(range_id, bytes(1)) for range_id in range(ranges)]
    filters_bc = spark.sparkContext.broadcast(
        Ragged.from_bytes(pa.array(filters, pa.large_binary()))
    )
    return make_arrow_udf(
        spark,
        lambda keys: pa.array(_might_contain(filters_bc.value, keys.to_numpy())),
        "boolean",
    )(key)


def _cells(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's range id and its cell index within that range."""
    return (keys >> 32) % ranges, keys & 0xFFFFFFFF


def _count_cell_hits(ranges: int, batches: Batches) -> Batches:
    for chunk in chunk_by_size(batches, len, _ROWS_PER_BATCH):
        range_ids, cells = _cells(
            np.concatenate([batch["key"].to_numpy() for batch in chunk]), ranges
        )
        packed_cells, counts = np.unique(range_ids << 32 | cells, return_counts=True)
        range_ids, cells = _cells(
            np.repeat(packed_cells, np.minimum(counts, 2)), ranges
        )
        starts = np.flatnonzero(run_start_mask(range_ids))
        cells_by_range = Ragged(cells.astype(np.int32), np.append(starts, len(cells)))
        yield pa.record_batch(
            {"range": range_ids[starts], "cells": cells_by_range.to_arrow()}
        )


def _bit_positions(cells: np.ndarray, filter_bytes: np.ndarray | int) -> np.ndarray:
    """Return the filter bit positions, with one row per hash function and one column per cell."""
    return (
        _HASH_MULTIPLIERS[:, None] * cells.astype(np.uint64) >> np.uint64(32)
    ).astype(np.int64) % (8 * filter_bytes)


def _build_bloom_filter(
    cells: np.ndarray, bits_per_value: int, max_bytes: int
) -> np.ndarray:
    bitmap = np.zeros(
        max(1, min(len(cells) * bits_per_value // 8, max_bytes)), np.uint8
    )
    positions = _bit_positions(cells, len(bitmap))
    np.bitwise_or.at(bitmap, positions >> 3, (1 << (positions & 7)).astype(np.uint8))
    return bitmap


def _might_contain(filters: Ragged, keys: np.ndarray) -> np.ndarray:
    range_ids, cells = _cells(keys, len(filters))
    positions = _bit_positions(cells, filters.lengths[range_ids])
    return (
        filters.values[filters.offsets[range_ids] + (positions >> 3)] >> (positions & 7)
        & 1
    ).all(axis=0)
