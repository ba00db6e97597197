"""Build the capture index for a folder of WARC files with a distributed external merge sort.

Each task reads its files and sorts their captures into runs, which are materialised. Splitters from a uniform sample of
the runs partition the sort order into ranges of bounded size. A splitter can fall between captures of the same URL, so
a heavily captured URL is spread across tasks. Each range merges its slice of every run with a loser tree, and one row
of offsets per range converts its local row numbers into global ones.
"""

from bisect import bisect_right
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vanewatch.llm import loser_tree, storage
from vanewatch.llm.ragged import lengths_to_offsets, run_start_mask
from vanewatch.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    choose_num_partitions,
)
from vanewatch.llm.warc import CAPTURE_SCHEMA, MANIFEST_SCHEMA, iter_captures
from vanewatch.llm.warc_format import to_surt_key
from vanewatch.operators.numbering import add_row_numbers
from vanewatch.sources.files import Location
from vanewatch.sources.workspace import materialize_to_temp_table

_ENTRY_SCHEMA = pa.schema(
    [*CAPTURE_SCHEMA, ("url_key", pa.string()), ("sort_key", pa.string())]
)
_RUN_SCHEMA = pa.schema({"run": pa.list_(pa.struct(_ENTRY_SCHEMA))})
_SLICE_SCHEMA = _RUN_SCHEMA.append(pa.field("range", pa.int64()))
_MERGED_SCHEMA = pa.schema(
    [
        *_ENTRY_SCHEMA,
        *((name, pa.int64()) for name in ("range", "position", "capture_no")),
    ]
)

_SAMPLES_PER_RANGE = 32
_MIN_RANGE_ROWS = 1_000


def build_capture_index(
    spark: SparkSession, folder: str, run_rows: int = 20_000, range_rows: int = 200_000
) -> DataFrame:
    """Index the WARC files in `folder`. Return the `CAPTURE_SCHEMA` columns, `url_key`, `position` and `capture_no`.

    `position` is the 1-based global row number, ordered by URL key, date and page id (nulls first). `capture_no` is
    the row number within a URL key. A task holds `run_rows` captures in memory when sorting and about `range_rows`
    when merging; neither setting affects the result.
    """
    folder = Location(spark, folder).qualified()
    manifest_df = storage.read_manifest(spark, folder, MANIFEST_SCHEMA)
    num_captures = manifest_df.agg(F.sum("records")).first()[0] or 0
    num_ranges = max(
        -(-num_captures // range_rows),
        choose_num_partitions(spark, num_captures, _MIN_RANGE_ROWS),
    )

    runs_df = materialize_to_temp_table(
        map_batches(
            manifest_df,
            partial(_build_sorted_runs, folder, run_rows),
            from_arrow_schema(_RUN_SCHEMA),
        )
    )
    splitters = spark.sparkContext.broadcast(
        _sample_range_boundaries(runs_df, num_captures, num_ranges)
    )
    slices_df = map_batches(
        runs_df,
        partial(_split_runs_by_range, splitters),
        from_arrow_schema(_SLICE_SCHEMA),
    )
    merged_df = materialize_to_temp_table(
        slices_df.groupBy("range")
        .applyInArrow(_merge_range, from_arrow_schema(_MERGED_SCHEMA))
        .drop("sort_key")
    )

    # Like the splitters, the offsets have one small row per range, so they are safe to broadcast.
    offsets_df = F.broadcast(_compute_range_offsets(merged_df))
    is_first_url_in_range = F.col("capture_no") == F.col("position")
    row_numbers = {
        "position": F.col("position") + F.col("captures_before"),
        "capture_no": F.col("capture_no")
        + F.when(is_first_url_in_range, F.col("same_url_before")).otherwise(0),
    }
    return (
        merged_df.join(offsets_df, "range")
        .withColumns(row_numbers)
        .select(*CAPTURE_SCHEMA.names, "url_key", *row_numbers)
    )


def _build_sorted_runs(folder: str, run_rows: int, batches: Batches) -> Batches:
    def to_index_entry(capture: dict) -> dict:
        # URL keys contain no characters at or below the space, so the joined string sorts like a tuple of its fields.
        url_key = to_surt_key(capture["url"])
        page_key = (
            "" if capture["page_id"] is None else f"{capture['page_id'] + 2**63:016x}"
        )
        sort_key = f"{url_key} {capture['date']} {page_key} {capture['file'][:8]}{capture['offset']:010x}"
        return capture | {"url_key": url_key, "sort_key": sort_key, "payload": None}

    for filename in (
        filename for batch in batches for filename in batch["file"].to_pylist()
    ):
        for run in chunk_by_size(
            map(to_index_entry, iter_captures(folder, filename)), lambda _: 1, run_rows
        ):
            yield pa.record_batch(
                {"run": [sorted(run, key=lambda entry: entry["sort_key"])]},
                schema=_RUN_SCHEMA,
            )


def _sample_range_boundaries(
    runs_df: DataFrame, num_captures: int, num_ranges: int
) -> list[str]:
    if num_ranges == 1:
        return []
    keys_df = runs_df.select(F.explode("run.sort_key").alias("key"))
    sample_df, sample_size = add_row_numbers(
        keys_df.where(
            F.xxhash64("key") % max(1, num_captures // num_ranges // _SAMPLES_PER_RANGE)
            == 0
        ),
        "key",
    )
    return sorted(
        row.key
        for row in sample_df.where(
            F.col("position") % max(1, sample_size // num_ranges) == 0
        ).collect()
    )


def _split_runs_by_range(splitters: Broadcast, batches: Batches) -> Batches:
    for run in (run.values for batch in batches for run in batch["run"]):
        range_ids = np.array(
            [
                bisect_right(splitters.value, key)
                for key in run.field("sort_key").to_pylist()
            ]
        )
        starts = np.flatnonzero(run_start_mask(range_ids))
        slices = pa.ListArray.from_arrays(
            pa.array([*starts, len(run)], pa.int32()), run
        )
        yield pa.record_batch({"run": slices, "range": range_ids[starts]})


def _merge_range(slices: pa.Table) -> pa.Table:
    runs = slices["run"].combine_chunks()
    cursors = [
        count(start)
        for start in lengths_to_offsets(runs.value_lengths().to_numpy()).tolist()
    ]
    merge_order = loser_tree.merge_sorted_runs(
        [run.values.field("sort_key").to_pylist() for run in runs]
    )
    entries = runs.flatten().take(
        [next(cursors[run_index]) for _, run_index in merge_order]
    )

    indices = np.arange(len(entries))
    is_first_capture = run_start_mask(
        entries.field("url_key").to_numpy(zero_copy_only=False)
    )
    capture_no = indices - np.maximum.accumulate(indices * is_first_capture) + 1
    numbering_columns = [
        pa.repeat(slices["range"][0], len(indices)),
        indices + 1,
        capture_no,
    ]
    return pa.table([*entries.flatten(), *numbering_columns], schema=_MERGED_SCHEMA)


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """For each range, count the captures in earlier ranges and how many of those share its first URL key."""
    aggregates = (
        F.count("*"),
        F.min("url_key"),
        F.max(F.struct("url_key", "capture_no")),
    )
    offsets = []
    total = 0
    prev_key = None
    prev_count = 0
    for range_id, size, first_key, (last_key, last_count) in sorted(
        merged_df.groupBy("range").agg(*aggregates).collect()
    ):
        offsets.append((range_id, total, prev_count if first_key == prev_key else 0))
        total, prev_key, prev_count = (
            total + size,
            last_key,
            last_count + (prev_count if last_key == prev_key else 0),
        )
    columns = np.array(offsets, np.int64).reshape(-1, 3).T
    return merged_df.sparkSession.createDataFrame(
        pa.table(list(columns), ["range", "captures_before", "same_url_before"])
    )
