"""Exact nearest-neighbour search on binary codes by multi-index hashing (Norouzi, Punjani and Fleet, TPAMI 2014).

Codes are split into m segments of about log2(n) bits, and each segment is the key of one hash table. A code less than
m * (r + 1) bits from a query is within r bits of it in some segment. The radius r therefore grows from 0, and a query
finishes as soon as its k-th verified distance is below that bound: no unseen code can be closer or tie.

Each table is partitioned into cells by key prefix. A query is routed only to the cells within its radius, where a task
probes the remaining bits. Query codes are deduplicated, and skewed cells are split into shards.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions.columns import array_literal
from vanewatch.llm.ragged import Ragged, find, run_start_mask
from vanewatch.llm.tasks import Batches, map_cogroups
from vanewatch.operators.skew import LookupTable
from vanewatch.sources.workspace import materialize_to_temp_table

_MATCH_SCHEMA = "code array<long>, vec_id long, distance int"
_PAIRS_PER_BATCH = 1_000_000


def sign_code(vector_col: str) -> Column:
    """Encode a vector as one bit per component, set if it is a positive number. A null or empty vector gives null."""

    def hex_digit(index: Column) -> Column:
        components = [F.get(vector_col, 4 * index + offset) for offset in range(4)]
        bits = [
            F.when((x > 0) & ~F.isnan(x), 8 >> offset).otherwise(0)
            for offset, x in enumerate(components)
        ]
        return F.hex(sum(bits))

    digits = F.transform(
        F.sequence(F.lit(0), F.shiftright(F.size(vector_col) + 7, 3) * 2 - 1), hex_digit
    )
    return F.when(F.size(vector_col) > 0, F.unhex(F.array_join(digits, "")))


def find_nearest_codes(
    queries: DataFrame, corpus: DataFrame, k: int = 10, cell_rows: int = 8_192
) -> DataFrame:
    """Return the `k` rows of `corpus(vec_id, code)` nearest to each row of `queries(query_id, code)`.

    The output columns are `query_id, rank, vec_id, distance`. Codes are binary, and shorter ones are right-padded with
    zero bits. Ties are broken by ascending `vec_id`, nulls first. A query that is also in the corpus matches itself,
    and duplicate rows match once per occurrence. Null codes are ignored on both sides. If the corpus has fewer than `k`
    rows, all are returned. `cell_rows` sets the target shard size and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    corpus = materialize_to_temp_table(
        corpus.select(F.col("vec_id").cast("long"), "code")
    )
    width = (
        corpus.select("code")
        .union(queries.select("code"))
        .agg(F.max(F.length("code")))
        .first()[0]
        or 1
    )
    has_code = F.col("code").isNotNull()
    padded = F.rpad(F.hex("code"), 2 * width, "0").alias("code")
    # Among rows with the same code, only the first k can appear in a result.
    corpus = materialize_to_temp_table(
        _top_k_per_code(corpus.where(has_code).select("vec_id", padded), k, "vec_id")
    )
    layout = _Layout.choose(8 * width, n_rows := corpus.count(), cell_rows)
    index = _MultiIndex(
        corpus.select("vec_id", layout.segments().alias("code")), layout, cell_rows
    )

    queries = materialize_to_temp_table(
        queries.where(has_code)
        .select("query_id", padded)
        .withColumn("code", layout.segments())
    )
    neighbours = LookupTable(
        index.search(queries.select("code").distinct(), min(k, n_rows))
    )
    return neighbours.attach(queries, ["code"], "query_id").select(
        "query_id", "rank", "vec_id", "distance"
    )


@dataclass(frozen=True)
class _Layout:
    """The bit width of each segment, and the number of prefix bits that select a cell."""

    widths: tuple[int, ...]
    prefix_bits: int

    @classmethod
    def choose(cls, bits: int, n_rows: int, cell_rows: int) -> "_Layout":
        n_digits = bits // 4
        digits_per_segment = min(8, max(1, round(math.log2(n_rows + 1) / 4)))
        n_segments = math.ceil(n_digits / digits_per_segment)
        widths = tuple(4 * ((n_digits + i) // n_segments) for i in range(n_segments))
        return cls(
            widths, min(min(widths), (max(n_rows - 1, 0) // cell_rows).bit_length())
        )

    def segments(self) -> Column:
        """Split the hexadecimal `code` column into an array of integer segments."""
        bounds = pairwise(np.cumsum([0, *self.widths]).tolist())
        hex_segments = [
            F.substring("code", start // 4 + 1, (end - start) // 4)
            for start, end in bounds
        ]
        return F.array(
            *[F.conv(segment, 16, 10).cast("long") for segment in hex_segments]
        )

    def by_cell(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `segment`, with the `prefix` that identifies its cell."""
        prefixes = [
            F.shiftright(F.col("code")[i], width - self.prefix_bits)
            for i, width in enumerate(self.widths)
        ]
        return df.select(
            "*", F.posexplode(F.array(*prefixes)).alias("segment", "prefix")
        )


class _MultiIndex:
    """The per-segment hash tables, stored as one row per shard of a cell."""

    def __init__(self, corpus: DataFrame, layout: _Layout, cell_rows: int):
        self._layout = layout
        entries = layout.by_cell(corpus)
        self._cells = LookupTable(
            entries.groupBy("segment", "prefix").agg(
                F.ceil(F.count("*") / cell_rows).alias("shares")
            )
        )
        with_shard_counts = self._cells.attach(entries, ["segment", "prefix"], "code")
        shards = with_shard_counts.groupBy(
            _shard_key(F.pmod(F.xxhash64("code"), F.col("shares")))
        )
        self._shares = materialize_to_temp_table(
            shards.agg(F.collect_list(F.struct("vec_id", "code")).alias("entries"))
        )

    def search(self, codes: DataFrame, k: int) -> DataFrame:
        """Return the top `k` matches per code, with the columns of `_MATCH_SCHEMA` plus `rank`.

        `codes` must be distinct, and the index must hold at least `k` rows.
        """
        n_segments = len(self._layout.widths)
        sentinel_distance = sum(self._layout.widths) + 1
        # Seed each query with k placeholder matches, which any real match outranks.
        placeholders = F.explode(F.array_repeat(F.lit(sentinel_distance), k)).alias(
            "distance"
        )
        top_k = codes.select(
            "code", F.lit(None).cast("long").alias("vec_id"), placeholders
        )
        pending = codes.withColumn("bound", F.lit(sentinel_distance))
        finished = []
        for radius in count():
            probe = partial(_probe_shard, self._layout, radius, k)
            matches = map_cogroups(
                self._shares, self._visits(pending, radius), probe, _MATCH_SCHEMA
            )
            ranked = _top_k_per_code(top_k.union(matches), k, "distance", "vec_id")
            ranked = materialize_to_temp_table(
                ranked.withColumn(
                    "bound", F.max("distance").over(Window.partitionBy("code"))
                )
            )
            is_finished = F.col("bound") < n_segments * (radius + 1)
            finished.append(ranked.where(is_finished).drop("bound"))
            top_k = ranked.where(~is_finished).select("code", "vec_id", "distance")
            pending = ranked.where(~is_finished & (F.col("rank") == 1)).select(
                "code", "bound"
            )
            if pending.isEmpty():
                return reduce(lambda acc, df: acc.union(df), finished)

    def _visits(self, pending: DataFrame, radius: int) -> DataFrame:
        """Route each pending query to the shards it must probe at this radius.

        A row first found at this radius in segment j differs by more than the radius in each of the j earlier segments,
        so segments that cannot yield a match within the query's `bound` are pruned.
        """
        layout = self._layout
        query_cells = layout.by_cell(pending).where(
            F.col("bound") >= len(layout.widths) * radius + F.col("segment")
        )
        masks = [
            mask
            for bits in range(radius + 1)
            for mask in _bit_masks(layout.prefix_bits, bits).tolist()
        ]
        probes = query_cells.withColumn(
            "flip", F.explode(array_literal(masks, "bigint"))
        )
        probes = probes.withColumn("prefix", F.col("prefix").bitwiseXOR(F.col("flip")))
        cells = self._cells.attach(probes, ["segment", "prefix"], "code")
        shards = cells.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
        )
        return shards.select(
            _shard_key(F.col("share")),
            "code",
            "bound",
            "segment",
            F.bit_count("flip").alias("spent"),
        )


def _shard_key(share: Column) -> Column:
    return F.xxhash64("segment", "prefix", share).alias("place")


def _top_k_per_code(df: DataFrame, k: int, *order_by: str) -> DataFrame:
    """Return the first `k` rows per code. Spark also applies the limit within each task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("code").orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _probe_shard(
    layout: _Layout, radius: int, k: int, share: pa.RecordBatch, visitors: Batches
) -> Batches:
    """Yield each query's top `k` rows in one shard that differ from it by exactly `radius` bits in that segment."""
    entries = share["entries"].flatten()
    entries = entries.take(
        pc.array_sort_indices(entries.field("vec_id"), null_placement="at_start")
    )
    codes = _codes_to_matrix(entries.field("code"))
    chunk_size = max(1, _PAIRS_PER_BATCH // len(entries))
    for batch in visitors:
        segment = batch["segment"][0].as_py()
        queries = _codes_to_matrix(batch["code"])
        table = _SegmentTable(
            codes[:, segment], layout.widths[segment] - layout.prefix_bits
        )
        prefix_flips = batch["spent"].to_numpy()
        bound = batch["bound"].to_numpy()
        for bits in np.unique(prefix_flips).tolist():
            group = np.flatnonzero(prefix_flips == bits)
            for chunk in np.split(group, range(chunk_size, len(group), chunk_size)):
                query_idx, row_idx = table.at_distance(
                    queries[chunk, segment], radius, radius - bits
                )
                query_idx, row_idx, distance = _verify_candidates(
                    queries, codes, chunk[query_idx], row_idx, segment, bound, k
                )
                columns = [
                    batch["code"].take(query_idx),
                    entries.field("vec_id").take(row_idx),
                    pa.array(distance),
                ]
                yield pa.record_batch(columns, ["code", "vec_id", "distance"])


class _SegmentTable:
    """The rows of a shard, indexed by segment value. All values have the same prefix and `free_bits` suffix bits."""

    def __init__(self, values: np.ndarray, free_bits: int):
        order = np.argsort(values)
        starts = np.flatnonzero(run_start_mask(values[order]))
        self._keys = values[order[starts]]
        self._buckets = Ragged(order, np.append(starts, len(order)))
        self._free_bits = free_bits

    def at_distance(
        self, queries: np.ndarray, radius: int, suffix_flips: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs that differ by `radius` bits, `suffix_flips` of them in the suffix."""
        if math.comb(self._free_bits, suffix_flips) > len(self._keys):
            query_idx, bucket_idx = np.nonzero(
                np.bitwise_count(queries[:, None] ^ self._keys) == radius
            )
        else:
            suffix_mask = (1 << self._free_bits) - 1
            probes = (queries & suffix_mask | self._keys[0] & ~suffix_mask)[
                :, None
            ] ^ _bit_masks(self._free_bits, suffix_flips)
            positions, exists = find(self._keys, probes)
            query_idx = np.nonzero(exists)[0]
            bucket_idx = positions[exists]
        rows = self._buckets.take(bucket_idx)
        return np.repeat(query_idx, rows.lengths), rows.values


def _verify_candidates(
    queries: np.ndarray,
    codes: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    segment: int,
    bound: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` candidates by full Hamming distance.

    To avoid duplicates, a pair is only emitted for the first of its closest segments.
    """
    segment_distances = np.bitwise_count(queries[query_idx] ^ codes[row_idx])
    distance = segment_distances.sum(axis=1, dtype=np.int32)
    selected = np.flatnonzero(
        (distance <= bound[query_idx]) & (segment_distances.argmin(axis=1) == segment)
    )
    selected = selected[
        np.lexsort((row_idx[selected], distance[selected], query_idx[selected]))
    ]
    selected = selected[
        np.arange(len(selected))
        - np.searchsorted(query_idx[selected], query_idx[selected])
        < k
    ]
    return query_idx[selected], row_idx[selected], distance[selected]


def _codes_to_matrix(codes: pa.ListArray) -> np.ndarray:
    return codes.flatten().to_numpy().reshape(len(codes), -1)


@lru_cache(maxsize=64)
def _bit_masks(width: int, bits: int) -> np.ndarray:
    """Return all `width`-bit masks with exactly `bits` bits set."""
    return np.array(
        [
            sum(1 << pos for pos in positions)
            for positions in combinations(range(width), bits)
        ],
        np.int64,
    )
