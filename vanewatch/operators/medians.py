"""Median candidates for each site's neighbourhood, computed without materializing site pairs.

Sites are grouped by grid cell (`cube`), and each reading is replicated once to every cell in range. A task holds a
bounded tile of a cell's sites in memory and streams the readings in value order twice: first to count them, then to
select by rank. Dense areas use smaller cells, and the values in range of a whole cell are pre-aggregated.
"""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions import geo
from vanewatch.operators.nearby import (
    SMALL_CUBES_PER_RADIUS,
    radius_join,
    find_small_cube_candidates,
)
from vanewatch.operators.skew import LookupTable
from vanewatch.operators.timeline import with_running_totals
from vanewatch.session import GROUP_ROWS
from vanewatch.sources.workspace import materialize_to_temp_table

Batches = Iterator[pa.RecordBatch]

_MAX_PAIRS_PER_CHUNK = 100_000


def compute_median_candidates(
    sites: DataFrame, readings: DataFrame, chord_km: float
) -> DataFrame:
    """Return the number of `places` within `chord_km` of each site and their median candidates (`middles`).

    Expects distinct `sites(site)` and `readings(other_site, value, places)`. The candidates are three consecutive
    values in ascending order, starting at the 1-based rank `places // 2`. Both inputs are read several times.
    """
    dense_threshold = math.isqrt(GROUP_ROWS.of(sites.sparkSession))
    small_side_km = chord_km / SMALL_CUBES_PER_RADIUS
    large_side_km = chord_km / 2
    fine_grid = sites.withColumn(
        "cube", geo.grid_cell_centre(F.col("site"), small_side_km)
    )
    dense_cells = (
        fine_grid.groupBy("cube").count().where(F.col("count") > dense_threshold)
    )
    dense_lookup = LookupTable(dense_cells.select("cube", F.lit(True).alias("small")))
    cell = F.when(F.col("small"), F.col("cube")).otherwise(
        geo.grid_cell_centre(F.col("site"), large_side_km)
    )
    gridded_sites = materialize_to_temp_table(
        dense_lookup.attach(
            fine_grid, ["cube"], spread_by="site", how="left"
        ).withColumn("cube", cell)
    )

    large_cells = (
        gridded_sites.where(F.isnull("small"))
        .select(F.col("cube").alias("site"))
        .distinct()
    )
    candidates = radius_join(
        large_cells, readings, chord_km + large_side_km
    ).withColumnRenamed("site", "cube")
    if not dense_lookup.table.isEmpty():
        dense_candidates = find_small_cube_candidates(
            dense_lookup.table.select("cube"), readings, chord_km
        )
        candidates = candidates.unionByName(_prune_non_median_values(dense_candidates))

    tile_counts = LookupTable(
        gridded_sites.groupBy("cube").agg(
            F.ceil(F.count("*") / (10 * dense_threshold)).alias("tiles")
        )
    )
    tiled_sites = tile_counts.attach(gridded_sites, ["cube"], spread_by="site").select(
        F.xxhash64("cube", F.pmod(F.xxhash64("site"), F.col("tiles"))).alias("tile"),
        F.lit(0).alias("stage"),
        "site",
    )
    replicated_readings = (
        tile_counts.attach(candidates, ["cube"], spread_by="other_site")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("stage", F.explode(F.array(F.lit(1), F.lit(2))))
        .select(
            F.xxhash64("cube", "tile").alias("tile"),
            "stage",
            F.col("other_site").alias("site"),
            "value",
            "places",
        )
    )
    partitioned = (
        tiled_sites.unionByName(replicated_readings, True)
        .repartition("tile")
        .sortWithinPartitions("tile", "stage", "value")
    )
    site_type = sites.schema["site"].dataType.simpleString()
    return partitioned.mapInArrow(
        _make_tile_median_mapper(chord_km),
        f"site {site_type}, places long, middles array<double>",
    )


def _prune_non_median_values(candidates: DataFrame) -> DataFrame:
    """Collapse the values in range of a whole cell that cannot be median candidates, preserving their counts.

    Values that boundary (`rim`) readings could shift to the median are kept. The rest become -inf or +inf sentinels.
    """
    value = F.col("value")
    places = F.col("places")
    is_shared = F.col("other_site") == F.col("cube")
    value_counts = candidates.groupBy("cube", "other_site", value).agg(
        F.sum(places).alias("places")
    )
    cumulative_counts = with_running_totals(
        value_counts.withColumn("cube_key", F.to_json("cube")),
        key="cube_key",
        order=[value, "other_site"],
        shared=F.when(is_shared, places).otherwise(0),
        rim=F.when(is_shared, 0).otherwise(places),
    )
    median_rank = F.col("shared_in_all") / 2
    rank_margin = F.col("rim_in_all") / 2 + 2
    value_or_sentinel = (
        F.when(
            is_shared & (F.col("shared_so_far") < median_rank - rank_margin), -math.inf
        )
        .when(
            is_shared & (F.col("shared_so_far") - places > median_rank + rank_margin),
            math.inf,
        )
        .otherwise(value)
    )
    return cumulative_counts.groupBy(
        "cube", "other_site", value_or_sentinel.alias("value")
    ).agg(F.sum(places).alias("places"))


def _make_tile_median_mapper(chord_km: float) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function as a closure, so executors do not need this package installed."""

    def split_batches(batches: Batches) -> Batches:
        """Split batches wherever `tile` or `stage` changes."""
        for batch in batches:
            boundaries = (
                np.flatnonzero(np.diff(batch["tile"]) | np.diff(batch["stage"])) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    def iter_weighted_values(
        sites: pa.StructArray, readings: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of values, each with a site-by-value matrix counting the places in range."""
        chunk_size = math.ceil(_MAX_PAIRS_PER_CHUNK / len(sites))
        for chunk in (
            batch[start : start + chunk_size]
            for batch in readings
            for start in range(0, len(batch), chunk_size)
        ):
            axes = zip(sites.flatten(), chunk["site"].flatten(), strict=True)
            squared_distances = sum(
                np.subtract.outer(left.to_numpy(), right.to_numpy()) ** 2
                for left, right in axes
            )
            yield chunk["value"].to_numpy(), (
                squared_distances <= chord_km**2
            ) * chunk["places"].to_numpy()

    def select_median_candidates(batches: Batches) -> Batches:
        for _, tile_batches in groupby(
            split_batches(batches), lambda batch: batch["tile"][0]
        ):
            stages = (
                stage_batches
                for _, stage_batches in groupby(
                    tile_batches, lambda batch: batch["stage"][0]
                )
            )
            sites = pa.concat_arrays([batch["site"] for batch in next(stages)])
            place_counts, running_counts = np.zeros((2, len(sites)), np.int64)
            for _, weights in iter_weighted_values(sites, next(stages, ())):
                place_counts += weights.sum(axis=1)

            target_ranks = np.maximum(place_counts[:, None] // 2 + np.arange(3), 1)
            candidates = np.full((len(sites), 3), np.inf)
            for values, weights in iter_weighted_values(sites, next(stages, ())):
                prior_counts = running_counts[:, None]
                running_counts = running_counts + weights.sum(axis=1)
                site_idx, rank_idx = np.nonzero(
                    (prior_counts < target_ranks)
                    & (target_ranks <= running_counts[:, None])
                )
                cumulative_counts = prior_counts[site_idx] + weights[site_idx].cumsum(
                    axis=1
                )
                candidates[site_idx, rank_idx] = values[
                    (cumulative_counts < target_ranks[site_idx, rank_idx, None]).sum(
                        axis=1
                    )
                ]
            yield pa.record_batch(
                {"site": sites, "places": place_counts, "middles": list(candidates)}
            )

    return select_median_candidates
