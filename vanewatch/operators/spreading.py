"""Propagate values across neighbouring sites using a breadth-first search with one small write per hop.

A newly reached site can only get values from the previous frontier, and a frontier's visited neighbours were reached at
most one hop earlier. The pending sites are therefore stored once, sorted by grid cell, and never rewritten: each hop
reads the cells adjacent to its frontier, excludes the last two frontiers, and writes the new one.
"""

from dataclasses import dataclass
from itertools import count, product

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vanewatch.functions import geo
from vanewatch.operators.nearby import condensed_radius_join
from vanewatch.sources.tables import create_table, read_files
from vanewatch.sources.workspace import Workspace, materialize_to_temp_table

# Frontiers with at most this many sites are broadcast and compared with every site in the adjacent cells.
_SMALL_FRONTIER_SITES = 256

# Fewer than 180,000 cells of this size intersect the Earth's surface, which bounds the cell lists sent to the driver.
_MIN_CELL_KM = 100
_CELL_STRIDES = (1_000_000, 1_000, 1)


@dataclass(frozen=True)
class _Frontier:
    sites: DataFrame
    size: int
    cells: list[int]


def propagate_means(
    sources: DataFrame, pending: DataFrame, chord_km: float
) -> DataFrame:
    """Return the sites in `pending(site, places)` reachable via neighbours from `sources(site, places, mean_c)`.

    Each site gets the 1-based `step` in which it is reached, and a `mean_c` averaged over the places within `chord_km`
    (straight-line distance) that already have a value.
    """
    spark = sources.sparkSession
    cell_size_km = max(2 * chord_km, _MIN_CELL_KM)
    workspace = Workspace(spark, "spread")
    cell = _cell_id(geo.grid_cell(F.col("site"), cell_size_km))
    neighbour_cells = F.explode(
        F.transform(
            geo.neighbouring_grid_cells(F.col("other_site"), cell_size_km), _cell_id
        )
    )
    is_within_radius = geo.is_within_distance(
        F.col("site"), F.col("other_site"), chord_km
    )
    pending = materialize_to_temp_table(
        pending.withColumn("cell", cell).orderBy("cell")
    )

    def write_frontier(sites: DataFrame, step: int) -> _Frontier:
        metrics = Observation()
        observed = sites.observe(
            metrics, F.count("*").alias("size"), F.collect_set(cell).alias("cells")
        )
        return _Frontier(
            create_table(observed, workspace / f"step={step}"), **metrics.get
        )

    def average_small_frontier(
        candidates: DataFrame, frontier: _Frontier, visited: list[_Frontier]
    ) -> DataFrame:
        """Average nearby frontier values. Visited sites share the broadcast at zero weight so they can be excluded."""
        neighbours = frontier.sites
        for previous in visited:
            neighbours = neighbours.union(previous.sites.withColumn("places", F.lit(0)))
        neighbours = F.broadcast(
            neighbours.toDF("other_site", "weight", "mean_c").withColumn(
                "cell", neighbour_cells
            )
        )
        is_visited = (F.col("weight") == 0) & (F.col("site") == F.col("other_site"))
        pairs = candidates.join(neighbours, "cell").where(is_within_radius)
        means = pairs.groupBy("site", "places").agg(
            F.when(~F.bool_or(is_visited), _weighted_mean("weight")).alias("mean_c")
        )
        return means.dropna(subset="mean_c")

    frontier, visited = (
        write_frontier(sources.select("site", "places", "mean_c"), 0),
        [],
    )
    for step in count(1):
        if not frontier.size:
            return read_files(
                spark,
                workspace.folder,
                frontier.sites.withColumn("step", F.lit(0)).schema,
            ).where("step > 0")
        candidates = pending.where(
            f"cell IN ({', '.join(map(str, _get_adjacent_cells(frontier.cells)))})"
        )
        if all(
            previous.size <= _SMALL_FRONTIER_SITES for previous in (frontier, *visited)
        ):
            frontier = write_frontier(
                average_small_frontier(candidates, frontier, visited), step
            )
        else:
            frontier = write_frontier(
                _average_large_frontier(candidates, frontier, visited, chord_km), step
            )
        visited = [*visited[-1:], frontier]


def _average_large_frontier(
    candidates: DataFrame,
    frontier: _Frontier,
    visited: list[_Frontier],
    chord_km: float,
) -> DataFrame:
    def pre_aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("cube", "other_site").agg(
            F.sum("weight").alias("weight"), _weighted_mean("weight").alias("mean_c")
        )

    for previous in visited:
        candidates = candidates.join(previous.sites, "site", "left_anti")
    neighbours = frontier.sites.toDF("other_site", "weight", "mean_c")
    pairs = condensed_radius_join(
        candidates.select("site", "places"), neighbours, chord_km, pre_aggregate
    )
    return pairs.groupBy("site", "places").agg(_weighted_mean("weight").alias("mean_c"))


def _weighted_mean(weight_col: str) -> Column:
    return F.try_divide(F.sum(F.col(weight_col) * F.col("mean_c")), F.sum(weight_col))


def _cell_id(cube: Column) -> Column:
    return sum(
        cube[axis] * stride
        for axis, stride in zip(geo.AXES, _CELL_STRIDES, strict=True)
    )


def _get_adjacent_cells(cells: list[int]) -> set[int]:
    offsets = [
        sum(axis_offsets)
        for axis_offsets in product(*[(-stride, 0, stride) for stride in _CELL_STRIDES])
    ]
    return {cell + offset for cell in cells for offset in offsets}
