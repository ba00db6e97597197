"""Spatial joins between positions on the globe that lie within a given distance.

The left side has its position in `site` and the right side in `other_site`. Candidate pairs come from an equi-join on
grid cells (`cube`), never from a cross join.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions import geo
from vanewatch.operators.skew import LookupTable
from vanewatch.sources.workspace import materialize_to_temp_table

_TILE_ROWS = 256

# A small grid cell with more sites than this is considered dense.
_DENSE_CUBE_SITES = 16
SMALL_CUBES_PER_RADIUS = 12

# Estimated row size: three coordinates and a count, plus headers.
_CUBE_BYTES = 48


def radius_join(left: DataFrame, right: DataFrame, chord_km: float) -> DataFrame:
    """Join each left row to the right rows within the straight-line distance `chord_km`. `right` is read twice."""
    side_km = 2 * chord_km
    left_cells = left.withColumn(
        "cube", F.explode(geo.neighbouring_grid_cells(F.col("site"), side_km))
    )
    right_cells = right.withColumn("cube", geo.grid_cell(F.col("other_site"), side_km))
    return join_by_cube(left_cells, right_cells, side_km, chord_km).drop("cube")


def condensed_radius_join(
    left: DataFrame,
    right: DataFrame,
    chord_km: float,
    condense: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join like `radius_join`, but pre-aggregate to avoid generating every pair of sites in dense areas.

    Left rows in the same small cell match the same right rows, except near the radius boundary. If any cell is dense,
    the shared matches are aggregated once per cell, and only the boundary rows are compared site by site.

    `condense` receives each right row once per `cube` in range, and must return fewer rows with the same schema that
    produce the same result. Rows in range of the whole cell are snapped to its centre, so `other_site` equals `cube`.
    """
    side_km = chord_km / SMALL_CUBES_PER_RADIUS
    left_cells = left.withColumn("cube", geo.grid_cell_centre(F.col("site"), side_km))
    if (
        left_cells.groupBy("cube")
        .count()
        .where(F.col("count") > _DENSE_CUBE_SITES)
        .isEmpty()
    ):
        return radius_join(left, right, chord_km)

    condensed = materialize_to_temp_table(
        condense(
            find_small_cube_candidates(
                left_cells.select("cube").distinct(), right, chord_km
            )
        )
    )
    return join_by_cube(left_cells, condensed, side_km, chord_km).drop("cube")


def find_small_cube_candidates(
    cells: DataFrame, right: DataFrame, chord_km: float
) -> DataFrame:
    """Return each right row once per `cube` in range, snapped to the centre if it is in range of the whole cell."""
    # Every site is less than one side length from the centre of its cell.
    side_km = chord_km / SMALL_CUBES_PER_RADIUS
    candidates = radius_join(
        cells.toDF("site"), right, chord_km + side_km
    ).withColumnRenamed("site", "cube")
    centre = F.col("cube")
    other_site = F.col("other_site")
    snapped_site = F.when(
        geo.is_within_distance(centre, other_site, chord_km - side_km), centre
    ).otherwise(other_site)
    return candidates.withColumn("other_site", snapped_site)


def join_by_cube(
    left: DataFrame,
    right: DataFrame,
    side_km: float,
    chord_km: float,
    how: str = "inner",
) -> DataFrame:
    """Join on the `cube` column, keeping the pairs within `chord_km` of each other.

    Dense cells are salted to mitigate skew: their right rows are hashed into tiles and their left rows are replicated
    to every tile, which distributes the comparisons across tasks.
    """
    num_tiles = F.col("_tiles")
    tile_counts = right.groupBy("cube").agg(
        F.ceil(F.count("*") / _TILE_ROWS).alias("_tiles")
    )
    tile_lookup = LookupTable(
        tile_counts, most_bytes=geo.max_surface_cells(side_km) * _CUBE_BYTES
    )

    replicated_left = (
        tile_lookup.attach(left, ["cube"], spread_by="site")
        .withColumn("_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .drop("_tiles")
    )
    salted_right = (
        tile_lookup.attach(right, ["cube"], spread_by="other_site")
        .withColumn("_other_tile", F.pmod(F.xxhash64(*right.columns), num_tiles))
        .withColumnRenamed("cube", "_other_cube")
        .drop("_tiles")
    )
    same_tile = (F.col("cube") == F.col("_other_cube")) & (
        F.col("_tile") == F.col("_other_tile")
    )
    within_radius = geo.is_within_distance(F.col("site"), F.col("other_site"), chord_km)
    return replicated_left.join(
        salted_right.hint("merge"), same_tile & within_radius, how
    ).drop("_tile", "_other_tile", "_other_cube")
