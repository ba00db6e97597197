"""Geospatial functions on a spherical Earth model.

Points are 3D Cartesian coordinates, in kilometres from the Earth's centre. Great-circle distance increases with
chord length, and a cubic grid has no discontinuity at the date line and no distortion at the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6_371
AXES = ("x", "y", "z")


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian struct with the fields in `AXES`."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.struct(
        *[
            (EARTH_RADIUS_KM * coord).alias(axis)
            for axis, coord in zip(AXES, unit_vector, strict=True)
        ]
    )


def chord_length_km(surface_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord (straight-line) length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def is_within_distance(left: Column, right: Column, max_chord_km: float) -> Column:
    """Check whether the Euclidean distance between two points is at most `max_chord_km`."""
    dx, dy, dz = (left[axis] - right[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz <= max_chord_km**2


def grid_cell(point: Column, cell_size_km: float) -> Column:
    """Return the grid cell containing `point`, as a struct of integer indices."""
    return F.struct(*[F.floor(point[axis] / cell_size_km).alias(axis) for axis in AXES])


def max_surface_cells(cell_size_km: float) -> float:
    """Return an upper bound on the cells intersecting the surface, which all fit in a shell two diagonals thick."""
    diagonal = math.sqrt(3) * cell_size_km
    return (
        4
        / 3
        * math.pi
        * ((EARTH_RADIUS_KM + diagonal) ** 3 - (EARTH_RADIUS_KM - diagonal) ** 3)
        / cell_size_km**3
    )


def grid_cell_centre(point: Column, cell_size_km: float) -> Column:
    """Return the centre of the grid cell containing `point`."""
    return F.struct(
        *[
            ((F.floor(point[axis] / cell_size_km) + 0.5) * cell_size_km).alias(axis)
            for axis in AXES
        ]
    )


def neighbouring_grid_cells(point: Column, cell_size_km: float) -> Column:
    """Return the eight grid cells that together cover everything within half a cell size of `point`."""
    min_indices = [F.floor(point[axis] / cell_size_km - 0.5) for axis in AXES]
    return F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda corner: F.struct(
            *[
                (min_indices[bit] + F.bit_get(corner, F.lit(bit))).alias(axis)
                for bit, axis in enumerate(AXES)
            ]
        ),
    )
