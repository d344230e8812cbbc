"""Geospatial expressions using a spherical Earth model.

Spatial searches use Cartesian coordinates in metres to avoid special cases at the poles and antimeridian.
A chord is never longer than its arc, so a bounding box of half-width r covers all points within distance r.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000
UNKNOWN_ELEVATION = -999.9
AXES = ("x", "y", "z")

_Z_ORDER_BITS = 21
_Z_ORDER_STEP_M = 8


def _vector(components: Iterable[Column]) -> Column:
    return struct(*(component.alias(axis) for axis, component in zip(AXES, components)))


def is_located(latitude: Column, longitude: Column) -> Column:
    """Check whether the coordinates are present and within valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_point(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to an Earth-centred ``x, y, z`` struct in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    # Use exactly 0 at the poles so that all longitudes map to the same point.
    axis_distance = when(F.abs(latitude) < 90, EARTH_RADIUS_M * cos(lat_rad)).otherwise(
        0.0
    )
    coordinates = (
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        EARTH_RADIUS_M * sin(lat_rad),
    )
    # Adding zero normalizes -0.0 to 0.0 so that equal points produce equal keys.
    return _vector(coordinate + 0.0 for coordinate in coordinates)


def norm(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(sum(component * component for component in components))


def distance_m(left: Column, right: Column) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    chord = norm(*(left[axis] - right[axis] for axis in AXES))
    arc = 2 * EARTH_RADIUS_M * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(arc + 0.5).cast("int")


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell containing a point, as a struct of three indexes."""
    return _vector(floor(point[axis] / cell_size) for axis in AXES)


def grid_cells_within(
    point: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return the cells (at most eight) within ``radius`` of a point per axis. Requires ``cell_size >= 2 * radius``."""
    index_bounds = [
        [floor((point[axis] + offset) / cell_size) for offset in (-radius, radius)]
        for axis in AXES
    ]
    return array_distinct(array(*map(_vector, itertools.product(*index_bounds))))


def z_order(point: Column) -> tuple[Column, Column]:
    """Return two Z-order sort keys that keep points in the same power-of-two grid cell contiguous."""

    def interleave_bits(indexes: list[Column]) -> Column:
        # Parsing binary digits as octal moves bit n to bit 3n.
        spread_bits = [conv(F.bin(index), 8, 10).cast("long") for index in indexes]
        return 4 * spread_bits[0] + 2 * spread_bits[1] + spread_bits[2]

    scaled_coords = [
        point[axis] / _Z_ORDER_STEP_M + 2 ** (_Z_ORDER_BITS - 1) for axis in AXES
    ]
    integer_parts = [floor(coord) for coord in scaled_coords]
    fractional_parts = [floor(coord % 1 * 2**_Z_ORDER_BITS) for coord in scaled_coords]
    return interleave_bits(integer_parts), interleave_bits(fractional_parts)
