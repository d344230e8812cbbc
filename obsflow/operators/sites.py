"""Cluster stations into sites: connected components of stations within a linking distance.

Space is divided into cubes small enough that all stations in a cube are linked, so each cube becomes a
single graph node. Two cubes are linked if any pair of their stations is. One representative per cube and
the bounding boxes nearly always decide this; otherwise both cubes are subdivided and their subcubes are
tested. The result is exact and needs no all-pairs comparison of stations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, greatest, lit, struct

from obsflow.functions.geo import (
    AXES,
    grid_cell,
    grid_cells_within,
    distance_m,
    is_located,
    norm,
)
from obsflow.operators.components import connected_components
from obsflow.operators.neighbours import get_station_points
from obsflow.operators.skew import salted_join
from obsflow.workspace import materialize

SITE_LINK_M = 2_000

# Slightly above sqrt(3), so that a cube's diagonal stays within the linking distance.
_DIAGONAL_RATIO = 1.75
# Maximum offset between two linked stations on any axis, in cubes.
_LINK_SPAN = math.ceil(_DIAGONAL_RATIO)
_CUTS_PER_AXIS = 4
# Smaller boxes are treated as points, since their extent is close to floating-point rounding error.
_MIN_BOX_SIZE_M = 1e-6


def _bounding_box() -> Column:
    """Build an aggregate expression for a group's bounding box and a representative ``member`` point."""
    bounds = [
        agg(col("point")[axis]).alias(f"{name}_{axis}")
        for axis in AXES
        for name, agg in (("low", F.min), ("high", F.max))
    ]
    return struct(F.min("point").alias("member"), *bounds).alias("box")


def _classify_box_pairs(pairs: DataFrame, link_m: int) -> DataFrame:
    """Flag box pairs that are definitely ``linked``, prune those that cannot be, and keep the rest as undecided."""
    a, b = col("box_a"), col("box_b")
    gaps = (
        greatest(
            a[f"low_{x}"] - b[f"high_{x}"], b[f"low_{x}"] - a[f"high_{x}"], lit(0.0)
        )
        for x in AXES
    )
    extent = greatest(
        *(box[f"high_{x}"] - box[f"low_{x}"] for box in (a, b) for x in AXES)
    )
    classified = pairs.withColumn(
        "linked", distance_m(a["member"], b["member"]) <= link_m
    )
    is_candidate = col("linked") | (
        (norm(*gaps) < link_m + 0.5) & (extent > _MIN_BOX_SIZE_M)
    )
    return materialize(
        classified.filter(is_candidate).select(
            "a", "b", "layer", "box_a", "box_b", "linked"
        ),
        "cube-pairs",
    )


def _find_adjacent_cubes(cubes: DataFrame) -> DataFrame:
    """Return candidate pairs ``a < b`` of nearby cubes, using blocks of 64 cubes as the join key."""
    cube = col("cube")
    box = col("box")
    block_side = 2 * _LINK_SPAN
    nearby_blocks = explode(grid_cells_within(cube, _LINK_SPAN, block_side))
    probes = cubes.select(
        cube.alias("a"), box.alias("box_a"), "cube.layer", nearby_blocks.alias("block")
    )
    index = cubes.select(
        cube.alias("b"),
        box.alias("box_b"),
        "cube.layer",
        grid_cell(cube, block_side).alias("block"),
    )
    return probes.join(index, ["layer", "block"]).filter(col("a") < col("b"))


def _split_pairs(pairs: DataFrame, points: DataFrame, side_m: float) -> DataFrame:
    """Replace each pair of boxes, in cubes of side ``side_m``, with the box pairs of their non-empty subcubes."""
    point = col("point")
    parent_keys = [
        col("cube.layer").alias("layer"),
        grid_cell(point, side_m).alias("whole"),
    ]
    subcubes = points.groupBy(
        *parent_keys, grid_cell(point, side_m / _CUTS_PER_AXIS)
    ).agg(_bounding_box())
    for box in ("box_a", "box_b"):
        pairs = pairs.withColumn("whole", grid_cell(col(box)["member"], side_m)).drop(
            box
        )
        pairs = pairs.join(
            subcubes.select("layer", "whole", col("box").alias(box)), ["layer", "whole"]
        ).drop("whole")
    return pairs


def _cube_side_m(link_m: int) -> float:
    return (link_m + 0.5) / _DIAGONAL_RATIO


def assign_cubes(points: DataFrame, link_m: int, layer: Column) -> DataFrame:
    """Add the ``cube`` of each ``point``. Points in different layers, such as days, are never linked."""
    return points.withColumn(
        "cube", grid_cell(col("point"), _cube_side_m(link_m)).withField("layer", layer)
    )


def find_linked_cubes(points: DataFrame, link_m: int) -> DataFrame:
    """Return edges ``a, b`` between cubes from ``assign_cubes`` that have a pair of points within ``link_m``."""
    classified = _classify_box_pairs(
        _find_adjacent_cubes(points.groupBy("cube").agg(_bounding_box())), link_m
    )
    side_m = _cube_side_m(link_m)
    edges = classified.filter("linked").select("a", "b")
    while not (undecided := classified.filter(~col("linked"))).isEmpty():
        undecided = undecided.join(edges, ["a", "b"], "left_anti")
        classified = _classify_box_pairs(
            _split_pairs(undecided, points, side_m), link_m
        )
        edges = edges.unionByName(
            classified.filter("linked").select("a", "b").distinct()
        )
        side_m /= _CUTS_PER_AXIS
    return edges


def assign_station_sites(stations: DataFrame, link_m: int = SITE_LINK_M) -> DataFrame:
    """Return each station with its ``site_id`` (the smallest station id in the site) and ``site_size``."""
    points = assign_cubes(get_station_points(stations), link_m, layer=lit(0))
    cubes = points.groupBy("cube").agg(
        F.min("station_id").alias("first_id"), count("*").alias("stations")
    )

    components = connected_components(find_linked_cubes(points, link_m))
    labelled = cubes.join(components.withColumnRenamed("node", "cube"), "cube", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "cube")), "components"
    )
    sites = labelled.groupBy("component").agg(
        F.min("first_id").alias("site_id"), F.sum("stations").alias("site_size")
    )
    cube_sites = salted_join(labelled, sites, ["component"], ["cube"])
    located = salted_join(points, cube_sites, ["cube"], ["station_id"]).select(
        "station_id", "site_id", "site_size"
    )

    unlocated = stations.filter(
        ~is_located(col("latitude"), col("longitude")).eqNullSafe(True)
    )
    singleton_sites = unlocated.select(
        "station_id", col("station_id").alias("site_id"), lit(1).alias("site_size")
    )
    return located.unionByName(singleton_sites)
