"""Exact k-nearest-neighbour search for stations, avoiding all-pairs comparisons in dense areas.

A fixed grid would compare every pair of stations in a cell. Here the cost per station does not
grow with the density of the network:

1. Co-located stations are deduplicated into one query point. Only the smallest few ids at a point
   are candidates, since ties are broken by the smaller id.
2. A point's neighbours along a Z-order curve give an upper bound on its search radius.
3. Each point probes a grid with cubes of about that size, so points in dense areas probe small cubes.
   Few points in one area can have a large radius, so a dense cube is probed only a few times.
4. Where the radius rounds to zero, any number of positions may tie. The smallest ids are found by
   branch and bound, subdividing cubes and pruning them by bounding box and smallest ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from obsflow.functions.geo import (
    AXES,
    grid_cell,
    grid_cells_within,
    distance_m,
    is_located,
    to_point,
    z_order,
)
from obsflow.operators.skew import salted_join, get_top_k_per_group
from obsflow.workspace import materialize

NEIGHBOURS = 5
NEIGHBOUR_RANGE_M = 100_000

# A true distance exceeds its rounded value by less than this margin.
_ROUNDING_MARGIN_M = 0.501
# Floating-point resolution limit for coordinates of several thousand kilometres.
_RESOLUTION_M = 2**-32


def get_station_points(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``point`` for stations with valid coordinates."""
    latitude = col("latitude")
    longitude = col("longitude")
    located = stations.filter(is_located(latitude, longitude))
    return located.select("station_id", to_point(latitude, longitude).alias("point"))


def _compute_search_radii(
    candidates: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Return each distinct ``point`` with a search radius (``reach``) covering its ``k`` nearest candidates.

    Any ``k`` candidates give a valid upper bound, so partition boundaries on the curve do not affect correctness.
    """
    coarse, fine = z_order(col("point"))
    z_ordered = (
        candidates.withColumns({"coarse": coarse, "fine": fine})
        .repartitionByRange("coarse", "fine")
        .withColumn("slice", spark_partition_id())
    )
    nearby_window = (
        Window.partitionBy("slice").orderBy("coarse", "fine").rowsBetween(-k, k)
    )
    distances = sort_array(
        transform("nearby", lambda other: distance_m(col("point"), other))
    )
    return (
        z_ordered.withColumn("nearby", collect_list("point").over(nearby_window))
        .filter(col("place") == 1)
        .select(
            "point",
            (
                least(get(distances, k - 1), lit(max_distance_m)) + _ROUNDING_MARGIN_M
            ).alias("reach"),
        )
    )


def _probe_grid(
    query_points: DataFrame, candidates: DataFrame, levels: list[int], k: int
) -> DataFrame:
    """Find each point's ``k`` nearest candidates in the cubes within its search radius, at its grid ``level``."""
    point = col("point")
    side = F.pow(lit(2), "level")
    probed_cubes = explode(grid_cells_within(point, col("reach"), col("side"))).alias(
        "cube"
    )
    probes = query_points.withColumn("side", side).select(
        "point", "reach", "level", probed_cubes
    )
    index = candidates.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).select(
        "level",
        grid_cell(point, side).alias("cube"),
        col("station_id").alias("neighbour_id"),
        point.alias("other"),
    )
    within_radius = (
        salted_join(index, probes, ["level", "cube"], ["neighbour_id"])
        .withColumn("distance_m", distance_m(point, col("other")))
        .filter(col("distance_m") <= col("reach"))
        .select("point", "distance_m", "neighbour_id")
    )
    return (
        get_top_k_per_group(within_radius, ["point"], ["distance_m", "neighbour_id"], k)
        .groupBy("point")
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )


def _summarize_subcubes(candidates: DataFrame, side_m: float, k: int) -> DataFrame:
    """Summarize each non-empty subcube (``part``): bounding box, ``first`` k stations by id, and a ``more`` flag."""
    point = col("point")
    candidates = candidates.withColumn("part", grid_cell(point, side_m / 2))
    corner_aggs = {"low": F.min, "high": F.max}
    box = [
        struct(*(agg(point[axis]).alias(axis) for axis in AXES)).alias(name)
        for name, agg in corner_aggs.items()
    ]
    boxes = candidates.groupBy("cube", "part").agg(*box, (count("*") > k).alias("more"))
    first_stations = sort_array(collect_list(struct("station_id", "point"))).alias(
        "first"
    )
    return (
        get_top_k_per_group(candidates, ["part"], ["station_id"], k)
        .groupBy("part")
        .agg(first_stations)
        .join(boxes, "part")
    )


def _resolve_zero_distance_ties(
    query_points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Select the ``k`` smallest ids for points with at least ``k`` candidates at a rounded distance of zero.

    A cube's unvisited ids all exceed its first ``k``. It is expanded only if its bounding box is at zero
    distance from the point and an unvisited id could still enter the top ``k``. A cube entirely within
    zero distance is never expanded, since its first ids are sufficient.
    """
    point, side_m = col("point"), 2.0

    def is_zero_distance(other: Column) -> Column:
        return distance_m(point, other) == 0

    nearest_in_box = struct(
        *(least(greatest(point[x], f"low.{x}"), f"high.{x}").alias(x) for x in AXES)
    )
    frontier = query_points.select(
        "point",
        explode(grid_cells_within(point, _ROUNDING_MARGIN_M, side_m)).alias("cube"),
    )
    best_ids = query_points.select("point", array().cast("array<string>").alias("ids"))
    remaining = candidates
    while side_m > _RESOLUTION_M and not frontier.isEmpty():
        remaining = remaining.withColumn("cube", grid_cell(point, side_m))
        remaining = materialize(
            salted_join(
                remaining, frontier.select("cube").distinct(), ["cube"], ["station_id"]
            ),
            "crowd",
        )
        visited = salted_join(
            frontier, _summarize_subcubes(remaining, side_m, k), ["cube"], ["point"]
        ).select(
            "point",
            col("part").alias("cube"),
            F.filter("first", lambda station: is_zero_distance(station["point"]))[
                "station_id"
            ].alias("ids"),
            when(
                col("more") & is_zero_distance(nearest_in_box),
                element_at("first", -1)["station_id"],
            ).alias("hides_above"),
        )
        visited = materialize(
            visited.filter("size(ids) > 0 OR hides_above IS NOT NULL"), "visited-cubes"
        )
        smallest_ids = F.slice(
            sort_array(array_distinct(flatten(collect_list("ids")))), 1, k
        ).alias("ids")
        best_ids = materialize(
            best_ids.union(visited.select("point", "ids"))
            .groupBy("point")
            .agg(smallest_ids),
            "smallest-ids",
        )
        can_improve = coalesce(col("hides_above") < get("ids", k - 1), lit(True))
        frontier = (
            visited.drop("ids").dropna().join(best_ids, "point").filter(can_improve)
        )
        frontier = materialize(frontier.select("point", "cube"), "open-cubes")
        side_m = side_m / 2
    nearest = transform(
        "ids",
        lambda station_id: struct(
            lit(0).alias("distance_m"), station_id.alias("neighbour_id")
        ),
    )
    return best_ids.select("point", nearest.alias("nearest"))


def _find_nearest_to_points(
    points: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Return each distinct ``point`` with a sorted array of its k ``nearest`` stations, including those at the point."""
    candidates = materialize(
        get_top_k_per_group(points, ["point"], ["station_id"], k),
        "neighbour-candidates",
    )
    level = when(col("reach") > _ROUNDING_MARGIN_M, floor(log2("reach")) + 2).cast(
        "int"
    )
    query_points = materialize(
        _compute_search_radii(candidates, k, max_distance_m).withColumn("level", level),
        "search-radii",
    )
    levels = {row.level for row in query_points.select("level").distinct().collect()}
    nearest = _probe_grid(
        query_points.dropna(subset="level"), candidates, sorted(levels - {None}), k
    )
    if None in levels:
        nearest = nearest.unionByName(
            _resolve_zero_distance_ties(
                query_points.filter(col("level").isNull()), candidates, k
            )
        )
    return nearest


def nearest_stations(
    stations: DataFrame, k: int = NEIGHBOURS, max_distance_m: int = NEIGHBOUR_RANGE_M
) -> DataFrame:
    """Return up to ``k`` rows per located station: rank (``place``), ``neighbour_id`` and ``distance_m``.

    Ties are broken by id.
    """
    points = get_station_points(stations)
    # Fetch k + 1 because the results for a station's point may include the station itself.
    nearest_by_point = _find_nearest_to_points(points, k + 1, max_distance_m)
    neighbours = F.filter(
        "nearest", lambda neighbour: neighbour["neighbour_id"] != col("station_id")
    )
    return (
        salted_join(points, nearest_by_point, ["point"], ["station_id"])
        .select(
            "station_id", posexplode(F.slice(neighbours, 1, k)).alias("index", "found")
        )
        .select(
            "station_id",
            (col("index") + 1).alias("place"),
            "found.neighbour_id",
            "found.distance_m",
        )
    )
