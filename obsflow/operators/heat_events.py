"""Heat events: clusters of heat waves connected by overlapping days at nearby stations.

To avoid a pairwise join of waves, each day's hot stations are bucketed as in site clustering, into
spatial cubes small enough that all stations in a cube are linked. Each wave then adds an edge from its
cube on one day to the same cube on the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
    struct,
    unix_date,
)

from obsflow.operators.components import connected_components
from obsflow.operators.neighbours import NEIGHBOUR_RANGE_M, get_station_points
from obsflow.operators.sites import assign_cubes, find_linked_cubes
from obsflow.operators.skew import salted_join
from obsflow.workspace import materialize


def detect_regional_heat_events(
    heat_waves: DataFrame,
    stations: DataFrame,
    link_distance_m: int = NEIGHBOUR_RANGE_M,
    min_stations: int = 2,
) -> DataFrame:
    """Cluster the output of ``heat_waves`` into events and compute their duration, extent and peak.

    Stations without coordinates are excluded. ``widest`` is the maximum number of waves on a single day,
    and ``first_station_id`` is the smallest station ID on the event's first day.
    """
    day, cube = col("day"), col("cube")
    intervals = heat_waves.select("station_id", "start_date", "end_date", "peak_c")
    located_waves = intervals.join(get_station_points(stations), "station_id")
    wave_days = located_waves.withColumn(
        "day", explode(sequence("start_date", "end_date"))
    )
    hot_days = materialize(
        assign_cubes(wave_days, link_distance_m, layer=unix_date(day)), "hot-days"
    )

    next_day_edges = (
        hot_days.filter(day < col("end_date"))
        .select(cube, cube.withField("layer", cube["layer"] + 1))
        .distinct()
    )
    components = connected_components(
        find_linked_cubes(hot_days, link_distance_m).union(next_day_edges)
    ).withColumnRenamed("node", "cube")
    labelled = salted_join(
        hot_days,
        materialize(components, "components"),
        ["cube"],
        ["station_id"],
        "left",
    )
    labelled = labelled.withColumn("event", coalesce("component", cube))

    max_daily_counts = (
        labelled.groupBy("event", day)
        .count()
        .groupBy("event")
        .agg(F.max("count").alias("widest"))
    )
    events = labelled.groupBy("event").agg(
        F.min("start_date").alias("start_date"),
        F.min(struct("start_date", "station_id"))["station_id"].alias(
            "first_station_id"
        ),
        F.max("end_date").alias("end_date"),
        count_distinct("station_id").alias("stations"),
        count_if(day == labelled["start_date"]).alias("spells"),
        count("*").alias("station_days"),
        F.max("peak_c").alias("peak_c"),
    )
    regional_events = events.filter(col("stations") >= min_stations).join(
        max_daily_counts, "event"
    )
    return regional_events.select(
        *events.drop("event", "peak_c").columns, "widest", "peak_c"
    )
