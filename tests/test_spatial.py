"""Compare nearest neighbours and sites with brute force, covering dense clusters, chains, poles and the date line."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, format_string, greatest, lit

from obsflow.operators import neighbours
from obsflow.operators.components import connected_components
from obsflow.operators.heat_events import detect_regional_heat_events
from obsflow.operators.neighbours import nearest_stations
from obsflow.operators.sites import assign_station_sites
from obsflow.operators.skew import salted_join
from obsflow.queries.catalog import get_sql, with_shared_terms
from obsflow.sources.tables import read_table
from tests.support import assert_rows, sorted_rows, run_sql, station, write_data_folder

DEGREES_PER_KM = 1 / 111.19493


def write_station_network(folder, positions: list[tuple[float, float]]) -> str:
    """Write a data folder with stations at the given positions, shuffling IDs so they are independent of location."""
    station_numbers = random.Random(0).sample(range(len(positions)), len(positions))
    return write_data_folder(
        folder,
        stations=[
            (station(n), *position) for n, position in zip(station_numbers, positions)
        ],
    )


def generate_random_positions(
    rng, count: int, latitude: float, longitude: float, spread_deg: float
) -> list[tuple[float, float]]:
    return [
        (
            latitude + rng.uniform(-spread_deg, spread_deg),
            (longitude + rng.uniform(-spread_deg, spread_deg) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def uneven_network(tmp_path_factory):
    rng = random.Random(3)
    positions = [(10.0, 20.0)] * 40 + [(90.0, step * 30.0) for step in range(-6, 7)]
    for spread_deg in (1e-5, 1e-3, 0.1, 3):
        positions += generate_random_positions(rng, 60, 10, 20, spread_deg)
    positions += (
        generate_random_positions(rng, 300, -30, 180, 0.25)
        + generate_random_positions(rng, 100, 0, 0, 0.2)
        + generate_random_positions(rng, 200, 0, 0, 89)
    )
    positions += [(90 - rng.random() / 5, rng.uniform(-180, 180)) for _ in range(80)]
    return write_station_network(tmp_path_factory.mktemp("network"), positions)


def test_neighbours_match_brute_force(spark, uneven_network):
    neighbours_df = nearest_stations(read_table(spark, uneven_network, "stations"))
    assert_rows(neighbours_df, run_sql(uneven_network, get_sql("nearest_stations")))


def test_neighbours_with_custom_k_and_max_distance(spark, uneven_network):
    brute_force_sql = with_shared_terms("""
        SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) AS place,
            neighbour_id, distance_m
        FROM station_distances WHERE distance_m <= 4096 QUALIFY place <= 12
        """)
    neighbours_df = nearest_stations(
        read_table(spark, uneven_network, "stations"), k=12, max_distance_m=4096
    )
    assert_rows(neighbours_df, run_sql(uneven_network, brute_force_sql))


def test_sites_match_brute_force(spark, uneven_network):
    sites_df = assign_station_sites(read_table(spark, uneven_network, "stations"))
    assert_rows(sites_df, run_sql(uneven_network, get_sql("station_site_groups")))


@pytest.mark.parametrize(
    ("gap_km", "sizes"), [(2.0004, [(400,)]), (2.0006, [(200,), (200,)])]
)
def test_clusters_merge_only_if_closest_pair_is_within_threshold(
    spark, tmp_path, gap_km, sizes
):
    south = [(40 - index * 0.002 * DEGREES_PER_KM, 7.0) for index in range(200)]
    north = [
        (40 + (gap_km + index * 0.002) * DEGREES_PER_KM, 7.0) for index in range(200)
    ]
    sites_df = assign_station_sites(
        read_table(spark, write_station_network(tmp_path, south + north), "stations")
    )
    assert_rows(
        sites_df.select("site_id", "site_size").distinct().select("site_size"), sizes
    )


def test_handles_dense_cluster_too_large_for_cross_join(spark):
    """Half of the 60,000 stations have identical coordinates, and the rest form an adjacent dense grid."""
    index = greatest(col("id") - 30_000, lit(0))
    stations_df = spark.range(60_000).select(
        format_string("S%06d", "id").alias("station_id"),
        (floor(index / 200) * 1e-4).alias("latitude"),
        (index % 200 * 1e-4).alias("longitude"),
    )
    summary_df = nearest_stations(stations_df).agg(
        F.count("*"), count_if(col("distance_m") == 0), F.max("distance_m")
    )
    assert_rows(summary_df, [(300_000, 150_005, 22)])
    assert_rows(
        assign_station_sites(stations_df).groupBy("site_id", "site_size").count(),
        [("S000000", 60_000, 60_000)],
    )


@pytest.mark.parametrize("ids_follow_latitude", [False, True])
def test_neighbours_in_two_metre_cluster_match_brute_force(
    spark, tmp_path, ids_follow_latitude
):
    rng = random.Random(7)
    positions = generate_random_positions(
        rng, 700, 47, 8, 0.001 * DEGREES_PER_KM
    ) + generate_random_positions(rng, 30, 47, 8, 0.02 * DEGREES_PER_KM)
    ordered = sorted(positions) if ids_follow_latitude else positions
    data_dir = write_data_folder(
        tmp_path,
        stations=[(station(n), *position) for n, position in enumerate(ordered)],
    )
    neighbours_df = nearest_stations(read_table(spark, data_dir, "stations"))
    assert_rows(neighbours_df, run_sql(data_dir, get_sql("nearest_stations")))


def test_avoids_join_explosion_for_50k_stations_within_one_metre(
    spark, tmp_path, monkeypatch
):
    """Comparing all 2.5 billion pairs would take hours, so each join must produce under 100 rows per station."""
    positions = generate_random_positions(
        random.Random(8), 50_000, 0, 0, 0.0005 * DEGREES_PER_KM
    )
    data_dir = write_data_folder(
        tmp_path,
        stations=[(station(n), *position) for n, position in enumerate(positions)],
    )

    def join_with_size_check(*args):
        joined_df = salted_join(*args)
        assert joined_df.limit(100 * len(positions)).count() < 100 * len(positions)
        return joined_df

    monkeypatch.setattr(neighbours, "salted_join", join_with_size_check)
    neighbours_pdf = (
        nearest_stations(read_table(spark, data_dir, "stations"))
        .toPandas()
        .sort_values(["station_id", "place"])
    )
    positions_m = np.array(positions) / DEGREES_PER_KM * 1000
    for index in range(0, len(positions), 500):
        tied = np.flatnonzero(
            np.linalg.norm(positions_m - positions_m[index], axis=1) < 0.5
        )
        assert list(neighbours_pdf["neighbour_id"][5 * index : 5 * index + 5]) == list(
            map(station, tied[tied != index][:5])
        )


def test_heat_event_merges_overlapping_waves_transitively_across_date_line(
    spark, tmp_path
):
    longitudes = {"A": 179.6, "B": -179.6, "C": -178.8, "far": -177.8}
    data_dir = write_data_folder(
        tmp_path,
        stations=[
            (station_id, 0.0, longitude) for station_id, longitude in longitudes.items()
        ],
    )
    spans = [
        ("B", 1, 3),
        ("A", 1, 4),
        ("C", 3, 7),
        ("B", 7, 9),
        ("far", 1, 9),
        ("unlisted", 1, 9),
        ("A", 10, 12),
    ]
    waves = [
        (station_id, date(2000, 1, start_day), date(2000, 1, end_day), 30.0 + end_day)
        for station_id, start_day, end_day in spans
    ]
    waves_df = spark.createDataFrame(
        waves, "station_id STRING, start_date DATE, end_date DATE, peak_c DOUBLE"
    )
    events_df = detect_regional_heat_events(
        waves_df, read_table(spark, data_dir, "stations")
    )
    assert_rows(
        events_df, [(date(2000, 1, 1), "A", date(2000, 1, 9), 3, 4, 15, 3, 39.0)]
    )


def test_connected_components_of_long_chains(spark):
    edges_df = (
        spark.range(2_000).where("id % 500 != 499").selectExpr("id AS a", "id + 1 AS b")
    )
    labels = dict(sorted_rows(connected_components(edges_df)))
    assert len(labels) == 2_000
    assert len(set(labels.values())) == 4
    assert all(node // 500 == label // 500 for node, label in labels.items())
