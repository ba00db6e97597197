"""Tests for the geospatial neighbour operators."""

import math
from pathlib import Path
from random import Random

import pytest

from tests.building import write_data_dir, make_df, make_temp_rows, temp_series
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from vanewatch import schemas
from vanewatch.functions.geo import EARTH_RADIUS_KM, to_cartesian
from vanewatch.operators import geography
from vanewatch.operators.nearby import condensed_radius_join
from vanewatch.plans.catalog import QUERIES
from vanewatch.sources.workspace import get_checkpoint_dir


def make_equator_cities(spark, cities: list[tuple]):
    """Build roster and temperature DataFrames from `(km east of the date line, temperature)`; IDs start at 0."""
    roster = [
        (
            city_id,
            f"P{city_id}",
            "XA",
            0.0,
            math.degrees(east_km / EARTH_RADIUS_KM) % 360 - 180,
            0,
        )
        for city_id, (east_km, _) in enumerate(cities)
    ]
    temps = [(0, f"P{city_id}", value) for city_id, (_, value) in enumerate(cities)]
    return make_df(spark, schemas.ROSTER, roster), temp_series(spark, temps)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Data directory with scattered cities and dense clusters, one without readings and one isolated."""
    rng, roster, temps = Random(11), [], []
    # (centre longitude in degrees, spread in degrees, number of cities, fraction with a reading)
    clusters = [
        (0, 0.02, 200, 0.7),
        (0.45, 0.02, 40, 0),
        (0.4, 0.7, 60, 0.05),
        (9, 0.01, 81, 1),
    ]
    for centre_lon, spread, num_cities, reporting_rate in clusters:
        for city_id in range(len(roster), len(roster) + num_cities):
            latitude = rng.uniform(-spread, spread)
            longitude = centre_lon + rng.uniform(-spread, spread)
            roster.append((city_id, f"P{city_id}", "XA", latitude, longitude, 0))
            temps.append(
                (
                    0,
                    f"P{city_id}",
                    rng.randrange(300) / 8 if rng.random() < reporting_rate else None,
                )
            )
    return write_data_dir(
        tmp_path_factory.mktemp("crowded"),
        polled_cities=roster,
        temp_series=make_temp_rows(temps),
    )


def test_neighbours_exclude_self_but_include_colocated_cities(spark):
    cities = [(-20, 10.0), (-20, 12.0), (29.9, 40.0), (80, 0.0), (0, None)]
    comparison_df = geography.compare_with_neighbours(
        *make_equator_cities(spark, cities)
    ).drop("city", "avg_temp_c")
    assert_same_rows(
        rows_of(comparison_df),
        [
            (0, 2, 26.0, True),
            (1, 2, 25.0, True),
            (2, 2, 11.0, True),
            (3, 0, None, False),
        ],
    )


def test_city_below_threshold_splits_connected_region(spark):
    cities = [(49.9 * (i - 10), 19.9 if i == 25 else 20.0 + i) for i in range(30)]
    regions_df = geography.find_regions_above_threshold(
        *make_equator_cities(spark, cities)
    ).drop("city")
    expected = [
        *[(i, 0, 25, 44.0) for i in range(25)],
        *[(i, 26, 4, 49.0) for i in range(26, 30)],
    ]
    assert_same_rows(rows_of(regions_df), expected)


def test_imputation_propagates_from_both_ends_of_chain(spark):
    cities = [
        (-80, 0.0),
        (-40, None),
        (-40, None),
        (0, None),
        (40, None),
        (80, 30.0),
        (500, None),
    ]
    imputed_df = geography.impute_from_neighbours(
        *make_equator_cities(spark, cities)
    ).drop("city")
    assert_same_rows(
        rows_of(imputed_df),
        [
            (0, 0.0, 0),
            (1, 0.0, 1),
            (2, 0.0, 1),
            (3, 10.0, 2),
            (4, 30.0, 1),
            (5, 30.0, 0),
            (6, None, None),
        ],
    )


def test_imputing_long_chain_checkpoints_only_each_frontier(spark):
    existing_checkpoints = set(Path(get_checkpoint_dir(spark)).glob("spread-*"))
    cities = [(0, 7.0), *[(45 * hop, None) for hop in range(1, 51)], (9_000, None)]
    imputed_df = geography.impute_from_neighbours(
        *make_equator_cities(spark, cities)
    ).drop("city")
    assert_same_rows(
        rows_of(imputed_df), [*[(hop, 7.0, hop) for hop in range(51)], (51, None, None)]
    )
    (checkpoint_path,) = (
        set(Path(get_checkpoint_dir(spark)).glob("spread-*")) - existing_checkpoints
    )
    assert spark.read.parquet(str(checkpoint_path)).count() == 51


@pytest.mark.parametrize("name", ["neighbour_temperature_check", "fill_silent_cities"])
def test_dense_region_matches_all_pairs_sql(spark, tmp_path, name):
    rng = Random(12)
    points = [(rng.uniform(0, 0.6), rng.uniform(0, 2.2)) for _ in range(1_800)]
    points += [(rng.uniform(0.3, 0.31), rng.uniform(0.3, 0.31)) for _ in range(900)]
    roster = [(i, f"P{i}", "XA", *point, 0) for i, point in enumerate(points)]
    temps = [
        (0, f"P{i}", rng.randrange(9_000) / 256)
        for i, (_, longitude) in enumerate(points)
        if longitude < 0.8
    ]
    data_dir = write_data_dir(
        tmp_path, polled_cities=roster, temp_series=make_temp_rows(temps)
    )
    assert_matches_sql(QUERIES[name].run(spark, data_dir), QUERIES[name].sql, data_dir)


@pytest.mark.parametrize(
    "name", ["neighbour_temperature_check", "warm_regions", "fill_silent_cities"]
)
def test_dense_clusters_match_all_pairs_sql(spark, crowded_dir, either_plan, name):
    assert_matches_sql(
        QUERIES[name].run(spark, crowded_dir), QUERIES[name].sql, crowded_dir
    )


def test_radius_join_aggregates_dense_cluster_instead_of_enumerating_pairs(spark):
    coordinates_df = spark.range(2_000).selectExpr(
        "id % 50 / 500 AS north", "id div 50 / 500 AS east"
    )
    sites_df = coordinates_df.select(to_cartesian("north", "east").alias("site"))
    pairs_df = condensed_radius_join(
        sites_df,
        sites_df.toDF("other_site"),
        50,
        condense=lambda df: df.groupBy("cube", "other_site").count(),
    )
    assert rows_of(pairs_df.select("count")) == [(2_000,)] * 2_000
