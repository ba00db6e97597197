"""Spatial analyses that compare places with their neighbours.

Places with identical coordinates, such as a roster's default location, are first grouped into a single *site*.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions import geo
from vanewatch.operators.components import connected_components
from vanewatch.operators.medians import compute_median_candidates
from vanewatch.operators.nearby import join_by_cube, radius_join
from vanewatch.operators.series import get_latest_value_per_city
from vanewatch.operators.series_checks import STALE_AFTER_MINUTES, minutes_behind
from vanewatch.operators.skew import LookupTable
from vanewatch.operators.spreading import propagate_means
from vanewatch.sources.workspace import checkpoint_eagerly

NEIGHBOUR_RADIUS_KM = 50


def get_geolocated_places(roster: DataFrame, temps: DataFrame) -> DataFrame:
    """Return roster entries that have both coordinates, with their `site` and latest temperature, joined on `city`."""
    places = roster.dropna(subset=["latitude", "longitude"]).select(
        "city_id", "city", geo.to_cartesian("latitude", "longitude").alias("site")
    )
    return LookupTable(get_latest_value_per_city(temps)).attach(
        places, ["city"], spread_by="city_id", how="left"
    )


def compare_with_neighbours(
    roster: DataFrame,
    temps: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    tolerance_c: float = 8,
) -> DataFrame:
    """Compare each place's latest temperature with its neighbours' median and flag outliers as `suspect`.

    Flagging requires at least two neighbours. All places at a site share the same sorted values, minus one copy of
    their own, so three median candidates are computed once per site and each place derives its median from those.
    """
    temperature = F.col("avg_temp_c")
    neighbour_count = F.col("neighbours")
    places = checkpoint_eagerly(
        get_geolocated_places(roster, temps).where(temperature.isNotNull())
    )

    def get_candidate_excluding_self(index: int) -> Column:
        return F.when(
            F.col("middles")[index] < temperature, F.col("middles")[index]
        ).otherwise(F.col("middles")[index + 1])

    median = F.when(neighbour_count % 2 == 1, get_candidate_excluding_self(0)).when(
        neighbour_count > 0,
        (get_candidate_excluding_self(0) + get_candidate_excluding_self(1)) / 2,
    )
    is_suspect = (neighbour_count >= 2) & (F.abs(temperature - median) > tolerance_c)
    return (
        LookupTable(_compute_neighbour_median_candidates(places, radius_km))
        .attach(places, ["site"], spread_by="city_id")
        .select(
            "city_id",
            "city",
            temperature,
            neighbour_count,
            median.alias("neighbour_median_c"),
            is_suspect.alias("suspect"),
        )
    )


def find_regions_above_threshold(
    roster: DataFrame,
    temps: DataFrame,
    threshold_c: float = 20,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Group places at or above `threshold_c` into regions: the connected components of the neighbour graph.

    Places are bucketed into blocks small enough that all places in a block are neighbours. One neighbouring pair is
    then enough to link two blocks, and the size of the block graph is bounded by the Earth's surface, not the roster.
    """
    chord_km = geo.chord_length_km(radius_km)
    block_km = chord_km / math.sqrt(3)
    above_threshold = get_geolocated_places(roster, temps).where(
        F.col("avg_temp_c") >= threshold_c
    )
    places = checkpoint_eagerly(
        above_threshold.withColumn(
            "block", geo.grid_cell_centre(F.col("site"), block_km)
        )
    )

    sites = places.select("block", "site").distinct()
    # Every site is within half of `chord_km` of its block's centre, so most blocks can be pruned by centre alone.
    centres = places.select(F.col("block").alias("other_site")).distinct()
    candidates = (
        radius_join(sites, centres, 1.5 * chord_km)
        .withColumnRenamed("other_site", "cube")
        .where("block < cube")
    )
    edges = join_by_cube(
        candidates,
        sites.toDF("cube", "other_site"),
        block_km,
        chord_km,
        how="left_semi",
    )
    components = connected_components(
        edges.select(F.to_json("block"), F.to_json("cube")).toDF("a", "b").distinct()
    )

    region_window = Window.partitionBy(F.coalesce("component", "node"))
    regions = (
        places.groupBy("block", F.to_json("block").alias("node"))
        .agg(
            F.min("city_id").alias("lowest_id"),
            F.count("*").alias("places"),
            F.max("avg_temp_c").alias("highest"),
        )
        .join(components, "node", "left")
        .select(
            "block",
            F.min("lowest_id").over(region_window).alias("region_id"),
            F.sum("places").over(region_window).alias("region_size"),
            F.max("highest").over(region_window).alias("region_max_c"),
        )
    )
    members = places.select("block", "city_id", "city")
    return (
        LookupTable(regions)
        .attach(members, ["block"], spread_by="city_id")
        .drop("block")
    )


def impute_from_neighbours(
    roster: DataFrame,
    temps: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    stale_after_minutes: int = STALE_AFTER_MINUTES,
) -> DataFrame:
    """Return each place's current temperature, imputing missing or stale values from its neighbours.

    An imputed value is the mean of the neighbours that got a value in an earlier round. `fill_round` is the number of
    hops from the nearest reporting place.
    """
    is_recent = minutes_behind("window_start", temps) <= stale_after_minutes
    places = checkpoint_eagerly(
        get_geolocated_places(roster, temps).withColumn(
            "own_c", F.when(is_recent, F.col("avg_temp_c"))
        )
    )
    observed_temp = F.col("own_c")
    place_count = F.count("*").alias("places")

    reporting = (
        places.where(observed_temp.isNotNull())
        .groupBy("site")
        .agg(place_count, F.avg(observed_temp).alias("mean_c"))
    )
    missing = places.where(observed_temp.isNull()).groupBy("site").agg(place_count)
    imputed = LookupTable(
        propagate_means(reporting, missing, geo.chord_length_km(radius_km))
    )
    return imputed.attach(places, ["site"], spread_by="city_id", how="left").select(
        "city_id",
        "city",
        F.coalesce(observed_temp, "mean_c").alias("temperature_c"),
        F.when(observed_temp.isNotNull(), 0)
        .otherwise(F.col("step"))
        .alias("fill_round"),
    )


def _compute_neighbour_median_candidates(
    places: DataFrame, radius_km: float
) -> DataFrame:
    """Return each site's `neighbours` count and three median candidates (`middles`).

    The candidates are drawn from all values within the radius, including the site's own.
    """
    readings = (
        places.groupBy("site", "avg_temp_c")
        .count()
        .toDF("other_site", "value", "places")
    )
    candidates = compute_median_candidates(
        places.select("site").distinct(), readings, geo.chord_length_km(radius_km)
    )
    return candidates.select(
        "site", (F.col("places") - 1).alias("neighbours"), "middles"
    )
