"""Geospatial queries over the latest temperatures."""

from pyspark.sql import DataFrame, SparkSession

from vanewatch.operators import geography
from vanewatch.plans.sql_views import PLACES_CTE
from vanewatch.sources.tables import read_table


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's latest temperature with the median within 50 km to detect faulty sensors."""
    return geography.compare_with_neighbours(*_load_roster_and_series(spark, data_dir))


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH {PLACES_CTE}
SELECT city_id, city, avg_temp_c, count(other_c) AS neighbours, median(other_c) AS neighbour_median_c,
       count(other_c) >= 2 AND abs(avg_temp_c - neighbour_median_c) > 8 AS suspect
FROM places LEFT JOIN neighbours USING (city_id) WHERE avg_temp_c IS NOT NULL GROUP BY city_id, city, avg_temp_c"""


def warm_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbouring locations at or above 20 degrees Celsius into contiguous regions (connected components)."""
    return geography.find_regions_above_threshold(
        *_load_roster_and_series(spark, data_dir)
    )


WARM_REGIONS_SQL = f"""
WITH RECURSIVE {PLACES_CTE},
reach AS (
  SELECT city_id, city, city_id AS reached, avg_temp_c AS reached_c FROM places WHERE avg_temp_c >= 20
  UNION
  SELECT reach.city_id, city, other_id, other_c
  FROM reach JOIN neighbours ON neighbours.city_id = reached WHERE other_c >= 20)
SELECT city_id, city, min(reached) AS region_id, count(*) AS region_size, max(reached_c) AS region_max_c
FROM reach GROUP BY city_id, city"""


def fill_silent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute current temperatures for locations with no recent data by propagating values from their neighbours."""
    return geography.impute_from_neighbours(*_load_roster_and_series(spark, data_dir))


FILL_SILENT_CITIES_SQL = f"""
WITH RECURSIVE {PLACES_CTE},
filled (city_id, temperature_c, fill_round) USING KEY (city_id) AS (
  SELECT city_id, avg_temp_c, 0
  FROM places WHERE window_start >= (SELECT max(window_start) FROM temps) - INTERVAL 10 MINUTE
  UNION ALL
  SELECT neighbours.city_id, avg(temperature_c), max(fill_round) + 1
  FROM filled JOIN neighbours ON other_id = filled.city_id
  WHERE neighbours.city_id NOT IN (SELECT city_id FROM recurring.filled) GROUP BY neighbours.city_id)
SELECT city_id, city, temperature_c, fill_round FROM places LEFT JOIN filled USING (city_id)"""


def _load_roster_and_series(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "polled_cities"), read_table(
        spark, data_dir, "temp_series"
    )
