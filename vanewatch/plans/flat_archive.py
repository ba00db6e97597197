"""Queries over the columnar archive."""

from pyspark.sql import DataFrame, SparkSession

from vanewatch.jobs.archive import rebuild_snapshot, validate_archive
from vanewatch.models.climates import cluster_climates
from vanewatch.operators import climate
from vanewatch.operators.clipping import compute_sigma_clipped_averages
from vanewatch.operators.observations import preview_metrics
from vanewatch.sources.tables import read_table, get_table_path
from vanewatch.sources.workspace import Workspace


def preview_archive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twenty arbitrary archived observations with their temperature, humidity and wind speed."""
    return preview_metrics(read_table(spark, data_dir, "flat_observations"))


def city_average_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of each city's mean temperature over the whole archive, and return it."""
    return rebuild_snapshot(
        spark,
        get_table_path(data_dir, "flat_observations"),
        Workspace(spark, "snapshot") / "cities",
    )


CITY_AVERAGE_SNAPSHOT_SQL = (
    "SELECT city, avg(temperature_c) AS avg_temp_c FROM flat_observations GROUP BY city"
)


def validate_flat_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into clean and quarantined rows, and report missing and out-of-range values per city."""
    return validate_archive(
        spark,
        get_table_path(data_dir, "flat_observations"),
        Workspace(spark, "validate") / "checked",
    )


VALIDATE_FLAT_ARCHIVE_SQL = """
SELECT city, count(*) AS observations, count(*) FILTER (has_null) AS incomplete,
       count(*) FILTER (odd_temperature) AS bad_temperature, count(*) FILTER (odd_humidity) AS bad_humidity,
       count(*) FILTER (odd_wind) AS bad_wind,
       count(*) FILTER (NOT (has_null OR odd_temperature OR odd_humidity OR odd_wind)) AS clean
FROM (SELECT city,
             city IS NULL OR country IS NULL OR temperature_c IS NULL OR humidity IS NULL OR wind_speed IS NULL
               OR weather_description IS NULL AS has_null,
             temperature_c NOT BETWEEN -90 AND 60 AS odd_temperature, humidity NOT BETWEEN 0 AND 100 AS odd_humidity,
             wind_speed < 0 AS odd_wind
      FROM flat_observations)
GROUP BY city"""


def country_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature, humidity and wind speed per city, per country and overall."""
    return climate.rollup_metrics(read_table(spark, data_dir, "flat_observations"))


COUNTRY_CITY_ROLLUP_SQL = """
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level, country, city,
       count(*) AS observations, avg(temperature_c) AS avg_temp_c, avg(humidity) AS avg_humidity,
       avg(wind_speed) AS avg_wind_speed
FROM flat_observations GROUP BY ROLLUP (country, city)"""


def description_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's weather conditions by their share of observations."""
    return climate.rank_conditions_by_frequency(
        read_table(spark, data_dir, "flat_observations")
    )


DESCRIPTION_SHARES_SQL = """
SELECT *, observations / sum(observations) OVER (PARTITION BY city) AS share,
       row_number() OVER (PARTITION BY city ORDER BY observations DESC, description)::INTEGER AS position
FROM (SELECT city, lower(trim(weather_description, ' ')) AS description, count(*) AS observations
      FROM flat_observations WHERE description <> '' GROUP BY ALL)"""


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's approximate 5th, 50th and 95th temperature percentiles."""
    return climate.compute_city_percentiles(
        read_table(spark, data_dir, "flat_observations")
    )


def clipped_city_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean temperature after removing outliers by iterative sigma clipping."""
    return compute_sigma_clipped_averages(
        read_table(spark, data_dir, "flat_observations")
    )


CLIPPED_CITY_AVERAGE_SQL = """
WITH RECURSIVE passes AS (
  SELECT city, 0 AS pass, count(*) AS total, list(temperature_c) AS remaining
  FROM flat_observations WHERE temperature_c IS NOT NULL GROUP BY city
  UNION ALL
  SELECT city, pass + 1, total, list_filter(remaining, lambda value: abs(value - mean) <= 3 * sd + 1e-9)
  FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS sd FROM passes WHERE pass < 10))
SELECT city, len(remaining) AS kept, total - kept AS discarded, list_avg(remaining) AS avg_temp_c
FROM passes WHERE pass = 10"""


def cluster_city_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four climate types by mean temperature, humidity and wind speed."""
    return cluster_climates(read_table(spark, data_dir, "flat_observations"))
