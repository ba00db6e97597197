"""Queries over the date-partitioned archive of JSON objects."""

from pyspark.sql import DataFrame, SparkSession

from vanewatch.jobs.archive import compact_objects, summarise_days
from vanewatch.jobs.flows import run_dated_path
from vanewatch.models import descriptions, forecast
from vanewatch.operators import climate
from vanewatch.operators.observations import parse_archive_readings
from vanewatch.operators.quality import audit_archive_partitions
from vanewatch.plans.sql_views import MESSAGES_CTE, READINGS_CTE
from vanewatch.sources.messages import open_retained_messages
from vanewatch.sources.tables import read_table, get_table_path
from vanewatch.sources.workspace import Workspace


def compact_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the JSON objects into typed Parquet partitioned by day, quarantine malformed ones, and return the table."""
    workspace = Workspace(spark, "compact")
    return compact_objects(
        spark,
        get_table_path(data_dir, "archive_objects"),
        workspace / "readings",
        workspace / "quarantine",
    )


COMPACT_JSON_ARCHIVE_SQL = f"""
WITH {READINGS_CTE}
SELECT object_key, event_time, event_time::DATE AS event_date, * EXCLUDE (object_key, event_time) FROM readings"""


def archive_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily partition's size and its counts of malformed objects and objects in the wrong partition."""
    return audit_archive_partitions(read_table(spark, data_dir, "archive_objects"))


ARCHIVE_FOLDER_AUDIT_SQL = f"""
WITH {READINGS_CTE}
SELECT folder, count(*) AS objects, sum(strlen(json_text))::BIGINT AS total_bytes,
       count(*) FILTER (event_time IS NULL) AS unreadable,
       count(*) FILTER (strftime(event_time, 'year=%Y/month=%m/day=%d') <> folder) AS misplaced,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM (SELECT *, regexp_replace(object_key, '/?[^/]*$', '') AS folder FROM objects) GROUP BY folder"""


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily weather summary per city, partitioned by day, and return it."""
    return summarise_days(
        spark,
        get_table_path(data_dir, "archive_objects"),
        Workspace(spark, "daily") / "summary",
    )


_DAILY_SUMMARY = """
dated AS (
  SELECT *, event_time::DATE AS event_date, count(*) OVER (PARTITION BY event_date, city, weather_description) AS votes
  FROM readings)
SELECT event_date, city, count(*) AS readings, min(temperature_c) AS min_temp_c, avg(temperature_c) AS avg_temp_c,
       max(temperature_c) AS max_temp_c, avg(humidity) AS avg_humidity, max(wind_speed) AS max_wind_speed,
       any_value(weather_description ORDER BY votes DESC, weather_description) AS usual_description
FROM dated GROUP BY event_date, city"""

DAILY_CITY_SUMMARY_SQL = f"WITH {READINGS_CTE}, {_DAILY_SUMMARY}"


def messages_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: archive messages as JSON, then summarize weather by city and arrival date."""
    workspace = Workspace(spark, "dated-path")
    return run_dated_path(
        spark,
        open_retained_messages(data_dir),
        workspace / "archive",
        workspace / "summary",
        workspace / "progress",
    )


MESSAGES_TO_DAILY_SUMMARY_SQL = f"""
WITH {MESSAGES_CTE}, readings AS (SELECT *, received_at AS event_time FROM messages), {_DAILY_SUMMARY}"""


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean temperature by local hour of day."""
    readings_df = _load_archive_readings(spark, data_dir, "city", "temperature_c")
    return climate.compute_diurnal_profile(
        readings_df, read_table(spark, data_dir, "polled_cities")
    )


LOCAL_HOUR_PROFILE_SQL = f"""
WITH {READINGS_CTE},
offsets AS (SELECT city, arg_min_null(utc_offset_s, city_id) AS offset_s FROM polled_cities GROUP BY city)
SELECT city, hour(event_time + to_seconds(offset_s))::INTEGER AS local_hour, count(*) AS readings,
       avg(temperature_c) AS avg_temp_c
FROM readings JOIN offsets USING (city) WHERE temperature_c BETWEEN -90 AND 60 AND offset_s IS NOT NULL GROUP BY ALL"""


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's weather condition history as SCD Type 2 validity intervals."""
    return climate.build_condition_history(
        _load_archive_readings(spark, data_dir, "city", "weather_description")
    )


WEATHER_SPELLS_SQL = f"""
WITH {READINGS_CTE},
marked AS (
  SELECT *, weather_description IS DISTINCT FROM lag(weather_description) OVER (
    PARTITION BY city ORDER BY event_time, object_key) AS changed
  FROM readings WHERE city IS NOT NULL AND weather_description IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY city ORDER BY event_time, object_key) AS spell_no FROM marked)
SELECT city, spell_no, weather_description, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY city ORDER BY spell_no) AS valid_to, count(*) AS readings
FROM numbered GROUP BY city, spell_no, weather_description"""


def city_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each city's temperatures to detect warming or cooling trends."""
    return climate.compute_temperature_trends(
        _load_archive_readings(spark, data_dir, "city", "temperature_c")
    )


CITY_TEMPERATURE_TREND_SQL = f"""
WITH {READINGS_CTE}
SELECT city, count(*) AS readings, avg(temperature_c) AS avg_temp_c, regr_slope(temperature_c, days) AS slope_c_per_day
FROM (SELECT *, (epoch_us(event_time) - min(epoch_us(event_time)) OVER (PARTITION BY city)) / 86400e6 AS days
      FROM readings WHERE city IS NOT NULL AND temperature_c BETWEEN -90 AND 60)
GROUP BY city HAVING max(days) >= 1"""


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hour-ahead temperature forecasts on the archive's last day, training on the preceding days."""
    return forecast.backtest(
        _load_archive_readings(spark, data_dir, "city", "temperature_c")
    )


def predict_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing descriptions from temperature, humidity and wind speed, and evaluate on the last day."""
    readings_df = _load_archive_readings(
        spark,
        data_dir,
        "temperature_c",
        "humidity",
        "wind_speed",
        "weather_description",
    )
    return descriptions.impute_and_evaluate(readings_df)


def _load_archive_readings(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return parse_archive_readings(
        read_table(spark, data_dir, "archive_objects"), fields
    )
