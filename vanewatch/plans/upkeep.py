"""Maintenance plans that backfill, deduplicate, downsample and normalize the stored series."""

from pyspark.sql import DataFrame, SparkSession

from vanewatch.jobs.backfill import backfill_counts, backfill_temperatures
from vanewatch.jobs.series import write_deduplicated, write_downsampled, write_respelt
from vanewatch.plans.sql_views import COUNTS_CTE, MESSAGES_CTE, TEMPS_CTE
from vanewatch.sources.messages import open_retained_messages
from vanewatch.sources.serving import ServingFolder
from vanewatch.sources.tables import get_table_path
from vanewatch.sources.workspace import Workspace


def backfill_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute counts from all retained messages and upsert them into a copy of the count series."""
    target = Workspace(spark, "backfill-counts") / "series"
    return backfill_counts(
        spark, open_retained_messages(data_dir), ServingFolder(data_dir), target
    )


BACKFILL_COUNT_SERIES_SQL = f"""
WITH {MESSAGES_CTE}, {COUNTS_CTE},
fresh AS (SELECT time_bucket(INTERVAL 10 SECOND, message_ts) AS window_start, count(*) AS n FROM messages GROUP BY 1),
kept AS (SELECT window_start, max(events) AS n FROM counts GROUP BY 1)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, coalesce(fresh.n, kept.n) AS events,
       CASE WHEN fresh.n IS NULL THEN 'kept' WHEN kept.n IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM fresh FULL JOIN kept USING (window_start)"""


def backfill_temp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute per-minute averages from all retained messages and upsert them into a copy of the temperature series."""
    target = Workspace(spark, "backfill-temperatures") / "series"
    return backfill_temperatures(
        spark, open_retained_messages(data_dir), ServingFolder(data_dir), target
    )


BACKFILL_TEMP_SERIES_SQL = f"""
WITH {MESSAGES_CTE}, {TEMPS_CTE},
fresh AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, message_ts) AS minute, city, avg(temperature_c) AS mean_c
  FROM messages GROUP BY ALL),
kept AS (SELECT window_start AS minute, city, max(avg_temp_c) AS mean_c FROM temps GROUP BY ALL)
SELECT coalesce(fresh.minute, kept.minute) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       coalesce(fresh.city, kept.city) AS city, if(fresh.minute IS NULL, kept.mean_c, fresh.mean_c) AS avg_temp_c,
       CASE WHEN fresh.minute IS NULL THEN 'kept' WHEN kept.minute IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM fresh FULL JOIN kept ON fresh.minute = kept.minute AND fresh.city IS NOT DISTINCT FROM kept.city"""


def deduplicate_temp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the temperature series without the duplicates left by retried appends, flagging conflicting values."""
    return write_deduplicated(
        spark, ServingFolder(data_dir), Workspace(spark, "deduplicate") / "series"
    )


DEDUPLICATE_TEMP_SERIES_SQL = f"""
WITH {TEMPS_CTE}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, city, max(avg_temp_c) AS avg_temp_c,
       count(*) AS copies, count(DISTINCT [temps.avg_temp_c]) > 1 AS conflicting
FROM temps GROUP BY window_start, city"""


def downsample_temp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the temperature series with older data rolled up to hours and recent data kept at minute resolution."""
    return write_downsampled(
        spark, ServingFolder(data_dir), Workspace(spark, "downsample") / "series"
    )


DOWNSAMPLE_TEMP_SERIES_SQL = f"""
WITH {TEMPS_CTE},
cut_off AS (SELECT time_bucket(INTERVAL 1 HOUR, max(window_start)) - INTERVAL 2 HOUR FROM points),
sized AS (
  SELECT city, avg_temp_c AS value, size, time_bucket(size, window_start) AS start
  FROM (SELECT *, if(window_start < (FROM cut_off), INTERVAL 1 HOUR, INTERVAL 1 MINUTE) AS size FROM points))
SELECT city, start AS window_start, start + size AS window_end, count(*) AS points,
       avg(value) AS avg_temp_c, min(value) AS min_temp_c, max(value) AS max_temp_c
FROM sized GROUP BY city, start, size"""


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the temperature series, merging case, padding and Unicode variants into the roster's city names."""
    target = Workspace(spark, "spellings") / "series"
    return write_respelt(
        spark,
        ServingFolder(data_dir),
        get_table_path(data_dir, "polled_cities"),
        target,
    )


MERGE_CITY_SPELLINGS_SQL = f"""
WITH {TEMPS_CTE},
names AS (SELECT DISTINCT city AS name FROM polled_cities WHERE city IS NOT NULL),
forms AS (SELECT nfc_normalize(lower(trim(name, ' '))) AS plain, min(name) AS first_name FROM names GROUP BY plain),
renamed AS (
  SELECT temps.*, coalesce(name, first_name) AS target
  FROM temps LEFT JOIN names ON name = city LEFT JOIN forms ON plain = nfc_normalize(lower(trim(city, ' '))))
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, coalesce(target, city) AS city,
       max(avg_temp_c) AS avg_temp_c, count(*) AS stored_rows,
       count(*) FILTER (target <> renamed.city) AS renamed_rows, count(target) > 0 AS listed
FROM renamed GROUP BY 1, 3"""
