"""Derived views and data quality checks for the stored time series."""

from pyspark.sql import DataFrame, SparkSession

from vanewatch.operators import series, series_checks
from vanewatch.plans.sql_views import COUNTS_CTE, TEMPS_CTE
from vanewatch.sources.tables import read_table

_STEPS = """
steps AS (
  SELECT *, lag(window_start) OVER by_time AS previous_start, lag(avg_temp_c) OVER by_time AS previous_c,
         date_diff('minute', previous_start, window_start) AS gap
  FROM points WINDOW by_time AS (PARTITION BY city ORDER BY window_start))"""


def interpolated_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to one-minute intervals, linearly interpolating gaps of up to 30 minutes."""
    return series.interpolate(read_table(spark, data_dir, "temp_series"))


INTERPOLATED_MINUTE_SERIES_SQL = f"""
WITH {TEMPS_CTE}, {_STEPS}
SELECT *, false AS interpolated FROM points
UNION ALL
SELECT city, previous_start + to_minutes(nth), previous_c + (avg_temp_c - previous_c) * nth / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS nth FROM steps WHERE gap <= 30)"""


def event_rate_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per 10-second window, zero-filling missing windows, with a five-minute moving average."""
    return series.zero_fill_counts(read_table(spark, data_dir, "count_series"))


EVENT_RATE_WITH_ZEROS_SQL = f"""
WITH {COUNTS_CTE},
calendar AS (
  SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 10 SECOND)) AS window_start FROM counts)
SELECT window_start, coalesce(largest, 0) AS events, largest IS NOT NULL AS stored,
       avg(coalesce(largest, 0)) OVER (ORDER BY window_start ROWS 29 PRECEDING) AS moving_avg
FROM calendar LEFT JOIN (SELECT window_start, max(events) AS largest FROM counts GROUP BY 1) USING (window_start)"""


def rolling_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean, min and max temperature over the trailing hour, for every minute with data."""
    return series.compute_rolling_temperature(
        read_table(spark, data_dir, "temp_series")
    )


ROLLING_CITY_TEMPERATURE_SQL = f"""
WITH {TEMPS_CTE}
SELECT *, count(*) OVER span AS points, avg(avg_temp_c) OVER span AS mean_c,
       min(avg_temp_c) OVER span AS min_c, max(avg_temp_c) OVER span AS max_c
FROM points WINDOW span AS (PARTITION BY city ORDER BY window_start RANGE INTERVAL 59 MINUTE PRECEDING)"""


def smoothed_city_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each city's temperatures to reduce sensor noise in charts."""
    return series.smooth_exponentially(read_table(spark, data_dir, "temp_series"))


SMOOTHED_CITY_TEMPERATURE_SQL = f"""
WITH {TEMPS_CTE}
SELECT *, list_reduce(list(avg_temp_c) OVER (PARTITION BY city ORDER BY window_start),
                      lambda smoothed, value: 0.2 * value + 0.8 * smoothed) AS smoothed_c
FROM points"""


def hourly_hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest cities per hour, with each city's rank in the previous hour."""
    return series.rank_hottest_cities_per_hour(
        read_table(spark, data_dir, "temp_series")
    )


HOURLY_HOTTEST_CITIES_SQL = f"""
WITH {TEMPS_CTE},
boards AS (
  SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY closing_c DESC, city)::INTEGER AS position,
         city, closing_c AS avg_temp_c
  FROM (SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start, city,
               arg_max(avg_temp_c, window_start) AS closing_c FROM points GROUP BY ALL))
SELECT board.*, earlier.position AS previous_position
FROM boards board
LEFT JOIN boards earlier ON earlier.city = board.city AND earlier.hour_start = board.hour_start - INTERVAL 1 HOUR
WHERE board.position <= 10"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's per-minute series."""
    return series_checks.find_gaps(read_table(spark, data_dir, "temp_series"))


SERIES_GAPS_SQL = f"""
WITH {TEMPS_CTE}, {_STEPS}
SELECT city, previous_start + INTERVAL 1 MINUTE AS gap_start, window_start AS gap_end, gap - 1 AS missing_minutes
FROM steps WHERE gap > 1"""


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare polled cities with the served series to identify live, stale, never-reported and unlisted cities."""
    cities_df = read_table(spark, data_dir, "polled_cities")
    temps_df = read_table(spark, data_dir, "temp_series")
    return series_checks.check_freshness(cities_df, temps_df)


CITY_FRESHNESS_SQL = f"""
WITH {TEMPS_CTE}
SELECT *, CASE WHEN minutes_behind IS NULL THEN 'never' WHEN minutes_behind > 10 THEN 'stale' ELSE 'live' END AS status
FROM (SELECT city, coalesce(entries, 0) AS roster_entries, window_start AS last_window,
             date_diff('minute', window_start, (SELECT max(window_start) FROM temps)) AS minutes_behind
      FROM (SELECT city, count(*) AS entries FROM polled_cities GROUP BY city) FULL JOIN latest USING (city))
WHERE city IS NOT NULL"""


def stuck_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least 20 consecutive identical minute averages for each city."""
    return series_checks.find_constant_runs(read_table(spark, data_dir, "temp_series"))


STUCK_TEMPERATURES_SQL = f"""
WITH {TEMPS_CTE}, {_STEPS}
SELECT city, min(window_start) AS first_window, max(window_start) AS last_window, count(*) AS points, avg_temp_c
FROM (SELECT *, count(*) FILTER (avg_temp_c <> previous_c) OVER (PARTITION BY city ORDER BY window_start) AS run
      FROM steps)
GROUP BY city, run, avg_temp_c HAVING count(*) >= 20"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minute averages that are outliers relative to the same city's preceding hour."""
    return series_checks.detect_anomalies(read_table(spark, data_dir, "temp_series"))


TEMPERATURE_ANOMALIES_SQL = f"""
WITH {TEMPS_CTE}
SELECT *, count(*) OVER baseline AS baseline_points, avg(avg_temp_c) OVER baseline AS baseline_mean_c,
       greatest(stddev_samp(avg_temp_c) OVER baseline, 0.5) AS baseline_sd_c
FROM points
WINDOW baseline AS (
  PARTITION BY city ORDER BY window_start RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY baseline_points >= 10 AND abs(avg_temp_c - baseline_mean_c) > 4 * baseline_sd_c"""
