"""Queries for the dashboard's panels and charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.jobs.dashboard import refresh_dashboard
from vanewatch.jobs.flows import replay_dashboard
from vanewatch.operators import chart, dashboard
from vanewatch.operators.dashboard import Dashboard
from vanewatch.plans.sql_views import EVENT_TIME_PROGRESS_CTE, COUNTS_CTE, TEMPS_CTE
from vanewatch.sources.messages import open_retained_messages
from vanewatch.sources.serving import ServingFolder
from vanewatch.sources.tables import read_table
from vanewatch.sources.workspace import Workspace

FEATURED_CITIES = ("Aabrenor", "Oskavel", "Tirrowen")

_TOP_TEN = "top_ten AS (SELECT * FROM latest ORDER BY avg_temp_c DESC, city LIMIT 10)"
_RECENT_COUNTS = "recent_counts AS (FROM counts ORDER BY window_start DESC, events DESC, window_end LIMIT 300)"

# `grid` CTE: all minute and city combinations from `known`, with the observed, forward-filled and backward-filled values.
_GRID = """
grid AS (
  SELECT window_start, city, avg_temp_c AS own_c,
         last_value(avg_temp_c IGNORE NULLS) OVER (PARTITION BY city ORDER BY window_start) AS earlier_c,
         last_value(avg_temp_c IGNORE NULLS) OVER (PARTITION BY city ORDER BY window_start DESC) AS later_c
  FROM (SELECT city, unnest((SELECT list(DISTINCT window_start) FROM known)) AS window_start
        FROM (SELECT DISTINCT city FROM known))
  LEFT JOIN known USING (window_start, city))"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight dashboard panels in one refresh, using the default settings."""
    return refresh_dashboard(spark, ServingFolder(data_dir))


DASHBOARD_REFRESH_SQL = f"""
WITH {COUNTS_CTE}, {TEMPS_CTE}, {_TOP_TEN}, {_RECENT_COUNTS}
SELECT 'recent_temps' AS panel, window_start, city, avg_temp_c AS value FROM recent
UNION ALL SELECT 'cities', NULL, city, NULL FROM latest
UNION ALL SELECT 'events_total', NULL, NULL, count(*) FROM counts
UNION ALL SELECT 'avg_total', NULL, NULL, count(*) FROM temps
UNION ALL SELECT 'recent_events', window_start, NULL, events FROM recent_counts
UNION ALL SELECT 'latest_events', NULL, NULL, coalesce(arg_max(events, (window_start, events)), 0) FROM counts
UNION ALL SELECT 'latest', NULL, city, avg_temp_c FROM latest
UNION ALL SELECT 'top_ten', NULL, city, avg_temp_c FROM top_ten"""


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the city filter."""
    return dashboard.get_city_options(read_table(spark, data_dir, "temp_series"))


DISTINCT_CITIES_SQL = """
SELECT row_number() OVER (ORDER BY city)::INTEGER AS position, city FROM (SELECT DISTINCT city FROM temp_series)"""


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPIs: the row counts of the count and temperature series, and the latest event count."""
    counts_df = read_table(spark, data_dir, "count_series")
    temps_df = read_table(spark, data_dir, "temp_series")
    return dashboard.compute_headline_metrics(counts_df, temps_df)


DASHBOARD_KPIS_SQL = """
SELECT count(*) AS events_total, (SELECT count(*) FROM temp_series) AS avg_total,
       coalesce(arg_max(events, (window_start, events)), 0) AS latest_events
FROM count_series"""


def recent_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 count windows in chronological order, for the traffic chart."""
    return dashboard.get_recent_counts(read_table(spark, data_dir, "count_series"))


RECENT_EVENT_WINDOWS_SQL = f"""
WITH {COUNTS_CTE}, {_RECENT_COUNTS}
SELECT row_number() OVER (ORDER BY window_start, events, window_end)::INTEGER AS position, * FROM recent_counts"""


def recent_city_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 300 temperature rows across all cities, in chronological order."""
    return dashboard.get_recent_temperatures(read_table(spark, data_dir, "temp_series"))


RECENT_CITY_TEMPERATURES_SQL = f"""
WITH {TEMPS_CTE}
SELECT row_number() OVER (ORDER BY window_start, city, avg_temp_c DESC, window_end)::INTEGER AS position, *
FROM recent"""


def latest_temperature_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by their latest minute average, hottest first."""
    return dashboard.rank_cities_by_temperature(
        read_table(spark, data_dir, "temp_series")
    )


LATEST_TEMPERATURE_PER_CITY_SQL = f"""
WITH {TEMPS_CTE}
SELECT row_number() OVER (ORDER BY avg_temp_c DESC, city)::INTEGER AS position, city, avg_temp_c FROM latest"""


def top_hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest cities by latest minute average."""
    return dashboard.hottest_cities(read_table(spark, data_dir, "temp_series")).drop(
        "window_start"
    )


TOP_HOTTEST_CITIES_SQL = f"{LATEST_TEMPERATURE_PER_CITY_SQL} QUALIFY position <= 10"


def selected_city_panels(
    spark: SparkSession, data_dir: str, city: str = FEATURED_CITIES[0]
) -> DataFrame:
    """Return the three temperature panels, filtered to one city after each panel's limit is applied."""
    return Dashboard(city=city).temperature_panels(
        read_table(spark, data_dir, "temp_series")
    )


SELECTED_CITY_PANELS_SQL = f"""
WITH {TEMPS_CTE}, {_TOP_TEN}
FROM (SELECT 'recent_temps' AS panel, window_start, city, avg_temp_c FROM recent
      UNION ALL SELECT 'latest', NULL, city, avg_temp_c FROM latest
      UNION ALL SELECT 'top_ten', NULL, city, avg_temp_c FROM top_ten)
WHERE city = 'Aabrenor'"""


def recent_temperature_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent temperatures as a minute-by-city grid, forward-filled and then backward-filled."""
    grid_df = Dashboard().chart(read_table(spark, data_dir, "temp_series"))
    return grid_df.withColumn("filled", F.col("origin") != chart.OBSERVED).drop(
        "origin"
    )


RECENT_TEMPERATURE_CHART_SQL = f"""
WITH {TEMPS_CTE},
known AS (
  SELECT window_start, city, max(avg_temp_c) AS avg_temp_c
  FROM recent WHERE city IS NOT NULL AND avg_temp_c IS NOT NULL GROUP BY ALL), {_GRID}
SELECT window_start, city, coalesce(earlier_c, later_c) AS avg_temp_c, own_c IS NULL AS filled FROM grid"""


def temperature_chart_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled recent temperatures in wide format, with one row per minute and one column per city."""
    return Dashboard().wide_chart(read_table(spark, data_dir, "temp_series"))


def temperature_pivot(
    spark: SparkSession, data_dir: str, cities: tuple[str, ...] = FEATURED_CITIES
) -> DataFrame:
    """Pivot the given cities' full history to one row per minute and one lowercase column per city, without gap filling."""
    return chart.pivot_cities(
        read_table(spark, data_dir, "temp_series"),
        {city: city.lower() for city in cities},
    )


TEMPERATURE_PIVOT_SQL = f"""
WITH {TEMPS_CTE}
SELECT window_start, max(avg_temp_c) FILTER (city = 'Aabrenor') AS aabrenor,
       max(avg_temp_c) FILTER (city = 'Oskavel') AS oskavel, max(avg_temp_c) FILTER (city = 'Tirrowen') AS tirrowen
FROM points WHERE city IN ('Aabrenor', 'Oskavel', 'Tirrowen') GROUP BY window_start"""


def temperature_history_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history as a minute-by-city grid, forward- and then backward-filled, with each value's origin."""
    return chart.fill_grid(read_table(spark, data_dir, "temp_series"))


TEMPERATURE_HISTORY_FILLED_SQL = f"""
WITH {TEMPS_CTE}, known AS (FROM points), {_GRID}
SELECT window_start, city, coalesce(earlier_c, later_c) AS avg_temp_c,
       CASE WHEN own_c IS NOT NULL THEN 'observed' WHEN earlier_c IS NOT NULL THEN 'forward' ELSE 'backward' END
         AS origin
FROM grid"""


def messages_to_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages into the serving tables and return the city ranking and KPIs after each delivery."""
    serving_folder = ServingFolder(Workspace(spark, "live-dashboard") / "serving")
    # Rank on rounded means, because floating-point error depends on summation order and must not affect the ranking.
    return dashboard.rank_cities_per_refresh(
        replay_dashboard(spark, open_retained_messages(data_dir), serving_folder),
        "delivery_no",
        decimals=6,
    )


MESSAGES_TO_LIVE_DASHBOARD_SQL = f"""
WITH {EVENT_TIME_PROGRESS_CTE},
refreshes AS (
  SELECT delivery_no, max(max(message_ts)) OVER (ORDER BY delivery_no) - INTERVAL 2 MINUTE AS closed_to
  FROM messages GROUP BY delivery_no),
accepted AS (
  SELECT *, time_bucket(size, message_ts) + size AS window_end
  FROM (SELECT *, unnest([INTERVAL 10 SECOND, INTERVAL 1 MINUTE]) AS size FROM clocked)
  WHERE newest_before IS NULL OR window_end > newest_before - INTERVAL 2 MINUTE),
counts AS (SELECT window_end, count(*) AS events FROM accepted WHERE size = INTERVAL 10 SECOND GROUP BY ALL),
means AS (
  SELECT window_end, city, avg(temperature_c) AS mean_c FROM accepted WHERE size = INTERVAL 1 MINUTE GROUP BY ALL),
traffic AS (
  SELECT delivery_no, count(events) AS events_total, coalesce(arg_max(events, window_end), 0) AS latest_events
  FROM refreshes LEFT JOIN counts ON window_end <= closed_to GROUP BY ALL),
latest AS (
  SELECT delivery_no, city, arg_max(mean_c, window_end) AS avg_temp_c, count(*) AS minutes
  FROM refreshes JOIN means ON window_end <= closed_to GROUP BY ALL)
SELECT delivery_no, city,
       row_number() OVER (PARTITION BY delivery_no ORDER BY round(avg_temp_c, 6) DESC, city)::INTEGER AS position,
       avg_temp_c, events_total, sum(minutes) OVER (PARTITION BY delivery_no)::BIGINT AS avg_total, latest_events
FROM latest JOIN traffic USING (delivery_no)"""
