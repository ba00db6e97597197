"""Stateful streaming plans: windowed aggregations, per-city tables, deduplication, reconciliation and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.plans.sql_views import (
    EVENT_TIME_PROGRESS_CTE,
    MESSAGES_CTE,
    RESPONSES_CTE,
)
from vanewatch.sources.messages import open_retained_messages
from vanewatch.sources.serving import (
    COUNT_SERIES,
    DATABASE_TABLES,
    TEMP_SERIES,
    ServingFolder,
)
from vanewatch.sources.tables import read_table, get_table_path
from vanewatch.sources.workspace import Workspace
from vanewatch.streaming import alerts, city_tables, measurements
from vanewatch.streaming.replay import replay_deliveries, replay_with_restart
from vanewatch.streaming.series import read_window_table, serve_series, track_windows


def stream_events_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the count series and return its closed 10-second windows."""
    return _run_series_stream(spark, data_dir, COUNT_SERIES)


STREAM_EVENTS_PER_WINDOW_SQL = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 10 SECOND, message_ts) AS window_start, window_start + INTERVAL 10 SECOND AS window_end,
       count(*) AS events
FROM messages GROUP BY window_start HAVING window_end <= (FROM watermark)"""


def stream_city_minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the temperature series and return its closed one-minute windows."""
    return _run_series_stream(spark, data_dir, TEMP_SERIES)


STREAM_CITY_MINUTE_AVERAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 1 MINUTE, message_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       city, avg(temperature_c) AS avg_temp_c
FROM messages GROUP BY window_start, city HAVING window_end <= (FROM watermark)"""


def serve_both_series_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both series to the serving store, restarting after each delivery, and return the union of the two tables.

    Late messages that arrive after their window has closed are dropped, as they were in the live stream.
    """
    workspace = Workspace(spark, "both-series")
    serving_store = ServingFolder(workspace / "serving")
    for _, source in replay_deliveries(read_table(spark, data_dir, "raw_messages")):
        serve_series(spark, source, serving_store, workspace / "progress")
    counts_df, temps_df = (
        serving_store.read(spark, series).withColumn(
            "series", F.lit(DATABASE_TABLES[series])
        )
        for series in (COUNT_SERIES, TEMP_SERIES)
    )
    return counts_df.unionByName(temps_df, allowMissingColumns=True).select(
        "series", "window_start", "window_end", "city", "events", "avg_temp_c"
    )


SERVE_BOTH_SERIES_WITH_RESTART_SQL = f"""
WITH {EVENT_TIME_PROGRESS_CTE},
placed AS (
  SELECT *, time_bucket(size, message_ts) AS window_start, window_start + size AS window_end
  FROM (SELECT *, unnest(['events_per_window', 'avg_temp_by_city']) AS series,
               unnest([INTERVAL 10 SECOND, INTERVAL 1 MINUTE]) AS size FROM clocked)),
counted AS (
  SELECT * FROM placed
  WHERE window_end <= (FROM watermark) AND (newest_before IS NULL OR window_end > newest_before - INTERVAL 2 MINUTE))
SELECT series, window_start, window_end, NULL AS city, count(*) AS events, NULL AS avg_temp_c
FROM counted WHERE series = 'events_per_window' GROUP BY 1, 2, 3
UNION ALL
SELECT series, window_start, window_end, city, NULL, avg(temperature_c)
FROM counted WHERE series = 'avg_temp_by_city' GROUP BY 1, 2, 3, 4"""


def stream_sliding_city_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-city temperature statistics for closed ten-minute windows that slide every two minutes."""
    return _run_windowed_view(spark, data_dir, "sliding_averages")


STREAM_SLIDING_CITY_AVERAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 2 MINUTE, message_ts) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end, city, count(*) AS messages,
       avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM messages)
GROUP BY window_start, city HAVING window_end <= (FROM watermark)"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's closed session windows, where a session ends after more than two minutes of inactivity."""
    return _run_windowed_view(spark, data_dir, "reporting_sessions")


STREAM_REPORTING_SESSIONS_SQL = f"""
WITH {MESSAGES_CTE},
marked AS (
  SELECT city, message_ts,
         message_ts > lag(message_ts) OVER (PARTITION BY city ORDER BY message_ts) + INTERVAL 2 MINUTE AS after_gap
  FROM messages),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY city ORDER BY message_ts) AS nth FROM marked)
SELECT city, min(message_ts) AS first_ts, max(message_ts) AS last_ts, count(*) AS messages
FROM numbered GROUP BY city, nth HAVING last_ts + INTERVAL 2 MINUTE <= (FROM watermark)"""


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute averages into closed hourly windows within a single streaming query."""
    return _run_windowed_view(spark, data_dir, "hourly_rollup")


STREAM_HOURLY_ROLLUP_SQL = f"""
WITH {MESSAGES_CTE},
minute_means AS (
  SELECT city, time_bucket(INTERVAL 1 MINUTE, message_ts) AS minute, avg(temperature_c) AS mean_c
  FROM messages WHERE temperature_c IS NOT NULL GROUP BY ALL)
SELECT time_bucket(INTERVAL 1 HOUR, minute) AS hour_start, city, count(*) AS minutes, avg(mean_c) AS avg_temp_c,
       min(mean_c) AS min_minute_c, max(mean_c) AS max_minute_c
FROM minute_means GROUP BY hour_start, city HAVING hour_start + INTERVAL 1 HOUR <= (FROM watermark)"""


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into the per-city current conditions table and return the table."""
    workspace = Workspace(spark, "current-conditions")
    for _, source in replay_deliveries(read_table(spark, data_dir, "raw_messages")):
        city_tables.track_current_conditions(
            spark, source, workspace / "conditions", workspace / "progress"
        )
    return city_tables.read_current_conditions(spark, workspace / "conditions")


STREAM_CURRENT_CONDITIONS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city, country, temperature_c, humidity, wind_speed, weather_description, message_id, message_ts
FROM messages WHERE city IS NOT NULL AND temperature_c IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY message_ts DESC, message_id DESC) = 1"""


def incremental_city_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a snapshot of city averages from the Parquet archive, merge in each delivery, and return it."""
    workspace = Workspace(spark, "city-averages")
    archive_path = get_table_path(data_dir, "flat_observations")
    for _, source in replay_deliveries(read_table(spark, data_dir, "raw_messages")):
        city_tables.track_city_averages(
            spark, archive_path, source, workspace / "snapshot", workspace / "progress"
        )
    return city_tables.read_city_averages(spark, workspace / "snapshot")


INCREMENTAL_CITY_SNAPSHOT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city, count(*) AS observations, count(temperature_c) AS temperatures, avg(temperature_c) AS avg_temp_c
FROM (SELECT city, temperature_c FROM flat_observations UNION ALL SELECT city, temperature_c FROM messages)
GROUP BY city"""


def stream_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate measurements, keeping the first message for each and restarting the stream after every delivery."""
    workspace = Workspace(spark, "first-copies")
    for _, source in replay_deliveries(read_table(spark, data_dir, "raw_messages")):
        measurements.pass_first_copies(
            spark, source, workspace / "measurements", workspace / "progress"
        )
    return measurements.read_first_copies(spark, workspace / "measurements")


STREAM_DISTINCT_MEASUREMENTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT provider_id, measured_epoch_s, message_id, message_ts, city, temperature_c
FROM messages WHERE provider_id IS NOT NULL AND measured_epoch_s IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY provider_id, measured_epoch_s ORDER BY delivery_no, message_ts, message_id) = 1"""


def stream_publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fetched measurements against published messages. Most messages arrive after the responses."""
    workspace = Workspace(spark, "publish-ledger")
    responses_path = get_table_path(data_dir, "api_responses")
    for source in replay_with_restart(read_table(spark, data_dir, "raw_messages")):
        measurements.track_publishing(
            spark, responses_path, source, workspace / "ledger", workspace / "progress"
        )
    return measurements.read_publish_ledger(spark, workspace / "ledger")


STREAM_PUBLISH_RECONCILIATION_SQL = f"""
WITH {MESSAGES_CTE}, {RESPONSES_CTE},
polled AS (
  SELECT provider_id, measured_epoch_s, count(*) AS fetched, min(polled_at) AS first_polled_at
  FROM responses WHERE status_code = 200 AND provider_id IS NOT NULL AND measured_epoch_s IS NOT NULL GROUP BY ALL),
sent AS (
  SELECT provider_id, measured_epoch_s, count(*) AS copies, min(message_ts) AS first_message_ts
  FROM messages GROUP BY ALL)
SELECT polled.*, coalesce(copies, 0) AS published, first_message_ts, copies IS NULL AS lost
FROM polled LEFT JOIN sent USING (provider_id, measured_epoch_s)"""


def stream_temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on changes of more than 5 degrees between a city's consecutive messages, one delivery at a time."""
    workspace = Workspace(spark, "jumps")
    for _, source in replay_deliveries(read_table(spark, data_dir, "raw_messages")):
        alerts.alert_on_jumps(
            spark, source, workspace / "alerts", workspace / "progress"
        )
    return alerts.read_jump_alerts(spark, workspace / "alerts")


STREAM_TEMPERATURE_JUMPS_SQL = f"""
WITH {MESSAGES_CTE},
taken AS (
  SELECT * FROM messages WHERE city IS NOT NULL AND temperature_c IS NOT NULL
  QUALIFY message_ts = max(message_ts) OVER (PARTITION BY city ORDER BY delivery_no, message_ts, message_id))
SELECT message_id, city, message_ts, temperature_c,
       lag(message_ts) OVER arrival AS previous_ts, lag(temperature_c) OVER arrival AS previous_temp_c
FROM taken WINDOW arrival AS (PARTITION BY city ORDER BY delivery_no, message_ts, message_id)
QUALIFY abs(temperature_c - previous_temp_c) > 5"""


def stream_departure_from_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on temperatures that deviate by more than 10 degrees from the city's archived mean."""
    workspace = Workspace(spark, "departures")
    archive_path = get_table_path(data_dir, "flat_observations")
    alerts.alert_on_departures(
        spark,
        archive_path,
        open_retained_messages(data_dir),
        workspace / "alerts",
        workspace / "progress",
    )
    return alerts.read_departure_alerts(spark, workspace / "alerts")


STREAM_DEPARTURE_FROM_NORMAL_SQL = f"""
WITH {MESSAGES_CTE},
normals AS (
  SELECT city, avg(temperature_c) AS normal_c FROM flat_observations WHERE temperature_c BETWEEN -90 AND 60 GROUP BY 1)
SELECT message_id, city, message_ts, temperature_c, normal_c, if(temperature_c > normal_c, 'warm', 'cold') AS direction
FROM messages JOIN normals USING (city) WHERE abs(temperature_c - normal_c) > 10"""


def _run_series_stream(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    workspace = Workspace(spark, series)
    serving_store = ServingFolder(workspace / "serving")
    serve_series(
        spark,
        open_retained_messages(data_dir),
        serving_store,
        workspace / "progress",
        series=[series],
    )
    return serving_store.read(spark, series)


def _run_windowed_view(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    workspace = Workspace(spark, view)
    track_windows(
        spark,
        open_retained_messages(data_dir),
        view,
        workspace / "windows",
        workspace / "progress",
    )
    return read_window_table(spark, view, workspace / "windows")
