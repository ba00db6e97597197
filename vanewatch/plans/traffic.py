"""Message traffic metrics: volume, senders and lateness."""

from pyspark.sql import DataFrame, SparkSession

from vanewatch.jobs.series import count_active_cities
from vanewatch.operators import lateness, windows
from vanewatch.operators.observations import parse_timed_readings
from vanewatch.operators.traffic import (
    find_busiest_cities,
    compute_measurement_ages,
    summarize_duplicate_sends,
    find_ambiguous_city_names,
)
from vanewatch.plans.sql_views import EVENT_TIME_PROGRESS_CTE, MESSAGES_CTE
from vanewatch.sources.messages import open_retained_messages
from vanewatch.sources.tables import read_table
from vanewatch.sources.workspace import Workspace


def events_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all retained messages per 10-second window in batch mode, including late messages and open windows."""
    return windows.count_per_window(read_table(spark, data_dir, "raw_messages"))


EVENTS_PER_WINDOW_SQL = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 10 SECOND, message_ts) AS window_start, window_start + INTERVAL 10 SECOND AS window_end,
       count(*) AS events
FROM messages GROUP BY window_start"""


def city_minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature per city and minute in batch mode over all retained messages, including late ones."""
    return windows.average_per_window(
        parse_timed_readings(read_table(spark, data_dir, "raw_messages"))
    )


CITY_MINUTE_AVERAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 1 MINUTE, message_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       city, avg(temperature_c) AS avg_temp_c
FROM messages GROUP BY window_start, city"""


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that arrived behind the watermark, flagging which series dropped them."""
    return lateness.find_late_messages(read_table(spark, data_dir, "raw_messages"))


LATE_MESSAGE_AUDIT_SQL = f"""
WITH {EVENT_TIME_PROGRESS_CTE}
SELECT message_id, delivery_no, city, message_ts, newest_before - INTERVAL 2 MINUTE AS watermark_ts,
       time_bucket(INTERVAL 10 SECOND, message_ts) + INTERVAL 10 SECOND <= watermark_ts AS dropped_from_counts,
       time_bucket(INTERVAL 1 MINUTE, message_ts) + INTERVAL 1 MINUTE <= watermark_ts AS dropped_from_averages
FROM clocked WHERE message_ts < watermark_ts"""


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streaming and batch averages for each city and minute in which late messages were dropped."""
    return lateness.find_incomplete_averages(
        read_table(spark, data_dir, "raw_messages")
    )


STREAM_BATCH_RECONCILIATION_SQL = f"""
WITH {EVENT_TIME_PROGRESS_CTE},
judged AS (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, message_ts) AS window_start,
         coalesce(window_start + INTERVAL 3 MINUTE <= newest_before, false) AS lost
  FROM clocked)
SELECT window_start, city, count(*) AS messages, count(*) FILTER (lost) AS dropped,
       avg(temperature_c) FILTER (NOT lost) AS streamed_avg_c, avg(temperature_c) AS complete_avg_c
FROM judged GROUP BY window_start, city HAVING dropped > 0"""


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each candidate watermark delay would drop, to help tune the two-minute setting."""
    return lateness.compute_lateness_tradeoff(
        read_table(spark, data_dir, "raw_messages")
    )


LATENESS_ALLOWANCE_TRADEOFF_SQL = f"""
WITH {EVENT_TIME_PROGRESS_CTE},
settings AS (
  SELECT window_s, unnest([0, 30, 120, 300, 900, 3600]) AS allowance_s FROM (SELECT unnest([10, 60]) AS window_s))
SELECT window_s, allowance_s, count(message_id) AS dropped,
       count(DISTINCT time_bucket(to_seconds(window_s), message_ts)) AS windows_hit,
       count(message_id) / (SELECT nullif(count(*), 0) FROM raw_messages) AS dropped_share
FROM settings LEFT JOIN clocked
  ON time_bucket(to_seconds(window_s), message_ts) + to_seconds(window_s + allowance_s) <= newest_before
GROUP BY window_s, allowance_s"""


def sender_clocks_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with forward sender clock skew, which advances the shared watermark and makes other messages late."""
    return lateness.detect_clock_skew(read_table(spark, data_dir, "raw_messages"))


SENDER_CLOCKS_AHEAD_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city, count(*) AS messages, max(lead_s) AS largest_lead_s, count(*) FILTER (lead_s > 120) AS beyond_allowance,
       max(received_at) AS last_received_at
FROM (SELECT *, date_diff('microsecond', received_at, message_ts) / 1e6 AS lead_s FROM messages)
WHERE lead_s > 0 GROUP BY city"""


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, received and in-flight messages per minute to monitor consumer lag."""
    return lateness.compute_backlog(read_table(spark, data_dir, "raw_messages"))


TOPIC_BACKLOG_SQL = f"""
WITH {MESSAGES_CTE},
timed AS (
  SELECT message_ts, octet_length(payload) AS size, time_bucket(INTERVAL 1 MINUTE, message_ts) AS sent_in,
         time_bucket(INTERVAL 1 MINUTE, received_at) AS received_in FROM messages),
minutes AS (SELECT sent_in AS minute_start FROM timed UNION SELECT received_in FROM timed)
SELECT minute_start, count(*) FILTER (sent_in = minute_start) AS sent,
       count(*) FILTER (received_in = minute_start) AS received,
       coalesce(sum(size) FILTER (received_in = minute_start), 0)::BIGINT AS received_bytes,
       count(*) FILTER (sent_in <= minute_start AND minute_start < received_in) AS waiting,
       min(message_ts) FILTER (sent_in <= minute_start AND minute_start < received_in) AS oldest_waiting_ts
FROM minutes JOIN timed ON minute_start BETWEEN least(sent_in, received_in) AND greatest(sent_in, received_in)
GROUP BY minute_start"""


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and tail latency between event time and arrival."""
    return lateness.compute_arrival_delays(read_table(spark, data_dir, "raw_messages"))


def approx_active_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct city counts per minute, per hour and overall from stored per-minute sketches."""
    return count_active_cities(
        spark,
        open_retained_messages(data_dir),
        Workspace(spark, "active-cities") / "sketches",
    )


def frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over-polled cities that account for at least 1% of all traffic."""
    return find_busiest_cities(read_table(spark, data_dir, "raw_messages"))


FREQUENT_CITIES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city, count(*) AS messages FROM messages WHERE city IS NOT NULL
GROUP BY city HAVING 100 * count(*) >= (SELECT count(city) FROM messages)"""


def polling_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's messages per measurement and update interval, to help tune the polling interval."""
    return summarize_duplicate_sends(read_table(spark, data_dir, "raw_messages"))


POLLING_REDUNDANCY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT provider_id, count(*) AS messages, count(DISTINCT measured_epoch_s) AS measurements,
       count(*) / measurements AS copies_per_measurement,
       (max(measured_epoch_s) - min(measured_epoch_s)) / nullif(measurements - 1, 0) AS update_interval_s
FROM messages WHERE provider_id IS NOT NULL AND measured_epoch_s IS NOT NULL GROUP BY provider_id"""


def shared_name_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names shared by multiple locations, with the range of mean temperatures mixed into each series."""
    return find_ambiguous_city_names(read_table(spark, data_dir, "raw_messages"))


SHARED_NAME_PLACES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city, count(*) AS places, sum(sent)::BIGINT AS messages,
       min(mean_c) AS coldest_avg_c, max(mean_c) AS warmest_avg_c
FROM (SELECT city, count(*) AS sent, avg(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS mean_c
      FROM messages WHERE city IS NOT NULL AND provider_id IS NOT NULL GROUP BY city, provider_id)
GROUP BY city HAVING places > 1"""


def measurement_age_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize measurement age at send time per city, to detect active feeds that publish stale data."""
    return compute_measurement_ages(read_table(spark, data_dir, "raw_messages"))


MEASUREMENT_AGE_BY_CITY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city, count(*) AS messages, avg(age_s) AS avg_age_s, max(age_s) AS max_age_s,
       count(*) FILTER (age_s > 600) AS stale
FROM (SELECT city, epoch_us(message_ts) / 1e6 - measured_epoch_s AS age_s FROM messages)
WHERE age_s IS NOT NULL GROUP BY city"""
