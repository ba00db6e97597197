"""Ingestion plans: publish API responses, then validate, archive and consume the messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch import schemas
from vanewatch.jobs.flows import run_all_paths, run_archive_path, run_live_path
from vanewatch.jobs.repair import republish_lost
from vanewatch.operators.observations import (
    MEASUREMENT_KEY,
    flatten_observations,
    extract_measurements,
    with_payload_fields,
)
from vanewatch.operators.quality import QUARANTINE, profile_payload_fields
from vanewatch.plans.sql_views import MESSAGES_CTE, RESPONSES_CTE
from vanewatch.sources.archives import read_json_archive, read_parquet_archive
from vanewatch.sources.messages import (
    ExtendedFolder,
    MessageFolder,
    open_retained_messages,
)
from vanewatch.sources.serving import ServingFolder
from vanewatch.sources.tables import read_files, read_table, get_table_path
from vanewatch.sources.workspace import Workspace
from vanewatch.streaming import ingest
from vanewatch.streaming.replay import replay_with_restart


def publish_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted API responses as messages, quarantine the failures, and return the published messages."""
    workspace = Workspace(spark, "publish")
    topic = MessageFolder(workspace / "messages")
    responses_path = get_table_path(data_dir, "api_responses")
    ingest.publish_responses(
        spark, responses_path, topic, workspace / "quarantine", workspace / "progress"
    )
    return with_payload_fields(topic.read(spark), ("city", "temperature_c")).select(
        F.col("message_id").alias("response_id"),
        "message_ts",
        F.col("payload").cast("string"),
        "city",
        "temperature_c",
    )


PUBLISH_API_RESPONSES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, polled_at AS message_ts, body AS payload, name AS city, temperature_c
FROM responses WHERE outcome = 'accepted'"""


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten retained messages into observations with message ID and timestamp, for ad hoc use without an archive."""
    return flatten_observations(
        read_table(spark, data_dir, "raw_messages"), keep=["message_id", "message_ts"]
    )


FLATTEN_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT message_id, message_ts, city, country, temperature_c, humidity, wind_speed, weather_description FROM messages"""


def archive_messages_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a date-partitioned JSON archive and return its contents."""
    workspace = Workspace(spark, "json-archive")
    ingest.archive_as_json(
        spark,
        open_retained_messages(data_dir),
        workspace / "archive",
        workspace / "progress",
    )
    return read_json_archive(spark, workspace / "archive")


ARCHIVE_MESSAGES_AS_JSON_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city, country, temperature_c, humidity, wind_speed, weather_description,
       strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS event_time,
       strftime(received_at, '%Y') AS year, strftime(received_at, '%m') AS month, strftime(received_at, '%d') AS day,
       strftime(received_at, 'year=%Y/month=%m/day=%d/processed_weather_%H%M%S_%f.json') AS object_key
FROM messages"""


def archive_messages_as_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into a Parquet archive, restarting after the first delivery, and return its contents."""
    workspace = Workspace(spark, "parquet-archive")
    for source in replay_with_restart(read_table(spark, data_dir, "raw_messages")):
        ingest.archive_as_parquet(
            spark, source, workspace / "archive", workspace / "progress"
        )
    return read_parquet_archive(spark, workspace / "archive")


ARCHIVE_MESSAGES_AS_PARQUET_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city, country, temperature_c, humidity, wind_speed, weather_description FROM messages"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the message stream and return each quarantined message with its rejection reason and payload size."""
    workspace = Workspace(spark, "screen")
    ingest.screen_messages(
        spark,
        open_retained_messages(data_dir),
        workspace / "screened",
        workspace / "progress",
    )
    quarantined_df = ingest.read_validation_output(
        spark, workspace / "screened", QUARANTINE
    )
    return quarantined_df.select(
        "message_id", "message_ts", "reason", F.length("payload").alias("payload_bytes")
    )


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT message_id, message_ts,
       CASE WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(doc, '$.sys') <> 'OBJECT' OR json_type(doc, '$.main') <> 'OBJECT'
                 OR json_type(doc, '$.wind') <> 'OBJECT' THEN 'bad_section'
            WHEN json_exists(doc, '$.weather') AND json_type(doc, '$.weather[0]') IS DISTINCT FROM 'OBJECT'
                 THEN 'bad_weather'
            WHEN json_type(doc, '$.name') IS DISTINCT FROM 'VARCHAR' OR city = '' THEN 'no_city'
            WHEN temperature_c IS NULL THEN 'no_temperature' END AS reason,
       octet_length(payload)::INTEGER AS payload_bytes
FROM messages WHERE reason IS NOT NULL"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields by JSON type, with first- and last-seen timestamps, to detect schema drift."""
    return profile_payload_fields(read_table(spark, data_dir, "raw_messages"))


PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH RECURSIVE {MESSAGES_CTE},
nodes AS (
  SELECT message_id, message_ts, NULL::VARCHAR AS path, doc::JSON AS node FROM messages WHERE json_type(doc) = 'OBJECT'
  UNION ALL
  SELECT message_id, message_ts,
         CASE WHEN json_type(node) = 'ARRAY' THEN nodes.path || '[]' ELSE concat(nodes.path || '.', child.key) END,
         coalesce(child.value, 'null')
  FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT message_id) AS messages, min(message_ts) AS first_seen, max(message_ts) AS last_seen
FROM nodes WHERE path IS NOT NULL GROUP BY 1, 2"""


def stream_readings_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe from the latest offset, skipping the first delivery, and return the readings received on restart."""
    workspace = Workspace(spark, "subscribe")
    for source in replay_with_restart(read_table(spark, data_dir, "raw_messages")):
        ingest.subscribe_to_readings(
            spark, source, workspace / "readings", workspace / "progress"
        )
    return read_files(spark, workspace / "readings", schemas.TIMED_READINGS)


STREAM_READINGS_FROM_LATEST_SQL = f"""
WITH {MESSAGES_CTE}
SELECT message_id, message_ts AS event_time, city, temperature_c
FROM messages WHERE delivery_no > (SELECT min(delivery_no) FROM messages)"""


def responses_to_hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live path from API responses through messages to minute averages, and return the ten hottest cities."""
    workspace = Workspace(spark, "live-path")
    return run_live_path(
        spark,
        responses=get_table_path(data_dir, "api_responses"),
        messages=MessageFolder(workspace / "messages"),
        quarantine=workspace / "quarantine",
        serving=ServingFolder(workspace / "serving"),
        progress=workspace / "progress",
    )


RESPONSES_TO_HOTTEST_CITIES_SQL = f"""
WITH {RESPONSES_CTE},
accepted AS (SELECT * FROM responses WHERE outcome = 'accepted'),
served AS (
  SELECT name, time_bucket(INTERVAL 1 MINUTE, polled_at) AS minute, avg(temperature_c) AS mean_c FROM accepted
  GROUP BY name, minute HAVING minute + INTERVAL 3 MINUTE <= (SELECT max(polled_at) FROM accepted)),
latest AS (
  SELECT name AS city, max(minute) FILTER (mean_c IS NOT NULL) AS window_start, arg_max(mean_c, minute) AS avg_temp_c
  FROM served GROUP BY name)
SELECT row_number() OVER (ORDER BY round(avg_temp_c, 6) DESC, city)::INTEGER AS position, *
FROM latest QUALIFY position <= 10"""


def messages_to_city_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive path end to end, restarting after the first delivery, and return the final city snapshot."""
    workspace = Workspace(spark, "archive-path")
    for source in replay_with_restart(read_table(spark, data_dir, "raw_messages")):
        snapshot_df = run_archive_path(
            spark,
            source,
            workspace / "archive",
            workspace / "snapshot",
            workspace / "progress",
        )
    return snapshot_df


MESSAGES_TO_CITY_SNAPSHOT_SQL = f"""
WITH {MESSAGES_CTE}
SELECT city, avg(temperature_c) AS avg_temp_c FROM messages GROUP BY city"""


def republish_lost_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish fetched measurements that are missing from the topic, and return them as a subscriber receives them."""
    workspace = Workspace(spark, "republish")
    topic = ExtendedFolder(
        open_retained_messages(data_dir),
        additions=MessageFolder(workspace / "additions"),
    )
    republish_lost(spark, get_table_path(data_dir, "api_responses"), topic)
    ingest.relay_messages(
        spark,
        topic.additions,
        sink := MessageFolder(workspace / "received"),
        workspace / "progress",
    )
    return extract_measurements(sink.read(spark), ("city", "temperature_c")).select(
        *MEASUREMENT_KEY,
        F.col("message_id").alias("response_id"),
        F.col("message_ts").alias("event_time"),
        F.col("payload").cast("string"),
        "city",
        "temperature_c",
    )


REPUBLISH_LOST_MEASUREMENTS_SQL = f"""
WITH {MESSAGES_CTE}, {RESPONSES_CTE}
SELECT provider_id, measured_epoch_s, response_id, polled_at AS event_time, body AS payload, name AS city, temperature_c
FROM responses ANTI JOIN messages USING (provider_id, measured_epoch_s)
WHERE status_code = 200 AND provider_id IS NOT NULL AND measured_epoch_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY provider_id, measured_epoch_s ORDER BY polled_at, response_id) = 1"""


def responses_to_all_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from API responses to every store, and return the row count and mean per store and city."""
    workspace = Workspace(spark, "all-paths")
    return run_all_paths(
        spark,
        responses=get_table_path(data_dir, "api_responses"),
        messages=MessageFolder(workspace / "messages"),
        serving=ServingFolder(workspace / "serving"),
        **{
            name: workspace / name
            for name in ("quarantine", "objects", "archive", "snapshot", "progress")
        },
    )


RESPONSES_TO_ALL_STORES_SQL = f"""
WITH {RESPONSES_CTE},
accepted AS (SELECT name, polled_at, temperature_c FROM responses WHERE outcome = 'accepted'),
watermark AS (SELECT max(polled_at) - INTERVAL 2 MINUTE FROM accepted),
stock (store, city, value) AS (
  SELECT 'quarantine', city, NULL::DOUBLE FROM responses WHERE outcome <> 'accepted'
  UNION ALL SELECT unnest(['json_archive', 'parquet_archive']), name, temperature_c FROM accepted
  UNION ALL SELECT 'snapshot', name, avg(temperature_c) FROM accepted GROUP BY name
  UNION ALL SELECT 'temp_series', name, avg(temperature_c)
  FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, polled_at) + INTERVAL 1 MINUTE AS window_end FROM accepted)
  WHERE window_end <= (FROM watermark) GROUP BY name, window_end
  UNION ALL SELECT 'count_series', NULL, count(*)
  FROM (SELECT time_bucket(INTERVAL 10 SECOND, polled_at) + INTERVAL 10 SECOND AS window_end FROM accepted)
  WHERE window_end <= (FROM watermark) GROUP BY window_end)
SELECT store, city, count(*) AS stored_rows, avg(value) AS avg_value FROM stock GROUP BY ALL"""
