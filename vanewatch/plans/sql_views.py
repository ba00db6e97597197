"""DuckDB common table expressions shared by the `_SQL` statements. Timestamps are timezone-naive UTC."""

_WINDOW_COLUMNS = "make_timestamp(epoch_us(window_start)) AS window_start, make_timestamp(epoch_us(window_end)) AS window_end"


def _json_number_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '{path}')::DOUBLE END"


def _json_integer_sql(path: str, sql_type: str) -> str:
    is_integer = f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(doc ->> '{path}' AS {sql_type}) END"


def _valid_json_sql(column: str) -> str:
    # DuckDB's json_valid accepts trailing commas, NaN and Infinity, so check for them outside string literals.
    strings_masked = rf"""regexp_replace({column}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({strings_masked}, ',\s*[\]}}]|nan|inf', 'i')"
    return f"CASE WHEN json_valid({column}) AND NOT {is_nonstandard} THEN {column} END"


_PAYLOAD_COLUMNS = f"""
    doc ->> '$.sys.country' AS country,
    {_json_number_sql("$.main.temp")} AS temperature_c,
    {_json_integer_sql("$.main.humidity", "INTEGER")} AS humidity,
    {_json_number_sql("$.wind.speed")} AS wind_speed,
    doc ->> '$.weather[0].description' AS weather_description,
    {_json_integer_sql("$.id", "BIGINT")} AS provider_id,
    {_json_integer_sql("$.dt", "BIGINT")} AS measured_epoch_s"""

# Defines `messages` (with parsed payload fields) and `watermark` (the event time up to which windows are closed).
MESSAGES_CTE = f"""
messages AS (
  SELECT message_id, delivery_no, make_timestamp(epoch_us(message_ts)) AS message_ts,
         make_timestamp(epoch_us(received_at)) AS received_at, payload, doc, doc ->> '$.name' AS city, {_PAYLOAD_COLUMNS}
  FROM (SELECT *, {_valid_json_sql("text")} AS doc FROM (SELECT *, try(decode(payload)) AS text FROM raw_messages))),
watermark AS (SELECT max(message_ts) - INTERVAL 2 MINUTE AS closed_to FROM messages)"""

# Defines `clocked` (messages joined with the maximum event time across all earlier deliveries).
EVENT_TIME_PROGRESS_CTE = f"""{MESSAGES_CTE},
deliveries AS (
  SELECT delivery_no,
         max(max(message_ts)) OVER (ORDER BY delivery_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS newest_before
  FROM messages GROUP BY delivery_no),
clocked AS (FROM messages JOIN deliveries USING (delivery_no))"""

RESPONSES_CTE = f"""
responses AS (
  SELECT response_id, make_timestamp(epoch_us(polled_at)) AS polled_at, city, status_code, body, error_text, doc,
         CASE WHEN status_code IS NULL OR doc IS NULL THEN 'request_error'
              WHEN status_code = 200 THEN 'accepted' ELSE 'api_error' END AS outcome,
         doc ->> '$.name' AS name, {_PAYLOAD_COLUMNS}
  FROM (SELECT *, {_valid_json_sql("body")} AS doc FROM api_responses))"""

# Defines `objects` (archive objects with parsed fields) and `readings` (those with a valid event time).
READINGS_CTE = rf"""
objects AS (
  SELECT object_key, json_text,
         CASE WHEN regexp_full_match(doc ->> '$.event_time',
                                     '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{6}})?\+00:00')
              THEN try_cast(doc ->> '$.event_time' AS TIMESTAMP) END AS event_time,
         doc ->> '$.city' AS city, doc ->> '$.country' AS country, {_json_number_sql("$.temperature_c")} AS temperature_c,
         {_json_integer_sql("$.humidity", "INTEGER")} AS humidity, {_json_number_sql("$.wind_speed")} AS wind_speed,
         doc ->> '$.weather_description' AS weather_description
  FROM (SELECT *, {_valid_json_sql("json_text")} AS doc FROM archive_objects)),
readings AS (SELECT * EXCLUDE (json_text) FROM objects WHERE event_time IS NOT NULL)"""

COUNTS_CTE = f"counts AS (SELECT {_WINDOW_COLUMNS}, events FROM count_series)"

# Defines `temps` (as stored), `points` (non-null, deduplicated), `latest` (per city) and `recent` (latest 300 rows).
TEMPS_CTE = f"""
temps AS (SELECT {_WINDOW_COLUMNS}, city, avg_temp_c FROM temp_series),
points AS (
  SELECT city, window_start, max(avg_temp_c) AS avg_temp_c
  FROM temps WHERE city IS NOT NULL AND avg_temp_c IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT city, CASE WHEN avg_temp_c IS NOT NULL THEN window_start END AS window_start, avg_temp_c FROM temps
  QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY avg_temp_c IS NULL, temps.window_start DESC, avg_temp_c DESC) = 1),
recent AS (SELECT * FROM temps ORDER BY window_start DESC, city, avg_temp_c DESC, window_end LIMIT 300)"""

# Defines `places` (latest temperature joined on city) and `neighbours` (ordered pairs of distinct places within 50 km).
PLACES_CTE = f"""{TEMPS_CTE},
places AS (
  SELECT city_id, city, radians(latitude) AS lat, radians(longitude) AS lon, window_start, avg_temp_c
  FROM polled_cities LEFT JOIN latest USING (city) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
neighbours AS (
  SELECT a.city_id, b.city_id AS other_id, b.avg_temp_c AS other_c
  FROM places a JOIN places b ON a.city_id <> b.city_id AND 2 * 6371 * asin(least(1, sqrt(
    pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 50)"""
