"""Explicit schemas, so that empty tables can be read and no job needs a schema inference pass."""

# The poller's log: one row per request, with either an HTTP response or an exception message.
RESPONSES = "response_id bigint, polled_at timestamp, city string, status_code int, body string, error_text string"
REJECTIONS = "response_id bigint, polled_at timestamp, city string, status_code int, error_kind string, message string"

# The message topic. `message_ts` is event time; `delivery_no` is the sequence number of the fetch that read the record.
MESSAGES = "message_id bigint, delivery_no int, message_ts timestamp, received_at timestamp, payload binary"
SCREENED_MESSAGES = f"{MESSAGES}, reason string, outcome string"

OBSERVATION_TYPES = {
    "city": "string",
    "country": "string",
    "temperature_c": "double",
    "humidity": "int",
    "wind_speed": "double",
    "weather_description": "string",
}
OBSERVATIONS = ", ".join(
    f"{name} {data_type}" for name, data_type in OBSERVATION_TYPES.items()
)

# Date partition columns are strings so that values such as `month=01` keep their zero padding when read back.
STAMPED_OBSERVATIONS = f"{OBSERVATIONS}, event_time string, year string, month string, day string, object_key string"

ARCHIVE_OBJECTS = "object_key string, json_text string"

COUNT_SERIES = "window_start timestamp, window_end timestamp, events bigint"
TEMP_SERIES = (
    "window_start timestamp, window_end timestamp, city string, avg_temp_c double"
)
CITY_TOTALS = "city string, observations bigint, temperatures bigint, temp_sum_c double"
CURRENT_CONDITIONS = f"{OBSERVATIONS}, message_id bigint, message_ts timestamp"

TIMED_READINGS = (
    "message_id bigint, event_time timestamp, city string, temperature_c double"
)
LAST_READINGS = (
    "message_id bigint, city string, message_ts timestamp, temperature_c double"
)
JUMP_ALERTS = f"{LAST_READINGS}, previous_ts timestamp, previous_temp_c double"
DEPARTURE_ALERTS = f"{LAST_READINGS}, normal_c double, direction string"

_MEASUREMENT_KEY_FIELDS = "provider_id bigint, measured_epoch_s bigint"
MEASUREMENTS = f"{_MEASUREMENT_KEY_FIELDS}, message_id bigint, message_ts timestamp, city string, temperature_c double"
PUBLISH_LEDGER = f"{_MEASUREMENT_KEY_FIELDS}, fetched bigint, first_polled_at timestamp, published bigint, first_message_ts timestamp"

ROSTER = "city_id bigint, city string, country string, latitude double, longitude double, utc_offset_s int"

# The tables in a data directory, each stored as `<name>.parquet`.
TABLES = {
    "api_responses": RESPONSES,
    "raw_messages": MESSAGES,
    "flat_observations": OBSERVATIONS,
    "archive_objects": ARCHIVE_OBJECTS,
    "count_series": COUNT_SERIES,
    "temp_series": TEMP_SERIES,
    "polled_cities": ROSTER,
}
