"""From JSON payloads and archived objects to typed, flat observations."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch import schemas
from vanewatch.functions.clock import format_instant, parse_instant
from vanewatch.functions.columns import with_pushdown_barrier
from vanewatch.functions.strict_json import parse_json_documents

# Flat column -> (section of the payload or None for the top level, key, type).
PAYLOAD_FIELDS = {
    "city": (None, "name", "string"),
    "country": ("sys", "country", "string"),
    "temperature_c": ("main", "temp", "double"),
    "humidity": ("main", "humidity", "int"),
    "wind_speed": ("wind", "speed", "double"),
    "weather_description": (None, "weather", "array<struct<description string>>"),
    "provider_id": (None, "id", "bigint"),
    "measured_epoch_s": (None, "dt", "bigint"),
    "api_message": (None, "message", "string"),
}

OBSERVATION_FIELDS = tuple(schemas.OBSERVATION_TYPES)

# The provider's place id and time of measurement identify a measurement, however often it is sent.
MEASUREMENT_KEY = ("provider_id", "measured_epoch_s")

OBJECT_NAME_PREFIX = "processed_weather_"


def with_payload_fields(
    rows: DataFrame, fields: Sequence[str], source: str = "payload"
) -> DataFrame:
    """Add `is_json` and the named `PAYLOAD_FIELDS`. Only these are converted; the parser skips over the rest."""
    parsed = parse_json_documents(rows, source, _build_payload_schema(fields))
    return parsed.withColumns(
        {name: _extract_payload_field(name, source) for name in fields}
    ).drop("document")


def flatten_observations(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The six observation fields of every message. An unreadable payload still gives a row, of nulls."""
    return with_payload_fields(messages, OBSERVATION_FIELDS).select(
        *keep, *OBSERVATION_FIELDS
    )


def parse_timed_readings(messages: DataFrame) -> DataFrame:
    """Every message with its city and temperature in place of the payload."""
    parsed = with_payload_fields(messages, ("city", "temperature_c"))
    return parsed.select(
        "message_id", "delivery_no", "message_ts", "city", "temperature_c"
    )


def extract_measurements(
    rows: DataFrame, fields: Sequence[str] = (), source: str = "payload"
) -> DataFrame:
    """The rows whose payload names a measurement, with `MEASUREMENT_KEY` and `fields` added."""
    return with_payload_fields(rows, (*MEASUREMENT_KEY, *fields), source).dropna(
        subset=list(MEASUREMENT_KEY)
    )


def get_latest_message_per_city(rows: DataFrame) -> DataFrame:
    """Each city's newest message, whole. As an aggregate it is reduced in every task before the shuffle."""
    order = ("message_ts", "message_id")
    row = F.struct(
        *order, *[name for name in rows.columns if name not in ("city", *order)]
    )
    return (
        rows.groupBy("city").agg(F.max(row).alias("newest")).select("city", "newest.*")
    )


def stamp_observations(
    observations: DataFrame, clock: Column | None = None
) -> DataFrame:
    """Rows of `schemas.STAMPED_OBSERVATIONS`. The clock defaults to the time of processing.

    Stamp, day folder and object key are cut from one reading of the clock, so they cannot disagree at midnight.
    """
    stamp = F.col("event_time")
    year = stamp.substr(1, 4)
    month = stamp.substr(6, 2)
    day = stamp.substr(9, 2)
    time_of_day = F.translate(stamp.substr(12, 15), ".:", "_")
    object_key = F.concat(
        day_partition_path(stamp),
        F.lit(f"/{OBJECT_NAME_PREFIX}"),
        time_of_day,
        F.lit(".json"),
    )
    return observations.select(
        *OBSERVATION_FIELDS,
        format_instant(F.current_timestamp() if clock is None else clock).alias(
            "event_time"
        ),
    ).withColumns({"year": year, "month": month, "day": day, "object_key": object_key})


def day_partition_path(iso_text: Column) -> Column:
    """The archive folder `year=YYYY/month=MM/day=DD` for text that begins with an ISO date."""
    year = iso_text.substr(1, 4)
    month = iso_text.substr(6, 2)
    day = iso_text.substr(9, 2)
    return F.concat(F.lit("year="), year, F.lit("/month="), month, F.lit("/day="), day)


def object_partition_path() -> Column:
    """The folder in which an archived object actually lies: its key up to the last slash."""
    return F.regexp_extract("object_key", r"(?s)\A(.*)/", 1)


def object_partition_date() -> Column:
    """The day under which an archived object is filed; null if its key does not name one."""
    day_in_key = r"(?s)\Ayear=(\d{4})/month=(\d\d)/day=(\d\d)/.*"
    iso_date = F.regexp_replace("object_key", day_in_key, "$1-$2-$3")
    return F.when(F.col("object_key").rlike(day_in_key), iso_date.try_cast("date"))


def parse_archive_objects(
    objects: DataFrame, fields: Sequence[str] = OBSERVATION_FIELDS
) -> DataFrame:
    """Every archived object with the named fields. `event_time` is null where the object is unreadable."""
    schema = ", ".join(
        [
            "event_time string",
            *[f"{name} {schemas.OBSERVATION_TYPES[name]}" for name in fields],
        ]
    )
    document = F.col("document")
    event_time = with_pushdown_barrier(event_time=parse_instant(document["event_time"]))
    parsed = parse_json_documents(objects, "json_text", schema)
    return parsed.select(
        *objects.columns, event_time, *[document[name].alias(name) for name in fields]
    )


def parse_archive_readings(
    objects: DataFrame, fields: Sequence[str] = OBSERVATION_FIELDS
) -> DataFrame:
    """The archived objects that carry a valid `event_time`, with the named fields."""
    return (
        parse_archive_objects(objects, fields)
        .where(F.col("event_time").isNotNull())
        .drop("json_text")
    )


def preview_metrics(observations: DataFrame, limit: int = 20) -> DataFrame:
    """Any few observations with their three numbers. Reading stops as soon as there are enough."""
    return observations.select("city", "temperature_c", "humidity", "wind_speed").limit(
        limit
    )


def _build_payload_schema(fields: Sequence[str]) -> str:
    sections = defaultdict(list)
    for section, key, data_type in (PAYLOAD_FIELDS[name] for name in fields):
        sections[section].append(f"{key} {data_type}")
    top_level = sections.pop(None, [])
    return ", ".join(
        top_level
        + [f"{section} struct<{', '.join(keys)}>" for section, keys in sections.items()]
    )


def _extract_payload_field(name: str, source: str) -> Column:
    section, key, _ = PAYLOAD_FIELDS[name]
    document = F.col("document")
    value = document[section][key] if section else document[key]
    if name != "weather_description":
        return value
    # One element that is no object voids the whole list, so the few objects without a list get a second look.
    second_look = F.get_json_object(
        F.col(source).cast("string"), f"$.{key}[0].description"
    )
    return F.when(value.isNotNull(), F.get(value, 0)["description"]).when(
        document.isNotNull(), second_look
    )
