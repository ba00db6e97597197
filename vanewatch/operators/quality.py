"""Data quality checks on messages and archives: invalid records, quarantine reasons, and payload schema drift."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions import weather
from vanewatch.functions.clock import utc_date
from vanewatch.functions.json_shape import mask_json_values, json_type
from vanewatch.functions.strict_json import is_json_string, parse_json_documents
from vanewatch.operators.observations import (
    OBSERVATION_FIELDS,
    day_partition_path,
    object_partition_path,
    parse_archive_objects,
)
from vanewatch.session import settings
from vanewatch.sources.tables import create_table, read_files
from vanewatch.sources.workspace import Workspace, materialize_to_temp_table

CLEAN = "clean"
QUARANTINE = "quarantine"

_LEVELS_PER_PASS = 4

ARCHIVE_CHECKS = ("incomplete", "bad_temperature", "bad_humidity", "bad_wind")

_VALIDATION_SCHEMA = "name variant, weather variant, sys struct<country string>, main struct<temp double>, wind struct<speed string>"


def with_quarantine_reason(messages: DataFrame) -> DataFrame:
    """Add `reason`: the first validation rule a message fails, or null if it yields a valid observation."""
    parsed = parse_json_documents(messages, "payload", _VALIDATION_SCHEMA)
    document = F.col("document")
    keys = F.json_object_keys(F.col("payload").cast("string"))

    def is_malformed(section: str) -> Column:
        # A missing section also parses as null. Only the few rows with a null section are reparsed to check their keys.
        return document[section].isNull() & F.array_contains(keys, section)

    first_weather = F.try_variant_get(
        document["weather"], "$[0]", "struct<description variant>"
    )
    reason = (
        F.when(~F.col("is_json"), "not_json")
        .when(document.isNull(), "not_object")
        .when(
            is_malformed("sys") | is_malformed("main") | is_malformed("wind"),
            "bad_section",
        )
        .when(document["weather"].isNotNull() & first_weather.isNull(), "bad_weather")
        .when(
            ~is_json_string(document["name"]) | (document["name"].cast("string") == ""),
            "no_city",
        )
        .when(document["main"]["temp"].isNull(), "no_temperature")
    )
    return parsed.select(*messages.columns, reason.alias("reason"))


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return each path and JSON type in the object payloads, with its message count and first and last seen times.

    Messages differ in their values but rarely in their shape. Values are masked and messages grouped by shape
    first, so parsing and recursive traversal run once per shape instead of once per message.
    """
    payload_text = F.col("payload").cast("string")
    by_shape = messages.where(F.is_valid_utf8(payload_text)).groupBy(
        mask_json_values(payload_text).alias("shape")
    )
    shape_counts = by_shape.agg(
        F.count("*").alias("messages"),
        F.min("message_ts").alias("first_seen"),
        F.max("message_ts").alias("last_seen"),
    )
    object_shapes = parse_json_documents(shape_counts, "shape", "name string").where(
        F.col("document").isNotNull()
    )
    return (
        _explode_typed_paths(
            object_shapes.select(
                *shape_counts.columns, F.monotonically_increasing_id().alias("shape_no")
            )
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def with_failed_checks(observations: DataFrame) -> DataFrame:
    """Add `failed_checks`, listing the `ARCHIVE_CHECKS` each row fails. Nulls count as missing, not out of range."""
    conditions = (
        F.greatest(*[F.col(name).isNull() for name in OBSERVATION_FIELDS]),
        ~weather.is_valid_temperature(),
        ~weather.is_valid_humidity(),
        ~weather.is_valid_wind_speed(),
    )
    failed_names = [
        F.when(condition, name).otherwise("")
        for name, condition in zip(ARCHIVE_CHECKS, conditions, strict=True)
    ]
    return observations.withColumn(
        "failed_checks", F.array_remove(F.array(*failed_names), "")
    )


def build_quality_report(checked_df: DataFrame) -> DataFrame:
    """Count, per city, the rows from `with_failed_checks` that failed each check and those that passed all checks."""
    return checked_df.groupBy("city").agg(
        F.count("*").alias("observations"),
        *[
            F.count_if(F.array_contains("failed_checks", name)).alias(name)
            for name in ARCHIVE_CHECKS
        ],
        F.count_if(F.size("failed_checks") == 0).alias(CLEAN),
    )


def audit_archive_partitions(objects: DataFrame) -> DataFrame:
    """Report each JSON archive partition's size, unreadable objects, and objects that belong to another day."""
    parsed = parse_archive_objects(objects, fields=()).withColumn(
        "folder", object_partition_path()
    )
    expected_partition = day_partition_path(utc_date("event_time").cast("string"))
    return parsed.groupBy("folder").agg(
        F.count("*").alias("objects"),
        F.sum(F.octet_length("json_text")).alias("total_bytes"),
        F.count_if(F.col("event_time").isNull()).alias("unreadable"),
        F.count_if(expected_partition != F.col("folder")).alias("misplaced"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def summarize_stores(**stores: tuple[DataFrame, str | None]) -> DataFrame:
    """Return `stored_rows` per store and city, and the mean of the store's value column if one is given."""

    def to_common_schema(name: str, df: DataFrame, value_col: str | None) -> DataFrame:
        city = F.col("city") if "city" in df.columns else F.lit(None)
        value = F.col(value_col) if value_col else F.lit(None)
        return df.select(F.lit(name), city.cast("string"), value.cast("double")).toDF(
            "store", "city", "value"
        )

    combined = reduce(
        lambda acc, df: acc.union(df),
        (to_common_schema(name, *store) for name, store in stores.items()),
    )
    return combined.groupBy("store", "city").agg(
        F.count("*").alias("stored_rows"), F.avg("value").alias("avg_value")
    )


def _explode_typed_paths(shapes: DataFrame) -> DataFrame:
    """Explode each `shape` into one row per `path` and `json_type` at any depth, a few nesting levels per pass."""
    spark = shapes.sparkSession
    passthrough_cols = shapes.drop("shape").columns
    segment = F.when(F.col("key").isNull(), "[]").otherwise(
        F.concat(F.when(F.isnull("path"), "").otherwise("."), "key")
    )
    is_container = F.col("json_type").isin("object", "array")

    def explode_children(parents: DataFrame) -> DataFrame:
        exploded = parents.lateralJoin(spark.tvf.variant_explode(F.col("node").outer()))
        path = F.concat_ws("", "path", segment)
        value_type = json_type(F.col("value"))
        return exploded.select(
            *passthrough_cols,
            path.alias("path"),
            value_type.alias("json_type"),
            F.col("value").alias("node"),
        )

    workspace = Workspace(spark, "paths")
    pending = materialize_to_temp_table(
        shapes.withColumn("path", F.lit(None).cast("string"))
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        for pass_no in count():
            levels = [
                explode_children(pending.withColumn("node", F.try_parse_json("shape")))
            ]
            while len(levels) < _LEVELS_PER_PASS:
                levels.append(explode_children(levels[-1].where(is_container)))
            paths = levels.pop().withColumn(
                "shape", F.when(is_container, F.to_json("node"))
            )
            for level in levels:
                paths = paths.unionByName(level, allowMissingColumns=True)
            pending = create_table(
                paths.drop("node").distinct(), workspace / f"pass={pass_no}"
            ).dropna(subset="shape")
            if pending.isEmpty():
                return read_files(
                    spark, workspace.folder, pending.drop("shape").schema
                ).distinct()
