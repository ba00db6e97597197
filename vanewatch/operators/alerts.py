"""Alert rules for individual readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.weather import is_valid_temperature
from vanewatch.operators.climate import compute_city_averages
from vanewatch.operators.skew import LookupTable
from vanewatch.operators.timeline import Timeline
from vanewatch.sources.workspace import materialize_to_temp_table

JUMP_THRESHOLD_C = 5
DEPARTURE_THRESHOLD_C = 10


def detect_temperature_jumps(
    readings: DataFrame, threshold_c: float = JUMP_THRESHOLD_C
) -> tuple[DataFrame, DataFrame]:
    """Return readings more than `threshold_c` from their city's previous one, and each city's latest reading as state.

    Readings must have a city and a temperature, and are processed in delivery order. A reading older than the latest
    one seen for its city is late: it raises no alert and is not used as a baseline for comparison.
    """
    previous_ts = F.col("previous.message_ts")
    previous_c = F.col("previous.temperature_c")
    is_late = F.col("message_ts") < previous_ts
    is_jump = ~is_late & (F.abs(F.col("temperature_c") - previous_c) > threshold_c)
    timeline = Timeline("city", "message_ts", ("message_id",), delivery="delivery_no")
    jumps_and_last = materialize_to_temp_table(
        timeline.with_previous(readings).where(is_jump | F.col("is_last"))
    )

    def latest_value(name: str) -> Column:
        return (
            F.when(is_late, F.col("previous")[name]).otherwise(F.col(name)).alias(name)
        )

    previous_cols = previous_ts.alias("previous_ts"), previous_c.alias(
        "previous_temp_c"
    )
    return (
        jumps_and_last.where(is_jump).select(
            "message_id", "city", "message_ts", "temperature_c", *previous_cols
        ),
        jumps_and_last.where("is_last").select(
            "city", *map(latest_value, ["message_id", "message_ts", "temperature_c"])
        ),
    )


def compute_city_normals(archive: DataFrame) -> LookupTable:
    """Build a lookup table of each city's `normal_c`, the mean of its valid archived temperatures."""
    return LookupTable(
        compute_city_averages(archive.where(is_valid_temperature())).withColumnRenamed(
            "avg_temp_c", "normal_c"
        )
    )


def detect_departures_from_normal(
    readings: DataFrame,
    normals: LookupTable,
    threshold_c: float = DEPARTURE_THRESHOLD_C,
) -> DataFrame:
    """Return readings more than `threshold_c` from their city's normal, labelled `warm` or `cold`."""
    departure = F.col("temperature_c") - F.col("normal_c")
    direction = F.when(departure > 0, "warm").otherwise("cold")
    return (
        normals.attach(readings, ["city"], spread_by="message_id")
        .where(F.abs(departure) > threshold_c)
        .select(
            "message_id",
            "city",
            "message_ts",
            "temperature_c",
            "normal_c",
            direction.alias("direction"),
        )
    )
