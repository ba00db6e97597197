"""One-hour-ahead temperature forecast: the previous hour's mean plus the city's expected change at that time of day.

The expected change is a sinusoid with a one-day period, fitted per city by ridge regression. Its phase is learned, so
no time zone is needed. Training is a single aggregation of five sums per city, and the model is a table of weights.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.clock import (
    DAY,
    HOUR,
    period_start,
    second_of_day,
    add_seconds,
)
from vanewatch.functions.weather import is_valid_temperature
from vanewatch.sources.workspace import checkpoint_eagerly

# Larger hourly changes are assumed to be sensor spikes and are clipped to this magnitude during training.
_MAX_CHANGE_C = 4.0

# Shrinks the predicted change towards zero for cities with little history.
_RIDGE_PENALTY = 2.0


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Average valid temperatures per non-null city and UTC hour, as `actual_c`."""
    valid_readings = readings.where(F.col("city").isNotNull() & is_valid_temperature())
    grouped = valid_readings.groupBy(
        "city", period_start("event_time", HOUR).alias("hour_start")
    )
    return grouped.agg(F.avg("temperature_c").alias("actual_c"))


def build_next_hour_features(hourly_means: DataFrame) -> DataFrame:
    """Shift each hourly mean forward by one hour to create the lag feature `previous_c`."""
    return hourly_means.select(
        "city",
        add_seconds("hour_start", HOUR).alias("hour_start"),
        F.col("actual_c").alias("previous_c"),
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit each city's `sine` and `cosine` weights from hourly rows with both `actual_c` and `previous_c`."""
    sine, cosine = _cyclical_hour_features()
    change = F.col("actual_c") - F.col("previous_c")
    change = F.greatest(F.least(change, F.lit(_MAX_CHANGE_C)), F.lit(-_MAX_CHANGE_C))

    sine_sine = F.sum(sine * sine) + _RIDGE_PENALTY
    cosine_cosine = F.sum(cosine * cosine) + _RIDGE_PENALTY
    sine_cosine = F.sum(sine * cosine)
    sine_change = F.sum(sine * change)
    cosine_change = F.sum(cosine * change)
    determinant = sine_sine * cosine_cosine - sine_cosine * sine_cosine
    return examples.groupBy("city").agg(
        (
            (sine_change * cosine_cosine - cosine_change * sine_cosine) / determinant
        ).alias("sine"),
        ((cosine_change * sine_sine - sine_change * sine_cosine) / determinant).alias(
            "cosine"
        ),
    )


def predict(model: DataFrame, features: DataFrame) -> DataFrame:
    """Add `predicted_c` to hourly rows with `previous_c`. Cities missing from the model are predicted not to change."""
    sine, cosine = _cyclical_hour_features()
    change = F.coalesce(F.col("sine") * sine + F.col("cosine") * cosine, F.lit(0.0))
    return features.join(model, "city", "left").select(
        *features.columns, (F.col("previous_c") + change).alias("predicted_c")
    )


def backtest(readings: DataFrame, test_hours: int = 24) -> DataFrame:
    """Return forecasts and actuals for the last `test_hours` clock hours, training on all earlier hours."""
    hourly_means = checkpoint_eagerly(compute_hourly_means(readings))
    examples = hourly_means.join(
        build_next_hour_features(hourly_means), ["city", "hour_start"]
    )
    is_test = F.col("hour_start") > add_seconds(
        hourly_means.agg(F.max("hour_start")).scalar(), -test_hours * HOUR
    )
    return predict(fit(examples.where(~is_test)), examples.where(is_test))


def _cyclical_hour_features() -> tuple[Column, Column]:
    angle = second_of_day("hour_start") * (2 * math.pi / DAY)
    return F.sin(angle), F.cos(angle)
