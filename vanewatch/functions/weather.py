"""Validation rules for weather observations. Each range check returns null for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Just outside the coldest and hottest air temperatures on record.
MIN_TEMP_C = -90
MAX_TEMP_C = 60


def is_valid_temperature() -> Column:
    """Check the temperature range, rejecting sentinel values such as -999 and readings sent in Kelvin."""
    return F.col("temperature_c").between(MIN_TEMP_C, MAX_TEMP_C)


def is_valid_humidity() -> Column:
    """Check that relative humidity is between 0 and 100 percent."""
    return F.col("humidity").between(0, 100)


def is_valid_wind_speed() -> Column:
    """Check that wind speed is non-negative."""
    return F.col("wind_speed") >= 0


def has_valid_metrics() -> Column:
    """Check that temperature, humidity and wind speed are all non-null and in range."""
    return is_valid_temperature() & is_valid_humidity() & is_valid_wind_speed()


def normalise_description() -> Column:
    """Trim and lowercase the weather description, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim("weather_description")), F.lit(""))
