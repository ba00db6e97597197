"""Message traffic metrics: active cities, message frequency and data freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, period_start
from vanewatch.functions.weather import is_valid_temperature
from vanewatch.operators.observations import (
    MEASUREMENT_KEY,
    extract_measurements,
    with_payload_fields,
)

# 2**14 buckets: at most about 8 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_minute_sketches(messages_df: DataFrame) -> DataFrame:
    """Return the message count and a HyperLogLog sketch of city names for each minute."""
    # Hash the names first because the sketch ignores empty strings.
    city_hash = F.when(F.col("city").isNotNull(), F.xxhash64("city"))
    return (
        with_payload_fields(messages_df, ("city",))
        .groupBy(period_start("message_ts", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(city_hash, SKETCH_BITS).alias("sketch"),
        )
    )


def merge_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge rows for the same minute, taking the union of their sketches and the highest message count."""
    group_cols = [
        name for name in sketches_df.columns if name not in ("messages", "sketch")
    ]
    return sketches_df.groupBy(*group_cols).agg(
        F.max("messages").alias("messages"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_active_cities(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct cities at the `minute`, `hour` and `all` grains from the output of `build_minute_sketches`."""
    # An unmerged sketch's estimate depends on insertion order. Forcing a union removes that dependence.
    merged_sketch = F.hll_union_agg("sketch")
    aggregates = (
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "cities"
        ),
    )
    period_by_grain = F.create_map(
        F.lit("minute"),
        "minute_start",
        F.lit("hour"),
        period_start("minute_start", HOUR),
    )
    by_period_df = (
        sketches_df.select(
            F.explode(period_by_grain).alias("grain", "period_start"),
            "messages",
            "sketch",
        )
        .groupBy("grain", "period_start")
        .agg(*aggregates)
    )
    return by_period_df.unionByName(
        sketches_df.agg(F.lit("all").alias("grain"), *aggregates),
        allowMissingColumns=True,
    )


def find_busiest_cities(messages_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return cities with at least `min_share` of all non-null-city messages. Counts are exact; the total reuses their shuffle."""
    with_city_df = with_payload_fields(messages_df, ("city",)).where(
        F.col("city").isNotNull()
    )
    counts_df = with_city_df.groupBy("city").agg(F.count("*").alias("messages"))
    return counts_df.where(
        F.col("messages") / counts_df.agg(F.sum("messages")).scalar() >= min_share
    )


def summarize_duplicate_sends(messages_df: DataFrame) -> DataFrame:
    """Return the messages per measurement and the mean interval between measurements for each location."""
    copy_counts_df = (
        extract_measurements(messages_df)
        .groupBy(*MEASUREMENT_KEY)
        .agg(F.count("*").alias("copies"))
    )
    measured_at = F.col("measured_epoch_s").cast("double")
    return copy_counts_df.groupBy("provider_id").agg(
        F.sum("copies").alias("messages"),
        F.count("*").alias("measurements"),
        F.avg("copies").alias("copies_per_measurement"),
        F.try_divide(F.max(measured_at) - F.min(measured_at), F.count("*") - 1).alias(
            "update_interval_s"
        ),
    )


def find_ambiguous_city_names(messages_df: DataFrame) -> DataFrame:
    """Return city names shared by multiple locations, with the lowest and highest per-location mean temperature.

    The series and the snapshot group by name and so combine these locations; the gap between the means shows the impact.
    """
    parsed_df = with_payload_fields(
        messages_df, ("city", "provider_id", "temperature_c")
    )
    location_stats_df = (
        parsed_df.dropna(subset=["city", "provider_id"])
        .groupBy("city", "provider_id")
        .agg(
            F.count("*").alias("sent"),
            F.avg(F.when(is_valid_temperature(), F.col("temperature_c"))).alias(
                "mean_c"
            ),
        )
    )
    city_stats_df = location_stats_df.groupBy("city").agg(
        F.count("*").alias("places"),
        F.sum("sent").alias("messages"),
        F.min("mean_c").alias("coldest_avg_c"),
        F.max("mean_c").alias("warmest_avg_c"),
    )
    return city_stats_df.where(F.col("places") > 1)


def compute_measurement_ages(
    messages_df: DataFrame, stale_after_s: int = 10 * MINUTE
) -> DataFrame:
    """Return the mean and maximum measurement age at send time, and the `stale` count, for each city.

    Windows are based on send time, so they treat a stale measurement as current.
    """
    age_s = F.unix_micros("message_ts") / MICROS_PER_SECOND - F.col("measured_epoch_s")
    timestamped_df = with_payload_fields(
        messages_df, ("city", "measured_epoch_s")
    ).dropna(subset=["measured_epoch_s"])
    return timestamped_df.groupBy("city").agg(
        F.count("*").alias("messages"),
        F.avg(age_s).alias("avg_age_s"),
        F.max(age_s).alias("max_age_s"),
        F.count_if(age_s > stale_after_s).alias("stale"),
    )
