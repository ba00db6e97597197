"""Per-city statistics over archived data.

`observations` are flat rows without a timestamp; `readings` are archived objects with an `event_time`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    second_of_day,
    seconds_between,
    utc_date,
)
from vanewatch.functions.columns import null_safe_key
from vanewatch.functions.weather import is_valid_temperature, normalise_description
from vanewatch.operators.skew import LookupTable
from vanewatch.operators.timeline import Timeline, with_running_totals

METRIC_MEAN_COLUMNS = {
    "temperature_c": "avg_temp_c",
    "humidity": "avg_humidity",
    "wind_speed": "avg_wind_speed",
}


def compute_city_averages(observations: DataFrame) -> DataFrame:
    """Return the mean temperature per city, without filtering. Rows with a null city form their own group."""
    return observations.groupBy("city").agg(F.avg("temperature_c").alias("avg_temp_c"))


def compute_city_percentiles(
    observations: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Return p5, p50 and p95 temperatures per city, using mergeable sketches with a rank error of 1/`accuracy`."""
    quantiles = F.percentile_approx("temperature_c", [0.05, 0.5, 0.95], accuracy)
    return (
        observations.where(F.col("temperature_c").isNotNull())
        .groupBy("city")
        .agg(
            F.count("*").alias("temperatures"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(["p05_c", "p50_c", "p95_c"])
            ],
        )
    )


def rollup_metrics(observations: DataFrame) -> DataFrame:
    """Roll up the means of the three metrics, with `level` set to `city`, `country` or `all`.

    The archive is pre-aggregated by city, so only the partial sums are replicated for the higher levels.
    """
    partial_aggs = {"observations": F.count("*")}
    for metric in METRIC_MEAN_COLUMNS:
        partial_aggs |= {
            f"{metric}_sum": F.sum(metric),
            f"{metric}_count": F.count(metric),
        }
    city_totals = observations.groupBy("country", "city").agg(
        *[expr.alias(name) for name, expr in partial_aggs.items()]
    )

    final_aggs = [F.coalesce(F.sum("observations"), F.lit(0)).alias("observations")]
    for metric, mean_col in METRIC_MEAN_COLUMNS.items():
        final_aggs.append(
            F.try_divide(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count")).alias(
                mean_col
            )
        )
    level = F.when(F.grouping("city") == 0, "city").otherwise("country").alias("level")
    grouped = city_totals.groupingSets(
        [["country", "city"], ["country"]], "country", "city"
    ).agg(level, *final_aggs)
    # Unlike an empty grouping set, a global aggregate returns a row even when the archive is empty.
    overall = city_totals.agg(F.lit("all").alias("level"), *final_aggs)
    return grouped.unionByName(overall, allowMissingColumns=True).select(
        "level", "country", "city", "observations", *METRIC_MEAN_COLUMNS.values()
    )


def rank_conditions_by_frequency(observations: DataFrame) -> DataFrame:
    """Rank each city's descriptions by descending frequency, with their share of its non-null descriptions.

    Descriptions are free text, so a city can have too many distinct values to sort in a single task.
    """
    descriptions = observations.select(
        "city", normalise_description().alias("description")
    ).dropna(subset=["description"])
    counts = descriptions.groupBy("city", "description").agg(
        F.count("*").alias("observations")
    )
    ranked = with_running_totals(
        counts.withColumn("city_key", null_safe_key("city")),
        key="city_key",
        order=[F.desc("observations"), "description"],
        observed=F.col("observations"),
        descriptions=F.lit(1),
    )
    share = F.col("observations") / F.col("observed_in_all")
    position = F.col("descriptions_so_far").cast("int")
    return ranked.select(
        *counts.columns, share.alias("share"), position.alias("position")
    )


def compute_daily_totals(readings: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute counts, sums and extremes grouped by UTC day, city, description and any `extra_keys`."""
    temp_col = "temperature_c"
    return readings.groupBy(
        utc_date("event_time").alias("event_date"),
        "city",
        "weather_description",
        *extra_keys,
    ).agg(
        F.count("*").alias("rows"),
        F.min(temp_col).alias("lowest"),
        F.max(temp_col).alias("highest"),
        F.sum(temp_col).alias("temp_sum"),
        F.count(temp_col).alias("temp_count"),
        F.sum("humidity").alias("humidity_sum"),
        F.count("humidity").alias("humidity_count"),
        F.max("wind_speed").alias("strongest"),
    )


def summarize_daily_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from `compute_daily_totals` into one summary row per day and city."""
    description = F.col("weather_description")
    by_description = totals.groupBy("event_date", "city", description).agg(
        *[
            F.sum(name).alias(name)
            for name in (
                "rows",
                "temp_sum",
                "temp_count",
                "humidity_sum",
                "humidity_count",
            )
        ],
        *[F.max(name).alias(name) for name in ("highest", "strongest")],
        F.min("lowest").alias("lowest"),
    )
    most_frequent = F.min(
        F.when(description.isNotNull(), F.struct(-F.col("rows"), description))
    )
    return by_description.groupBy("event_date", "city").agg(
        F.sum("rows").alias("readings"),
        F.min("lowest").alias("min_temp_c"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp_c"),
        F.max("highest").alias("max_temp_c"),
        F.try_divide(F.sum("humidity_sum"), F.sum("humidity_count")).alias(
            "avg_humidity"
        ),
        F.max("strongest").alias("max_wind_speed"),
        most_frequent["weather_description"].alias("usual_description"),
    )


def compute_diurnal_profile(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Average valid temperatures per city and local hour. Cities sharing a name use the lowest id's UTC offset."""
    offsets = LookupTable(
        cities.groupBy("city")
        .agg(F.min_by("utc_offset_s", "city_id").alias("offset_s"))
        .dropna()
    )
    local_hour = (
        F.pmod(second_of_day("event_time") + F.col("offset_s"), F.lit(DAY)) / HOUR
    ).cast("int")
    return (
        offsets.attach(
            readings.where(is_valid_temperature()), ["city"], spread_by="object_key"
        )
        .groupBy("city", local_hour.alias("local_hour"))
        .agg(F.count("*").alias("readings"), F.avg("temperature_c").alias("avg_temp_c"))
    )


def build_condition_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city's weather description. The current row has a null `valid_to`."""
    with_description = readings.where(F.col("weather_description").isNotNull())
    runs = Timeline("city", "event_time", ("object_key",)).runs(
        with_description, "weather_description"
    )
    return runs.select(
        "city",
        F.col("run_no").alias("spell_no"),
        "weather_description",
        F.col("event_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("length").alias("readings"),
    )


def compute_temperature_trends(readings: DataFrame, min_span_s: int = DAY) -> DataFrame:
    """Fit the least-squares slope of valid temperatures over time for cities observed for at least `min_span_s`."""
    epoch_days = F.unix_micros("event_time") / (DAY * MICROS_PER_SECOND)
    return (
        readings.where(F.col("city").isNotNull() & is_valid_temperature())
        .groupBy("city")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature_c").alias("avg_temp_c"),
            F.regr_slope("temperature_c", epoch_days).alias("slope_c_per_day"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias("span_s"),
        )
        .where(F.col("span_s") >= min_span_s)
        .drop("span_s")
    )
