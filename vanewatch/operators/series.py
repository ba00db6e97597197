"""Time series operators over the serving tables.

Most operators work on *points*: the maximum stored value per non-null city and minute. Deduplicating to points first
makes them insensitive to replayed rows, and caps a city's day at 1,440 rows however often it was polled or replayed.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vanewatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    minutes_between,
    period_index,
    period_start,
    add_seconds,
)
from vanewatch.operators.numbering import explode_range
from vanewatch.operators.skew import LookupTable
from vanewatch.operators.timeline import Timeline, with_trailing_aggregates
from vanewatch.operators.windows import COUNT_WINDOW_S
from vanewatch.sources.workspace import checkpoint_eagerly

CITY_MINUTE_TIMELINE = Timeline("city", "window_start", slice_seconds=DAY)


def get_valid_points(temps: DataFrame) -> DataFrame:
    """Return deduplicated `(city, window_start, avg_temp_c)` rows, dropping null cities and temperatures."""
    non_null = temps.where(F.col("city").isNotNull() & F.col("avg_temp_c").isNotNull())
    return non_null.groupBy("city", "window_start").agg(
        F.max("avg_temp_c").alias("avg_temp_c")
    )


def get_latest_value_per_city(temps: DataFrame) -> DataFrame:
    """Return each city's latest non-null value, however old, and its minute, or nulls if none. Includes the null city."""
    latest = F.max(
        F.when(F.col("avg_temp_c").isNotNull(), F.struct("window_start", "avg_temp_c"))
    )
    return temps.groupBy("city").agg(latest.alias("newest")).select("city", "newest.*")


def deduplicate(temps: DataFrame) -> DataFrame:
    """Return one row per minute and city, with the number of stored `copies` and whether they were `conflicting`."""
    value = F.col("avg_temp_c")
    is_partly_null = F.count(value).between(1, F.count("*") - 1)
    return temps.groupBy(
        "window_start", add_seconds("window_start", MINUTE).alias("window_end"), "city"
    ).agg(
        F.max(value).alias("avg_temp_c"),
        F.count("*").alias("copies"),
        (is_partly_null | ~F.min(value).eqNullSafe(F.max(value))).alias("conflicting"),
    )


def downsample(temps: DataFrame, recent_hours: int = 2) -> DataFrame:
    """Roll points up to hourly windows, except in the latest point's hour and the `recent_hours` before it."""
    latest_time = (
        temps.dropna(subset=["city", "avg_temp_c"]).agg(F.max("window_start")).scalar()
    )
    is_old = F.col("window_start") < add_seconds(
        period_start(latest_time, HOUR), -recent_hours * HOUR
    )
    points = get_valid_points(temps).withColumn(
        "seconds", F.when(is_old, HOUR).otherwise(MINUTE)
    )
    start = period_start("window_start", F.col("seconds"))
    return points.groupBy(
        "city",
        start.alias("window_start"),
        add_seconds(start, F.col("seconds")).alias("window_end"),
    ).agg(
        F.count("*").alias("points"),
        F.avg("avg_temp_c").alias("avg_temp_c"),
        F.min("avg_temp_c").alias("min_temp_c"),
        F.max("avg_temp_c").alias("max_temp_c"),
    )


def interpolate(temps: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Return all points, plus linearly interpolated minutes between points at most `max_gap_minutes` apart."""
    value = F.col("avg_temp_c")
    gap = F.col("gap")
    minutes_back = F.col("minutes_back")
    deltas = CITY_MINUTE_TIMELINE.with_previous(get_valid_points(temps)).select(
        "city",
        "window_start",
        value,
        minutes_between("previous.window_start", "window_start").alias("gap"),
        (value - F.col("previous.avg_temp_c")).alias("rise"),
    )
    fill_count = F.when(gap.between(1, max_gap_minutes), gap - 1).otherwise(0)
    return deltas.withColumn(
        "minutes_back", F.explode(F.sequence(F.lit(0), fill_count))
    ).select(
        "city",
        add_seconds("window_start", -minutes_back * MINUTE).alias("window_start"),
        F.when(minutes_back == 0, value)
        .otherwise(value - F.col("rise") * minutes_back / gap)
        .alias("avg_temp_c"),
        (minutes_back > 0).alias("interpolated"),
    )


def compute_rolling_temperature(temps: DataFrame, minutes: int = 60) -> DataFrame:
    """Return each point with its city's count, mean, min and max over the trailing `minutes`, including that point."""
    value_col = "avg_temp_c"
    aggregates = {
        "points": F.count("*"),
        "mean_c": F.avg(value_col),
        "min_c": F.min(value_col),
        "max_c": F.max(value_col),
    }
    return with_trailing_aggregates(
        get_valid_points(temps),
        ["city"],
        "window_start",
        aggregates,
        from_seconds_ago=(minutes - 1) * MINUTE,
    )


def smooth_exponentially(temps: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Compute an exponential moving average per city: `alpha * value + (1 - alpha) * previous_smoothed`.

    The recurrence is linear, so with `beta = 1 - alpha` the n-th point of a time slice has
    `smoothed = beta**n * (carried + scaled)`, where `carried` is the slice's initial value and `scaled` is a running
    sum of `alpha * value / beta**n`. Slices are therefore smoothed in parallel, and only their totals are chained.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"the smoothing weight must lie between 0 and 1, not {alpha}")
    beta = 1 - alpha
    log10_decay_rate = -math.log10(beta)
    # Keep slices short enough that beta**-n stays far from overflow.
    slice_minutes = min(DAY // MINUTE, max(1, int(100 / log10_decay_rate)))
    # After this many points beta**n underflows to zero in double precision, so older slices cannot affect the result.
    max_lookback = math.ceil(324 / log10_decay_rate)

    value = F.col("avg_temp_c")
    slice_key = ["city", "slice"]
    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = (
        get_valid_points(temps)
        .withColumn("slice", period_index("window_start", slice_minutes * MINUTE))
        .where(F.col("slice").isNotNull())
        .withColumn("decay", F.pow(F.lit(beta), F.count("*").over(slice_window)))
        .withColumn("scaled", F.sum(alpha * value / F.col("decay")).over(slice_window))
    )

    slice_totals = partial_sums.groupBy(*slice_key).agg(
        F.min_by(value, "window_start").alias("opening"),
        *[F.max_by(name, "window_start").alias(name) for name in ("decay", "scaled")],
    )
    city_window = Window.partitionBy("city").orderBy("slice")
    slice_history = slice_totals.select(
        *slice_key,
        F.first("opening").over(city_window).alias("first_value"),
        F.collect_list(F.struct("decay", "scaled"))
        .over(city_window.rowsBetween(-max_lookback, -1))
        .alias("earlier"),
    )
    initial_value = F.aggregate(
        "earlier",
        "first_value",
        lambda acc, total: total["decay"] * (acc + total["scaled"]),
    )

    smoothed = F.col("decay") * (F.col("carried") + F.col("scaled"))
    return partial_sums.join(
        slice_history.select(*slice_key, initial_value.alias("carried")), slice_key
    ).select("city", "window_start", value, smoothed.alias("smoothed_c"))


def rank_hottest_cities_per_hour(temps: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` hottest cities per hour, ranked by their last point in it, with their previous hour's rank.

    Avoids a full sort of each hour. The top cities come from a per-task top-k, and the previous rank, which may be
    well outside the top k, is computed by counting the cities that ranked higher.
    """
    value = F.col("avg_temp_c")
    hour = F.col("hour_start")
    hourly_latest = checkpoint_eagerly(
        temps.dropna(subset=["city", "avg_temp_c"])
        .groupBy(period_start("window_start", HOUR).alias("hour_start"), "city")
        .agg(F.max(F.struct("window_start", value))["avg_temp_c"].alias("avg_temp_c"))
    )
    position = F.row_number().over(
        Window.partitionBy(hour).orderBy(value.desc(), "city")
    )
    top_cities = hourly_latest.withColumn("position", position).where(
        F.col("position") <= top_k
    )

    previous_hour = hourly_latest.select(
        add_seconds(hour, HOUR).alias("hour_start"), "city", value.alias("previous_c")
    )
    top_lookup = LookupTable(
        top_cities.join(previous_hour, ["hour_start", "city"], "left")
    )

    other_city = F.col("rival")
    other_c = F.col("rival_c")
    previous_c = F.col("previous_c")
    city_pairs = top_lookup.attach(
        previous_hour.toDF("hour_start", "rival", "rival_c"),
        ["hour_start"],
        spread_by="rival",
    )
    ranked_at_or_above = city_pairs.where(
        (other_c > previous_c)
        | ((other_c == previous_c) & (other_city <= F.col("city")))
    )
    previous_ranks = ranked_at_or_above.groupBy(hour, "position").agg(
        F.count("*").cast("int").alias("previous_position")
    )
    return top_lookup.table.join(
        previous_ranks, ["hour_start", "position"], "left"
    ).drop("previous_c")


def zero_fill_counts(counts: DataFrame, moving_windows: int = 30) -> DataFrame:
    """Fill missing windows in the count series with zeros so outages are visible, and add a trailing moving average."""
    window_no = period_index("window_start", COUNT_WINDOW_S)
    bounds = counts.agg(F.min(window_no).alias("first"), F.max(window_no).alias("last"))
    time_spine = explode_range(
        bounds, "window_no", F.col("first"), F.col("last"), spread=True
    ).select(
        F.timestamp_seconds(F.col("window_no") * COUNT_WINDOW_S).alias("window_start")
    )
    filled = (
        time_spine.unionByName(
            counts.select("window_start", "events"), allowMissingColumns=True
        )
        .groupBy("window_start")
        .agg(
            F.coalesce(F.max("events"), F.lit(0)).alias("events"),
            F.max("events").isNotNull().alias("stored"),
        )
    )
    lookback_seconds = (moving_windows - 1) * COUNT_WINDOW_S
    return with_trailing_aggregates(
        filled,
        [],
        "window_start",
        {"moving_avg": F.avg("events")},
        from_seconds_ago=lookback_seconds,
    )
