"""Data quality checks for temperature series issues that a gap-filled chart would hide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.clock import HOUR, MINUTE, minutes_between, add_seconds
from vanewatch.operators.series import CITY_MINUTE_TIMELINE, get_valid_points
from vanewatch.operators.timeline import with_trailing_aggregates

STALE_AFTER_MINUTES = 10


def find_gaps(temps: DataFrame) -> DataFrame:
    """Return the gaps between a city's consecutive points, from `gap_start` (inclusive) to `gap_end` (exclusive)."""
    gap_start = add_seconds("previous.window_start", MINUTE)
    candidates = CITY_MINUTE_TIMELINE.with_previous(get_valid_points(temps)).select(
        "city",
        gap_start.alias("gap_start"),
        F.col("window_start").alias("gap_end"),
        minutes_between(gap_start, "window_start").alias("missing_minutes"),
    )
    return candidates.where(F.col("missing_minutes") > 0)


def find_constant_runs(temps: DataFrame, min_points: int = 20) -> DataFrame:
    """Return long runs of a constant value, which indicate a stuck feed. Missing minutes do not break a run."""
    return CITY_MINUTE_TIMELINE.runs(
        get_valid_points(temps), "avg_temp_c", shortest=min_points
    ).select(
        "city",
        F.col("window_start").alias("first_window"),
        F.col("last_time").alias("last_window"),
        F.col("length").alias("points"),
        "avg_temp_c",
    )


def detect_anomalies(
    temps: DataFrame,
    z_threshold: float = 4,
    min_points: int = 10,
    min_sd_c: float = 0.5,
) -> DataFrame:
    """Return points more than `z_threshold` standard deviations from the city's mean over the preceding hour.

    The standard deviation is floored at `min_sd_c`; otherwise any small change after a stable hour would be flagged.
    """
    value = F.col("avg_temp_c")
    baseline = {
        "baseline_points": F.count("*"),
        "baseline_mean_c": F.avg(value),
        "baseline_sd_c": F.stddev_samp(value),
    }
    return (
        with_trailing_aggregates(
            get_valid_points(temps),
            ["city"],
            "window_start",
            baseline,
            from_seconds_ago=HOUR,
            to_seconds_ago=MINUTE,
        )
        .withColumn("baseline_sd_c", F.greatest("baseline_sd_c", F.lit(min_sd_c)))
        .where(F.col("baseline_points") >= min_points)
        .where(
            F.abs(value - F.col("baseline_mean_c"))
            > z_threshold * F.col("baseline_sd_c")
        )
    )


def minutes_behind(time_col: str, temps: DataFrame) -> Column:
    """Return the minutes from `time_col` to the latest row of the series, which is treated as the current time."""
    return minutes_between(time_col, temps.agg(F.max("window_start")).scalar())


def check_freshness(
    roster: DataFrame, temps: DataFrame, stale_after_minutes: int = STALE_AFTER_MINUTES
) -> DataFrame:
    """Classify each city in the roster or the series as `live`, `stale` or `never` (no value ever reported)."""
    report_times = temps.select(
        "city",
        F.when(F.col("avg_temp_c").isNotNull(), F.col("window_start")).alias(
            "reported"
        ),
    )
    lag_minutes = F.col("minutes_behind")
    status = (
        F.when(lag_minutes.isNull(), "never")
        .when(lag_minutes > stale_after_minutes, "stale")
        .otherwise("live")
    )
    return (
        report_times.unionByName(
            roster.select("city", "city_id"), allowMissingColumns=True
        )
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count("city_id").alias("roster_entries"),
            F.max("reported").alias("last_window"),
        )
        .withColumn("minutes_behind", minutes_behind("last_window", temps))
        .withColumn("status", status)
    )
