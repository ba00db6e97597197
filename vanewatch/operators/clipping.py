"""Sigma clipping: per-city averages that are robust to outliers caused by sensor faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.columns import null_safe_key
from vanewatch.operators.skew import (
    LookupTable,
    split_large_groups,
    with_group_aggregates,
)
from vanewatch.sources.workspace import materialize_to_temp_table

# Prevents floating-point error from discarding a value that lies exactly on the threshold.
_TOLERANCE = 1e-9


def compute_sigma_clipped_averages(
    observations: DataFrame, num_stddevs: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Return each city's mean after iteratively discarding values over `num_stddevs` standard deviations from it.

    Clipping runs up to `max_iterations` times on pre-aggregated value counts. A city with few enough distinct values
    (see `split_large_groups`) is collected into one row and clipped there. Larger cities are never collected and use
    one distributed aggregation per iteration.
    """
    value_counts = (
        observations.where(F.col("temperature_c").isNotNull())
        .groupBy("city", F.col("temperature_c").alias("value"))
        .agg(F.count("*").alias("copies"))
        .withColumn("city_key", null_safe_key("city"))
    )
    small_groups, large_groups = split_large_groups(value_counts, "city_key")
    clipped = _clip_small_groups(small_groups, num_stddevs, max_iterations)
    if large_groups is not None:
        clipped = clipped.unionByName(
            _clip_large_groups(
                materialize_to_temp_table(large_groups), num_stddevs, max_iterations
            )
        )
    discarded = F.col("total") - F.col("kept")
    return clipped.select(
        "city", "kept", discarded.alias("discarded"), F.col("mean").alias("avg_temp_c")
    )


def _clip_small_groups(
    value_counts: DataFrame, num_stddevs: float, max_iterations: int
) -> DataFrame:
    """Clip each city's values within an array column, skipping further iterations once one removes nothing."""
    zero_moments = _moments_struct(F.lit(0).cast("long"), F.lit(0.0), F.lit(0.0))

    def clip_once(state: Column, _iteration: Column) -> Column:
        def drop_outliers(moments: Column) -> Column:
            threshold = _clip_threshold(
                F.try_divide(moments["squares"], moments["kept"]), num_stddevs
            )
            return F.filter(
                entries,
                lambda entry: F.abs(entry["value"] - moments["mean"]) <= threshold,
            )

        entries = state["entries"]
        next_state = _clip_state_struct(
            F.aggregate(entries, zero_moments, _update_moments, drop_outliers),
            F.size(entries),
        )
        return F.when(F.size(entries) == state["size_before"], state).otherwise(
            next_state
        )

    collected = value_counts.groupBy("city").agg(
        F.collect_list(F.struct("value", "copies")).alias("entries"),
        F.sum("copies").alias("total"),
    )
    final_state = F.aggregate(
        F.array_repeat(F.lit(0), max_iterations),
        _clip_state_struct(F.col("entries"), F.lit(-1)),
        clip_once,
    )
    moments = F.aggregate(final_state["entries"], zero_moments, _update_moments)
    return collected.withColumn("moments", moments).select(
        "city", "total", "moments.kept", "moments.mean"
    )


def _clip_large_groups(
    value_counts: DataFrame, num_stddevs: float, max_iterations: int
) -> DataFrame:
    """Clip without collecting values. Inliers always form an interval, so each iteration only narrows its bounds."""
    value = F.col("value")
    weight = F.col("copies")
    mean = F.col("mean")
    # Centre on the approximate median to keep the squared terms small and the variance numerically stable.
    inliers = with_group_aggregates(
        value_counts,
        "city_key",
        "value",
        total=F.sum(weight),
        middle=F.percentile_approx(value, 0.5),
    )
    offset = value - F.col("middle")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = F.greatest(
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset,
        F.lit(0.0),
    )

    for iteration in range(max_iterations + 1):
        city_stats = LookupTable(
            inliers.groupBy("city_key", "city", "total", "middle").agg(
                F.sum(weight).alias("kept"),
                (F.col("middle") + mean_offset).alias("mean"),
                _clip_threshold(variance, num_stddevs).alias("reach"),
                F.min(value).alias("lowest"),
                F.max(value).alias("highest"),
            )
        )
        has_outliers = F.greatest(
            mean - F.col("lowest"), F.col("highest") - mean
        ) > F.col("reach")
        if (
            iteration == max_iterations
            or city_stats.table.where(has_outliers).isEmpty()
        ):
            break
        in_bounds = value.between(F.col("lowest"), F.col("highest")) & (
            F.abs(value - mean) <= F.col("reach")
        )
        inliers = city_stats.attach(
            value_counts.drop("city"), ["city_key"], spread_by="value"
        ).where(in_bounds)
    return city_stats.table.select("city", "total", "kept", "mean")


def _clip_threshold(variance: Column, num_stddevs: float) -> Column:
    return num_stddevs * F.sqrt(variance) + _TOLERANCE


def _clip_state_struct(entries: Column, previous_size: Column) -> Column:
    return F.struct(entries.alias("entries"), previous_size.alias("size_before"))


def _moments_struct(count: Column, mean: Column, sum_squares: Column) -> Column:
    return F.struct(
        count.alias("kept"), mean.alias("mean"), sum_squares.alias("squares")
    )


def _update_moments(moments: Column, entry: Column) -> Column:
    """Update the count, mean and sum of squared deviations using the weighted form of Welford's algorithm."""
    count = moments["kept"] + entry["copies"]
    delta = entry["value"] - moments["mean"]
    mean_shift = delta * (entry["copies"] / count)
    return _moments_struct(
        count,
        moments["mean"] + mean_shift,
        moments["squares"] + moments["kept"] * delta * mean_shift,
    )
