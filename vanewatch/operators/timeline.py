"""Skew-resistant ordered operations per key that never send a large key to a single task.

A window partitioned by city sorts a high-volume city's entire history on one core. This module splits such keys into
slices that are processed independently, exchanging only one or two summary rows per slice across slice boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vanewatch.functions.clock import DAY, period_index, add_seconds
from vanewatch.operators.skew import split_large_groups
from vanewatch.session import GROUP_ROWS, SHUFFLE_PARTITIONS
from vanewatch.sources.workspace import materialize_to_temp_table

_SLICE_COLUMN = "_slice"

# Slices are hash-partitioned and may share a task, so keep them well below the per-task row limit.
_SLICES_PER_GROUP = 4

_Operation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timeline:
    """Row ordering within each `key`: by `time`, then by `tie_breakers`.

    Together these columns must uniquely identify a row. Rows with a null key or time are dropped. For rows that
    arrive in numbered deliveries, `delivery` names a column that takes precedence over time in the sort order.

    By default, keys with more than `GROUP_ROWS` rows are sliced by row count, even within a single timestamp. If the
    sampling interval already bounds the row count, set `slice_seconds` to slice by time period and skip the count.
    """

    key: str
    time: str
    tie_breakers: tuple[str, ...] = ()
    delivery: str | None = None
    slice_seconds: int | None = None

    def with_previous(self, df: DataFrame, among: Column | None = None) -> DataFrame:
        """Add a `previous` struct column and an `is_last` flag marking the final row of each key.

        `previous` is the latest by time of all preceding rows, or null if there is none. If `among` is given, only
        rows that satisfy that condition are candidates.
        """
        return self._in_parts(
            df,
            lambda subset_df: self._link(
                subset_df, F.lit(True) if among is None else among
            ),
        )

    def runs(self, df: DataFrame, label_col: str, shortest: int = 1) -> DataFrame:
        """Return one row per maximal run of at least `shortest` consecutive rows with the same `label_col` value.

        The output has the key, label, time and tie-breakers of the run's first row, plus `run_no` (1-based per key,
        counting short runs too), `length`, `last_time` and `next_time` (the start of the next run, or null).
        """
        meets_min_length = F.col("length") >= shortest

        def find_runs(subset_df: DataFrame) -> DataFrame:
            runs_df = self._runs_within_groups(subset_df, label_col)
            if _SLICE_COLUMN in subset_df.columns:
                runs_df = self._join_up(
                    materialize_to_temp_table(
                        runs_df.where(meets_min_length | _is_slice_boundary_run())
                    ),
                    label_col,
                )
            return runs_df.where(meets_min_length)

        return self._in_parts(df.select(self.key, label_col, *self._order), find_runs)

    @property
    def _order(self) -> list[str]:
        return [name for name in (self.delivery, self.time, *self.tie_breakers) if name]

    def _in_parts(self, df: DataFrame, operation: _Operation) -> DataFrame:
        df = df.where(F.col(self.key).isNotNull() & F.col(self.time).isNotNull())
        if self.slice_seconds:
            sliced_df = df.withColumn(
                _SLICE_COLUMN, period_index(self.time, self.slice_seconds)
            )
            return operation(_repartition_by_slice(sliced_df, self.key))
        return _apply_with_skew_slicing(df, self.key, self._order, operation)

    def _link(self, df: DataFrame, among: Column) -> DataFrame:
        partition_cols = _get_partition_columns(df, self.key)
        fields = list(
            dict.fromkeys([self.time, *self._order, *df.drop(*partition_cols).columns])
        )
        candidate = F.when(among, F.struct(*fields))
        ordered_window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        with_previous_df = df.select(
            "*",
            F.lead(self.time).over(ordered_window).isNull().alias("is_last"),
            F.max(candidate)
            .over(_preceding_rows_window(ordered_window))
            .alias("previous"),
        )
        if _SLICE_COLUMN not in partition_cols:
            return with_previous_df

        latest_candidate = F.max(candidate)
        if self._order == [self.time]:
            # Select the same row field by field, which lets Spark aggregate without sorting.
            latest_fields = [
                F.max_by(name, F.when(among, F.col(self.time))).alias(name)
                for name in fields
            ]
            latest_candidate = F.when(F.bool_or(among), F.struct(*latest_fields))
        slice_window = Window.partitionBy(self.key).orderBy(_SLICE_COLUMN)
        slice_summary_df = df.groupBy(*partition_cols).agg(
            F.lead(_SLICE_COLUMN).over(slice_window).isNull().alias("_is_last_slice"),
            F.max(latest_candidate)
            .over(_preceding_rows_window(slice_window))
            .alias("_carried"),
        )
        return with_previous_df.join(slice_summary_df, partition_cols).select(
            *df.drop(_SLICE_COLUMN).columns,
            (F.col("is_last") & F.col("_is_last_slice")).alias("is_last"),
            F.greatest("previous", "_carried").alias("previous"),
        )

    def _runs_within_groups(self, df: DataFrame, label_col: str) -> DataFrame:
        """Return the first row of each run per window partition, deriving the run's end from the next run's start."""
        ordered_window = Window.partitionBy(
            *_get_partition_columns(df, self.key)
        ).orderBy(*self._order)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        annotated_df = df.select(
            "*",
            F.row_number().over(ordered_window).alias("_row_no"),
            F.lag(label_col).over(ordered_window).alias("_label_before"),
            F.lag(self.time).over(ordered_window).alias("_time_before"),
            F.count("*").over(full_window).alias("_rows"),
            F.last(self.time).over(full_window).alias("_final_time"),
        )
        run_starts_df = annotated_df.where(
            (F.col("_row_no") == 1)
            | ~F.col(label_col).eqNullSafe(F.col("_label_before"))
        )
        return run_starts_df.select(
            *df.columns,
            F.row_number().over(ordered_window).cast("long").alias("run_no"),
            (
                F.coalesce(F.lead("_row_no").over(ordered_window), F.col("_rows") + 1)
                - F.col("_row_no")
            ).alias("length"),
            F.coalesce(
                F.lead("_time_before").over(ordered_window), "_final_time"
            ).alias("last_time"),
            F.lead(self.time).over(ordered_window).alias("next_time"),
        )

    def _join_up(self, slice_runs_df: DataFrame, label_col: str) -> DataFrame:
        """Merge per-slice runs into complete runs. Only a slice's first and last runs can cross its boundaries."""
        ordered_window = Window.partitionBy(self.key).orderBy(_SLICE_COLUMN, "run_no")
        is_first_in_slice = F.col("run_no") == 1
        continues_run = F.lag(_SLICE_COLUMN).over(ordered_window).isNotNull() & F.col(
            label_col
        ).eqNullSafe(F.lag(label_col).over(ordered_window))
        boundary_runs_df = (
            slice_runs_df.where(_is_slice_boundary_run())
            .withColumn(
                "next_time",
                F.coalesce("next_time", F.lead(self.time).over(ordered_window)),
            )
            .withColumn(
                "_runs_begun",
                F.when(is_first_in_slice & ~continues_run, 1).otherwise(
                    F.col("run_no") - 1
                ),
            )
            .withColumn("_run", F.sum("_runs_begun").over(ordered_window))
        )
        merged_runs_df = boundary_runs_df.groupBy(
            self.key, F.col("_run").alias("run_no")
        ).agg(
            *[
                F.min_by(name, _SLICE_COLUMN).alias(name)
                for name in (label_col, *self._order)
            ],
            F.sum("length").alias("length"),
            *[
                F.max_by(name, _SLICE_COLUMN).alias(name)
                for name in ("last_time", "next_time")
            ],
        )
        first_runs_df = boundary_runs_df.where(is_first_in_slice).select(
            self.key, _SLICE_COLUMN, "_run"
        )
        interior_runs_df = slice_runs_df.where(~_is_slice_boundary_run()).join(
            first_runs_df, [self.key, _SLICE_COLUMN]
        )
        renumbered_df = interior_runs_df.withColumn(
            "run_no", F.col("_run") + F.col("run_no") - 1
        )
        return renumbered_df.drop(_SLICE_COLUMN, "_run").unionByName(merged_runs_df)


def with_running_totals(
    df: DataFrame, key: str, order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a per-key running total `<name>_so_far` and a per-key grand total `<name>_in_all` for each named amount.

    The running total includes the current row. The key must not be null, and `order` must be unique within each key.
    """

    def add_totals(subset_df: DataFrame) -> DataFrame:
        partition_cols = _get_partition_columns(subset_df, key)
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        if _SLICE_COLUMN in partition_cols:
            prior_slices_window = _preceding_rows_window(
                Window.partitionBy(key).orderBy(_SLICE_COLUMN)
            )
            slice_sums_df = subset_df.groupBy(*partition_cols).agg(
                *[F.sum(amount).alias(name) for name, amount in amounts.items()]
            )
            slice_offsets_df = slice_sums_df.select(
                *partition_cols,
                *[
                    F.sum(name).over(prior_slices_window).alias(f"{name}_so_far")
                    for name in amounts
                ],
                *[
                    F.sum(name).over(Window.partitionBy(key)).alias(f"{name}_in_all")
                    for name in amounts
                ],
            )
            subset_df = subset_df.join(slice_offsets_df.fillna(0), partition_cols)
        else:
            full_window = running_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            subset_df = subset_df.select(
                "*",
                *[F.lit(0).alias(f"{name}_so_far") for name in amounts],
                *[
                    F.sum(amount).over(full_window).alias(f"{name}_in_all")
                    for name, amount in amounts.items()
                ],
            )
        local_sums = {
            f"{name}_so_far": F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }
        return subset_df.withColumns(
            {name: F.col(name) + local_sum for name, local_sum in local_sums.items()}
        ).drop(_SLICE_COLUMN)

    return _apply_with_skew_slicing(df, key, order, add_totals)


def with_trailing_aggregates(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    aggregates: Mapping[str, Column],
    from_seconds_ago: int,
    to_seconds_ago: int = 0,
) -> DataFrame:
    """Add `aggregates` computed per key over a trailing time window, with both bounds inclusive.

    Intended for evenly spaced series, which are sliced by day (or by the lookback, if longer). Rows near the end of a
    slice are replicated into the next one to complete its first windows, and the copies are then dropped.
    """
    slice_seconds = max(DAY, from_seconds_ago)
    source_slice = period_index(time_col, slice_seconds)
    last_affected_slice = period_index(
        add_seconds(time_col, from_seconds_ago), slice_seconds
    )
    trailing_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy("_second")
        .rangeBetween(-from_seconds_ago, -to_seconds_ago)
    )
    return (
        df.select(
            "*",
            F.unix_seconds(time_col).alias("_second"),
            F.explode(F.sequence(source_slice, last_affected_slice)).alias(
                _SLICE_COLUMN
            ),
        )
        .withColumns(
            {
                name: aggregate.over(trailing_window)
                for name, aggregate in aggregates.items()
            }
        )
        .where(F.col(_SLICE_COLUMN) == source_slice)
        .drop("_second", _SLICE_COLUMN)
    )


def _apply_with_skew_slicing(
    df: DataFrame, key: str, order: Sequence[Column | str], operation: _Operation
) -> DataFrame:
    """Apply `operation` to small keys as is and to large keys with a slice number added, then union the results."""
    small_keys_df, large_keys_df = split_large_groups(df, key)
    if large_keys_df is None:
        return operation(small_keys_df)
    spark = df.sparkSession
    rows_per_slice = math.ceil(GROUP_ROWS.of(spark) / _SLICES_PER_GROUP)
    # IDs increase in sort order. Materialize the result because range partition bounds are sampled and vary by run.
    slice_id = F.expr(f"monotonically_increasing_id() div {rows_per_slice}")
    sliced_df = materialize_to_temp_table(
        large_keys_df.orderBy(key, *order).withColumn(_SLICE_COLUMN, slice_id)
    )
    # An explicit partition count stops adaptive query execution from coalescing the slices.
    repartitioned_df = _repartition_by_slice(
        sliced_df, key, tasks=int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return operation(small_keys_df).unionByName(operation(repartitioned_df))


def _repartition_by_slice(
    df: DataFrame, key: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by key and slice. Pre-applying the slice-summary join's null filter lets both sides reuse the shuffle."""
    df = df.where(F.col(key).isNotNull() & F.col(_SLICE_COLUMN).isNotNull())
    return (
        df.repartition(tasks, key, _SLICE_COLUMN)
        if tasks
        else df.repartition(key, _SLICE_COLUMN)
    )


def _get_partition_columns(df: DataFrame, key: str) -> list[str]:
    """Return the window partition columns: the key, plus the slice column if present."""
    return [key, _SLICE_COLUMN] if _SLICE_COLUMN in df.columns else [key]


def _preceding_rows_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def _is_slice_boundary_run() -> Column:
    """Return a condition that is true for the first and last run of each slice."""
    return (F.col("run_no") == 1) | F.col("next_time").isNull()
