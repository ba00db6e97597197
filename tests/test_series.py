"""Tests for time series operators on histories that span multiple time buckets."""

from random import Random

import pandas as pd
import pytest

from tests.building import at, make_df, temp_series
from tests.comparing import assert_same_rows, rows_of
from vanewatch import schemas
from vanewatch.operators import series, series_checks

MINUTES_PER_DAY = 1_440


@pytest.fixture(scope="module")
def history() -> pd.Series:
    """One city's temperatures by minute: two days with gaps, a week without data, then a few more hours."""
    rng = Random(5)
    minutes = [
        minute
        for minute in [
            *range(2 * MINUTES_PER_DAY),
            *range(9 * MINUTES_PER_DAY - 90, 9 * MINUTES_PER_DAY + 90),
        ]
        if rng.random() < 0.8
    ]
    return pd.Series([rng.uniform(-30, 30) for _ in minutes], index=minutes)


@pytest.fixture
def temps(spark, history):
    return temp_series(
        spark, [(minute, "A", value) for minute, value in history.items()]
    )


@pytest.mark.parametrize("weight", [0.001, 0.2, 0.99])
def test_exponential_smoothing_matches_pandas_ewm(temps, history, weight):
    expected = history.ewm(alpha=weight, adjust=False).mean()
    smoothed_df = series.smooth_exponentially(temps, weight).select(
        "window_start", "smoothed_c"
    )
    assert_same_rows(
        rows_of(smoothed_df),
        [(at(minute), value) for minute, value in expected.items()],
    )


@pytest.mark.parametrize("weight", [0, 1])
def test_smoothing_rejects_weight_of_zero_or_one(temps, weight):
    with pytest.raises(ValueError, match="between 0 and 1"):
        series.smooth_exponentially(temps, weight)


def test_rolling_aggregates_span_day_boundaries(temps, history):
    expected = (
        history.rename(at)
        .rolling("60min")
        .agg(["count", "mean", "min", "max"])
        .astype({"count": int})
    )
    rolling_df = series.compute_rolling_temperature(temps).drop("city", "avg_temp_c")
    assert_same_rows(rows_of(rolling_df), expected.itertuples(name=None))


def test_only_short_gaps_are_interpolated(spark):
    temps_df = temp_series(
        spark,
        [
            (MINUTES_PER_DAY - 10, "A", 0.0),
            (MINUTES_PER_DAY + 20, "A", 30.0),
            (MINUTES_PER_DAY + 51, "A", 0.0),
        ],
    )
    interpolated_rows = [
        ("A", at(MINUTES_PER_DAY - 10 + step), float(step), 0 < step < 30)
        for step in range(31)
    ]
    assert_same_rows(
        rows_of(series.interpolate(temps_df)),
        [*interpolated_rows, ("A", at(MINUTES_PER_DAY + 51), 0.0, False)],
    )


def test_detects_gap_spanning_multiple_days(spark):
    temps_df = temp_series(
        spark,
        [(0, "A", 1.0), (1, "A", 1.0), (2, "A", None), (3 * MINUTES_PER_DAY, "A", 1.0)],
    )
    assert rows_of(series_checks.find_gaps(temps_df)) == [
        ("A", at(2), at(3 * MINUTES_PER_DAY), 3 * MINUTES_PER_DAY - 2)
    ]


def test_detects_constant_run_spanning_multiple_days(spark):
    constant_run = [(step * 500, "A", 7.0) for step in range(20)]
    short_run = [(10_000 + step, "A", 8.0) for step in range(19)]
    runs_df = series_checks.find_constant_runs(
        temp_series(spark, [(-1, "A", 6.0), *constant_run, *constant_run, *short_run])
    )
    assert rows_of(runs_df) == [("A", at(0), at(9_500), 20, 7.0)]


def test_zero_variance_baseline_does_not_flag_small_changes(spark):
    baseline = [(minute, city, 10.0) for minute in range(-10, 0) for city in "AB"]
    anomalies_df = series_checks.detect_anomalies(
        temp_series(spark, [*baseline, (0, "A", 11.9), (0, "B", 12.1)])
    )
    assert rows_of(anomalies_df) == [("B", at(0), 12.1, 10, 10.0, 0.5)]


def test_multi_day_outage_is_zero_filled(spark):
    counts_df = make_df(
        spark,
        schemas.COUNT_SERIES,
        [(at(minute), at(minute, 10), 60) for minute in (0, 2 * MINUTES_PER_DAY)],
    )
    filled_rows = rows_of(series.zero_fill_counts(counts_df).orderBy("window_start"))
    assert [start for start, *_ in filled_rows] == [
        at(seconds=10 * i) for i in range(12 * MINUTES_PER_DAY + 1)
    ]
    assert [row[1:] for row in filled_rows[:2]] == [(60, True, 60.0), (0, False, 30.0)]
    assert [row[1:] for row in filled_rows[-2:]] == [(0, False, 0.0), (60, True, 2.0)]
