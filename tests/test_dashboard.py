"""Tests for the dashboard panels and charts, in display order."""

from random import Random

import pandas as pd
import pytest

from tests.building import at, make_df, temp_series
from tests.comparing import assert_same_rows, rows_of
from vanewatch import schemas
from vanewatch.operators import chart, dashboard
from vanewatch.operators.dashboard import Dashboard

STORED_ROWS = [
    (0, "A", 10.0),
    (1, "A", 12.0),
    (1, "B", 20.0),
    (2, "C", 5.0),
    (5, "A", 14.0),
    (5, "A", 14.0),
    (5, "B", None),
    (6, "C", None),
    (6, None, 14.0),
]


@pytest.fixture
def temps(spark):
    return temp_series(spark, STORED_ROWS)


@pytest.fixture
def counts(spark):
    rows = [
        (at(seconds=start), at(seconds=start + 10), events)
        for start, events in [(30, 2), (0, 9), (30, 4)]
    ]
    return make_df(spark, schemas.COUNT_SERIES, rows)


def test_city_options_are_sorted_nulls_last(temps):
    assert rows_of(dashboard.get_city_options(temps)) == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
        (4, None),
    ]


def test_ranking_uses_latest_non_null_temperature(temps):
    ranking = [(1, "B", 20.0), (2, "A", 14.0), (3, None, 14.0), (4, "C", 5.0)]
    assert rows_of(dashboard.rank_cities_by_temperature(temps)) == ranking
    assert (
        rows_of(dashboard.hottest_cities(temps, limit=2).drop("window_start"))
        == ranking[:2]
    )


def test_headline_metrics_count_rows_not_events(counts, temps):
    assert rows_of(dashboard.compute_headline_metrics(counts, temps)) == [(3, 9, 4)]
    assert rows_of(
        dashboard.compute_headline_metrics(counts.limit(0), temps.limit(0))
    ) == [(0, 0, 0)]


def test_recent_rows_are_sorted_oldest_first(counts, temps):
    assert rows_of(
        dashboard.get_recent_counts(counts, limit=2).select("position", "events")
    ) == [(1, 2), (2, 4)]
    recent_df = dashboard.get_recent_temperatures(temps, limit=3).select(
        "position", "window_start", "city"
    )
    assert rows_of(recent_df) == [(1, at(5), "A"), (2, at(6), "C"), (3, at(6), None)]


def test_city_filter_is_applied_after_each_limit(spark, counts):
    temps = temp_series(
        spark, [(0, "Cold", -5.0), *[(1, f"Warm {i}", 20.0) for i in range(50)]]
    )
    panels = Dashboard(limit=50, city="Cold").refresh(counts, temps)
    row_counts = dict(rows_of(panels.groupBy("panel").count()))
    unfiltered_counts = {
        "cities": 51,
        "recent_events": 3,
        "events_total": 1,
        "avg_total": 1,
        "latest_events": 1,
    }
    assert row_counts == unfiltered_counts | {"latest": 1}
    assert Dashboard(limit=50, city="Cold").chart(temps).isEmpty()
    assert rows_of(Dashboard(limit=51, city="Cold").wide_chart(temps)) == [
        (at(0), -5.0)
    ]


@pytest.mark.parametrize("limit", [49, 2_001])
def test_rejects_out_of_range_row_limit(limit):
    with pytest.raises(ValueError, match="row limit"):
        Dashboard(limit)


def test_chart_forward_fills_before_backfilling_and_adds_no_timestamps(temps):
    wide_df = Dashboard().wide_chart(temps)
    assert wide_df.columns == ["window_start", "A", "B", "C"]
    assert rows_of(wide_df) == [
        (at(minute), value, 20.0, 5.0)
        for minute, value in [(0, 10), (1, 12), (2, 12), (5, 14)]
    ]


@pytest.mark.parametrize("fill", [chart.fill_grid, chart.fill_recent])
def test_gap_filling_matches_pandas(spark, fill):
    rng = Random(3)
    cities = ["A", "B", "c.d", "`e`", None]
    values = [None, 1.0, 2.0, 3.0]
    rows = [
        (rng.randrange(40) * 200, rng.choice(cities), rng.choice(values))
        for _ in range(80)
    ]
    pandas_df = pd.DataFrame(rows, columns=["minute", "city", "value"]).dropna()
    expected = (
        pandas_df.groupby(["minute", "city"])["value"].max().unstack().ffill().bfill()
    )

    wide_df = chart.wide_chart(fill(temp_series(spark, rows)), most_cities=4)
    assert wide_df.columns[1:] == list(expected.columns)
    assert rows_of(wide_df) == [
        (at(minute), *values) for minute, *values in expected.itertuples()
    ]


def test_colliding_city_names_get_unique_columns(spark):
    cities = ["", "A", "a", "window_start"]
    wide_df = Dashboard().wide_chart(
        temp_series(spark, [(0, city, float(i)) for i, city in enumerate(cities)])
    )
    assert wide_df.columns == [
        "window_start",
        "(unnamed)",
        "A",
        "a (2)",
        "window_start (2)",
    ]
    assert rows_of(wide_df) == [(at(0), 0.0, 1.0, 2.0, 3.0)]


def test_wide_chart_rejects_too_many_cities(temps):
    with pytest.raises(ValueError, match="long form"):
        chart.wide_chart(chart.fill_recent(temps), most_cities=2)


def test_pivot_keeps_column_for_selected_city_without_data(temps):
    assert_same_rows(
        rows_of(chart.pivot_cities(temps, {"B": "b", "Nowhere": "nowhere"})),
        [(at(1), 20.0, None)],
    )
