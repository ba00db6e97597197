"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.comparing import get_physical_plan
from vanewatch.plans.catalog import QUERIES


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_physical_plan(QUERIES[name].run(spark, awkward_dir))


@pytest.mark.parametrize(
    "name", ["events_per_window", "lateness_allowance_tradeoff", "approx_arrival_delay"]
)
def test_timestamp_only_queries_prune_payload_column(plan, name):
    assert "payload" not in plan(name)


@pytest.mark.parametrize(
    "name", ["flatten_messages", "rejected_responses", "local_hour_profile"]
)
def test_json_is_parsed_once_regardless_of_downstream_filters(plan, name):
    assert plan(name).count("from_json(StructField(value,") == 1


def test_grand_total_reuses_city_counts_exchange(spark, awkward_dir):
    frequent_cities_df = QUERIES["frequent_cities"].run(spark, awkward_dir)
    # Spark decides on exchange reuse at runtime, so execute the query first.
    frequent_cities_df.collect()
    assert "ReusedExchange" in get_physical_plan(frequent_cities_df)


def test_unused_json_fields_are_pruned(plan):
    assert "humidity" not in plan("city_minute_averages")


def test_city_filter_is_pushed_down_to_scan(plan):
    assert re.search(r"PushedFilters: .*In\(city", plan("temperature_pivot"))


@pytest.mark.parametrize(
    "name", ["recent_event_windows", "recent_city_temperatures", "top_hottest_cities"]
)
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "rangepartitioning" not in plan(
        name
    )


@pytest.mark.parametrize(
    "name",
    [
        "distinct_cities",
        "interpolated_minute_series",
        "latest_temperature_per_city",
        "rolling_city_temperature",
        "smoothed_city_temperature",
        "stuck_temperatures",
        "temperature_history_filled",
        "weather_spells",
    ],
)
def test_large_queries_avoid_single_partition_cross_join_and_python_udf(plan, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan(name)
    )
