"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.comparing import connect_duckdb, rows_of
from vanewatch.operators.traffic import estimate_active_cities, build_minute_sketches
from vanewatch.plans.flat_archive import approx_city_percentiles
from vanewatch.plans.sql_views import MESSAGES_CTE
from vanewatch.plans.traffic import approx_active_cities, approx_arrival_delay


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"WITH {MESSAGES_CTE} {sql}").fetchall()


def assert_quantiles(
    estimates: list[tuple],
    groups: list[tuple],
    quantiles: list[float],
    rank_error: float,
) -> None:
    """Assert that each estimated quantile is within `rank_error` of its exact rank.

    Rows in `estimates` are `(group, size, *quantiles)`; rows in `groups` are `(group, sorted values)`.
    """
    values_by_group = dict(groups)
    assert {group: size for group, size, *_ in estimates} == {
        group: len(values) for group, values in groups
    }
    for group, size, *approx_values in estimates:
        assert approx_values == sorted(approx_values)
        for quantile, value in zip(quantiles, approx_values, strict=True):
            assert value in values_by_group[group]
            assert (
                bisect_left(values_by_group[group], value)
                <= (quantile + rank_error) * size + 1
            )
            assert (
                bisect_right(values_by_group[group], value)
                >= (quantile - rank_error) * size - 1
            )


def test_city_percentiles_are_within_rank_error(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        """SELECT city, list_sort(list(temperature_c)) FROM flat_observations
           WHERE temperature_c IS NOT NULL GROUP BY city""",
    )
    assert_quantiles(
        rows_of(approx_city_percentiles(spark, data_dir)),
        groups,
        [0.05, 0.5, 0.95],
        rank_error=0.01,
    )


def test_arrival_delay_percentiles_are_within_rank_error(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        """SELECT date_trunc('hour', message_ts), list_sort(list((epoch_us(received_at) - epoch_us(message_ts)) / 1e6))
           FROM messages GROUP BY 1""",
    )
    assert_quantiles(
        rows_of(approx_arrival_delay(spark, data_dir)),
        groups,
        [0.5, 0.95, 0.99],
        rank_error=0.002,
    )


def test_approx_active_cities_is_close_to_exact_distinct_count(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """SELECT grain, start, count(*), count(DISTINCT city)
           FROM (SELECT city, unnest(['minute', 'hour', 'all']) AS grain,
                        unnest([date_trunc('minute', message_ts), date_trunc('hour', message_ts), NULL]) AS start
                 FROM messages) GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in rows_of(approx_active_cities(spark, data_dir))
    }
    assert len(estimates) == len(exact_counts)
    for grain, start, message_count, city_count in exact_counts:
        assert estimates[grain, start] == (
            message_count,
            pytest.approx(city_count, rel=0.05),
        )


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    payload = F.format_string('{"name": "City %d"}', F.col("id") % 100_000)
    messages = spark.range(200_000).select(
        F.timestamp_seconds(F.col("id") % 180).alias("message_ts"),
        payload.cast("binary").alias("payload"),
    )
    sketches = build_minute_sketches(messages)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    assert estimate_active_cities(sketches).where(
        "grain = 'all'"
    ).first().cities == pytest.approx(100_000, rel=0.03)


@pytest.mark.parametrize("cities", [3_000, 100_000])
def test_estimates_are_invariant_to_duplicates_partitioning_and_order(spark, cities):
    payload = F.format_string('{"name": "City %d"}', "id").cast("binary")
    message_ts = F.timestamp_seconds(F.when(F.col("id") % 10 == 0, 3_600).otherwise(0))
    messages = spark.range(cities, numPartitions=1).select(
        message_ts.alias("message_ts"), payload.alias("payload")
    )
    variants = [
        messages,
        messages.union(messages),
        messages.repartition(5),
        messages.sortWithinPartitions("payload"),
    ]
    estimates = [
        set(
            rows_of(
                estimate_active_cities(build_minute_sketches(variant)).drop("messages")
            )
        )
        for variant in variants
    ]
    assert all(estimate == estimates[0] for estimate in estimates)
