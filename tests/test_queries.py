"""Tests that compare each catalog query with its reference SQL."""

import pytest

from tests.comparing import assert_matches_sql
from vanewatch.plans.catalog import QUERIES

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name, query in QUERIES.items() if not query.sql]

# Queries that select their execution plan based on the measured data size.
SIZE_DEPENDENT_QUERIES = [
    "city_alias_groups",
    "clipped_city_average",
    "description_shares",
    "failed_polls_last_known",
    "fill_silent_cities",
    "hourly_hottest_cities",
    "late_message_audit",
    "lateness_allowance_tradeoff",
    "local_hour_profile",
    "merge_city_spellings",
    "neighbour_temperature_check",
    "poll_outages",
    "stream_batch_reconciliation",
    "stream_departure_from_normal",
    "stream_temperature_jumps",
    "temperature_history_filled",
    "warm_regions",
    "weather_spells",
]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir", "sample_dir"])
def test_query_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(QUERIES[name].run(spark, data_dir), QUERIES[name].sql, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, awkward_dir, tight_limits, name):
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_dir), QUERIES[name].sql, awkward_dir
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_approximate_and_model_queries_handle_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name].run(spark, empty_dir).collect()
    assert rows == ([("all", None, 0, 0)] if name == "approx_active_cities" else [])
