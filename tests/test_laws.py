"""Invariants that query results must satisfy for any input, checked on the edge-case tables."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.building import write_data_dir
from tests.comparing import assert_same_rows, rows_of
from vanewatch.functions.clock import DAY, add_seconds
from vanewatch.operators import climate
from vanewatch.operators.observations import parse_archive_readings
from vanewatch.plans.catalog import QUERIES
from vanewatch.sources.tables import read_table

TABLES = awkward.generate_tables(seed=1)
SERIES_KEYS = {
    (start, city)
    for start, _, city, value in TABLES["temp_series"]
    if None not in (city, value)
}


@pytest.fixture
def result(spark, awkward_dir):
    return lambda name, data_dir=awkward_dir: QUERIES[name].run(spark, data_dir)


@pytest.fixture(scope="module")
def repeated_dir(tmp_path_factory) -> str:
    with_duplicates = {
        name: TABLES[name] + TABLES[name][::2]
        for name in ("temp_series", "count_series", "api_responses")
    }
    return write_data_dir(
        tmp_path_factory.mktemp("repeated"), **TABLES | with_duplicates
    )


@pytest.mark.parametrize(
    "name",
    [
        "city_alias_groups",
        "city_freshness",
        "distinct_cities",
        "event_rate_with_zeros",
        "latest_temperature_per_city",
        "temperature_pivot",
    ],
)
def test_duplicate_rows_do_not_change_result(result, repeated_dir, name):
    assert_same_rows(rows_of(result(name, repeated_dir)), rows_of(result(name)))


@pytest.mark.parametrize(
    ("name", "column", "counted"),
    [
        ("archive_folder_audit", "objects", TABLES["archive_objects"]),
        ("deduplicate_temp_series", "copies", TABLES["temp_series"]),
        ("downsample_temp_series", "points", SERIES_KEYS),
        ("merge_city_spellings", "stored_rows", TABLES["temp_series"]),
        ("topic_backlog", "sent", TABLES["raw_messages"]),
        ("topic_backlog", "received", TABLES["raw_messages"]),
    ],
)
def test_every_row_is_counted_once(result, name, column, counted):
    assert result(name).agg(F.sum(column)).first()[0] == len(counted)


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        (
            "failed_polls_last_known",
            "donor_polled_at IS NULL OR donor_polled_at <= polled_at",
        ),
        ("late_message_audit", "dropped_from_counts OR NOT dropped_from_averages"),
        ("poll_health_by_city", "accepted + api_errors + request_errors = polls"),
        ("recent_temperature_chart", "avg_temp_c IS NOT NULL"),
        ("temperature_history_filled", "avg_temp_c IS NOT NULL"),
    ],
)
def test_every_row_satisfies_invariant(result, name, condition):
    assert set(rows_of(result(name).selectExpr(condition))) == {(True,)}


@pytest.mark.parametrize(
    ("name", "key", "figure"),
    [
        ("country_city_rollup", "level", "sum(observations)"),
        ("description_shares", "city", "round(sum(share), 9)"),
        ("temperature_history_filled", "city", "count(*)"),
    ],
)
def test_all_groups_have_same_total(result, name, key, figure):
    assert (
        len(
            {
                total
                for _, total in result(name).groupBy(key).agg(F.expr(figure)).collect()
            }
        )
        == 1
    )


def test_every_response_is_either_published_or_rejected(result):
    output_dfs = (
        result(name).select("response_id")
        for name in ("publish_api_responses", "rejected_responses")
    )
    assert_same_rows(
        sum(map(rows_of, output_dfs), []), [row[:1] for row in TABLES["api_responses"]]
    )


def test_hottest_cities_match_top_of_full_ranking(result):
    ranking_df = result("latest_temperature_per_city")
    assert (
        sorted(rows_of(result("top_hottest_cities").select(ranking_df.columns)))
        == sorted(rows_of(ranking_df))[:10]
    )


def test_larger_allowed_lateness_never_drops_more_messages(result):
    rows = sorted(
        rows_of(
            result("lateness_allowance_tradeoff").select(
                "window_s", "allowance_s", "dropped"
            )
        )
    )
    assert all(
        larger[2] <= smaller[2]
        for smaller, larger in pairwise(rows)
        if smaller[0] == larger[0]
    )


def test_backlog_is_empty_in_latest_minute(result):
    latest_row = result("topic_backlog").orderBy(F.desc("minute_start")).first()
    assert (latest_row.waiting, latest_row.oldest_waiting_ts) == (0, None)


def test_city_sessions_are_separated_by_more_than_gap_duration(result):
    sessions_by_city = defaultdict(list)
    for city, start, end, _ in rows_of(result("stream_reporting_sessions")):
        sessions_by_city[city].append((start, end))
    gaps = [
        later[0] - earlier[1]
        for sessions in sessions_by_city.values()
        for earlier, later in pairwise(sorted(sessions))
    ]
    assert min(gaps) > timedelta(minutes=2)


def test_smoothing_does_not_depend_on_future_points(result, tmp_path):
    cutoff = sorted(start for start, _ in SERIES_KEYS)[len(SERIES_KEYS) // 2]
    truncated_dir = write_data_dir(
        tmp_path, temp_series=[row for row in TABLES["temp_series"] if row[0] < cutoff]
    )
    full_rows, truncated_rows = (
        rows_of(result("smoothed_city_temperature", *args).select("window_start", "*"))
        for args in [(), (truncated_dir,)]
    )
    assert_same_rows(truncated_rows, [row for row in full_rows if row[0] < cutoff])


def test_trend_is_invariant_to_time_shift(spark, awkward_dir):
    readings_df = parse_archive_readings(
        read_table(spark, awkward_dir, "archive_objects")
    )
    shifted_df = readings_df.withColumn(
        "event_time", add_seconds("event_time", 400 * DAY + 7)
    )
    assert_same_rows(
        rows_of(climate.compute_temperature_trends(shifted_df)),
        rows_of(climate.compute_temperature_trends(readings_df)),
    )
