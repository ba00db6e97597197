"""Tests for the JDBC serving store, using the embedded Derby database bundled with Spark."""

import uuid

import pytest

from tests.building import (
    at,
    remove_last_commit,
    make_df,
    make_message,
    write_messages,
    make_temp_rows,
    temp_series,
)
from tests.comparing import assert_same_rows, get_physical_plan, rows_of
from vanewatch import schemas
from vanewatch.jobs.dashboard import refresh_dashboard
from vanewatch.sources.serving import (
    COUNT_SERIES,
    TEMP_SERIES,
    ServingDatabase,
    ServingFolder,
    open_serving_store,
)
from vanewatch.streaming.series import serve_series


@pytest.fixture
def database() -> ServingDatabase:
    return ServingDatabase(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


def test_replayed_batch_does_not_duplicate_windows(spark, topic, place, database):
    for minute in (0, 10):
        write_messages(
            topic,
            make_message(1, at(minute), "A", 1),
            make_message(2, at(minute), None, 2),
            make_message(3, at(minute + 5), "A", 3),
        )
        serve_series(spark, topic, database, place("progress"))
        remove_last_commit(place("progress"))

    expected = make_temp_rows(
        [(0, "A", 1.0), (0, None, 2.0), (5, "A", 3.0), (10, "A", 1.0), (10, None, 2.0)]
    )
    assert_same_rows(rows_of(database.read(spark, TEMP_SERIES)), expected)
    counts = database.read(spark, COUNT_SERIES).drop("window_end")
    assert_same_rows(rows_of(counts), [(at(0), 2), (at(5), 1), (at(10), 2)])


def test_append_missing_completes_partially_written_batch(spark, database):
    rows = [(0, "A", 1.0), (0, None, None), (1, "A", 2.0)]
    database.append(temp_series(spark, rows[1:2]), TEMP_SERIES)
    database.append_missing(temp_series(spark, rows), TEMP_SERIES)
    assert_same_rows(rows_of(database.read(spark, TEMP_SERIES)), make_temp_rows(rows))


def test_dashboard_matches_between_database_and_folder_stores(
    spark, awkward_dir, database
):
    folder_store = ServingFolder(awkward_dir)
    for series in (COUNT_SERIES, TEMP_SERIES):
        database.append(folder_store.read(spark, series), series)
    assert (
        database.read(spark, TEMP_SERIES).rdd.getNumPartitions() == database.connections
    )
    assert_same_rows(
        rows_of(refresh_dashboard(spark, database)),
        rows_of(refresh_dashboard(spark, folder_store)),
    )


def test_panel_queries_are_pushed_down_to_database(spark, database):
    history = [
        (minute, city, float(minute))
        for minute in range(200)
        for city in ("A", "a", "", None)
    ]
    database.append(
        temp_series(
            spark, [*history, (7, "A ", 1.0), (8, "A ", None), (3, "Never", None)]
        ),
        TEMP_SERIES,
    )
    extract = database.extract(spark, TEMP_SERIES, limit=50)
    assert rows_of(extract.size) == [(803,)]
    assert_same_rows(rows_of(extract.newest), make_temp_rows(history[-52:]))
    assert_same_rows(
        rows_of(extract.latest),
        make_temp_rows([*history[-4:], (7, "A ", 1.0), (3, "Never", None)]),
    )
    for df, clause in [
        (extract.size, "COUNT(*)"),
        (extract.newest, "FIRST 50 ROWS"),
        (extract.latest, "GROUP BY"),
    ]:
        assert clause in get_physical_plan(df) and "Exchange" not in get_physical_plan(
            df
        )


def test_dashboard_shows_zeros_for_empty_tables(spark, database):
    for series in (COUNT_SERIES, TEMP_SERIES):
        database.append(make_df(spark, schemas.TABLES[series], []), series)
    panels = refresh_dashboard(spark, database).select("panel", "value")
    assert_same_rows(
        rows_of(panels),
        [("events_total", 0.0), ("avg_total", 0.0), ("latest_events", 0.0)],
    )


def test_repr_does_not_expose_credentials():
    # Dummy password, not a real credential.
    database = open_serving_store(
        "jdbc:example://host/weather?password=made-up", {"password": "made-up"}
    )
    assert isinstance(database, ServingDatabase) and "made-up" not in repr(database)
