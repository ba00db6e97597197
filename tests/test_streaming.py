"""Tests for streaming jobs across stops, restarts and micro-batch retries. Malformed payloads are synthetic."""

import json
import logging
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    at,
    write_data_dir,
    remove_last_commit,
    make_message,
    make_observation,
    make_payload,
    make_response,
    write_messages,
    write_rows,
)
from tests.comparing import assert_same_rows, rows_of
from vanewatch import schemas
from vanewatch.functions.clock import DAY
from vanewatch.jobs.dashboard import refresh_dashboard, serve_dashboard
from vanewatch.operators.dashboard import Dashboard
from vanewatch.operators.quality import CLEAN, QUARANTINE
from vanewatch.plans.catalog import QUERIES
from vanewatch.session import SHUFFLE_PARTITIONS, settings
from vanewatch.sources.archives import read_json_archive, read_parquet_archive
from vanewatch.sources.messages import MessageFolder
from vanewatch.sources.serving import COUNT_SERIES, TEMP_SERIES, ServingFolder
from vanewatch.sources.sinks import Sink
from vanewatch.sources.workspace import get_checkpoint_dir
from vanewatch.streaming import alerts, city_tables, ingest, measurements
from vanewatch.streaming.replay import replay_deliveries, replay_with_restart
from vanewatch.streaming.runner import run_streams
from vanewatch.streaming.series import read_window_table, serve_series, track_windows


def test_windows_close_at_watermark_and_drop_late_data(spark, topic, place):
    serving = ServingFolder(place("serving"))
    seen_rows = set()

    def process_readings(*readings: tuple) -> set:
        write_messages(
            topic,
            *[
                make_message(0, at(seconds=second), city, value)
                for second, city, value in readings
            ],
        )
        serve_series(spark, topic, serving, place("progress"))
        new_rows = (
            set(rows_of(serving.read(spark, TEMP_SERIES).drop("window_end")))
            - seen_rows
        )
        seen_rows.update(new_rows)
        return new_rows

    assert (
        process_readings(
            (0, "A", 10),
            (59.999, "A", 20),
            (30, "B", None),
            (40, None, 5),
            (179, "A", 1),
        )
        == set()
    )
    # The reading at 10s is behind the watermark: its 10-second window has closed, but its 1-minute window is open.
    assert process_readings((10, "A", 30), (180, "A", 2)) == {
        (at(0), "A", 20.0),
        (at(0), "B", None),
        (at(0), None, 5.0),
    }
    assert process_readings((20, "A", 99), (600, "A", 3)) == {
        (at(2), "A", 1.0),
        (at(3), "A", 2.0),
    }

    assert serving.read(spark, TEMP_SERIES).count() == len(seen_rows)
    counts_df = serving.read(spark, COUNT_SERIES).drop("window_end")
    assert_same_rows(
        rows_of(counts_df),
        [(at(seconds=start), 1) for start in (0, 30, 40, 50, 170, 180)],
    )


def test_backlog_is_processed_in_rate_limited_batches_and_logged(
    spark, topic, place, caplog
):
    for i in range(2):
        write_messages(topic, make_message(i, at(), "A", 1))
    rate_limited_source = MessageFolder(topic.path, {"maxFilesPerTrigger": "1"})
    with caplog.at_level(logging.INFO, "vanewatch"):
        ingest.archive_as_parquet(
            spark, rate_limited_source, place("archive"), place("progress")
        )
    log_lines = [line.partition(" in ")[0] for line in caplog.messages]
    assert log_lines == [f"parquet_archive: batch {i} read 1 rows" for i in range(2)]


def test_session_window_continues_after_restart(spark, topic, place):
    for minutes in [(0, 2), (4, 6.001), (10,)]:
        write_messages(
            topic, *[make_message(0, at(minute), "A", 1) for minute in minutes]
        )
        track_windows(
            spark, topic, "reporting_sessions", place("sessions"), place("progress")
        )
    assert rows_of(
        read_window_table(spark, "reporting_sessions", place("sessions"))
    ) == [("A", at(0), at(4), 3)]


def test_failing_query_stops_all_streams(spark, topic, place):
    def fail_batch(_batch_df, _batch_id):
        raise OSError("the sink is gone")

    write_messages(topic, make_message(1, at(), "A", 1))
    healthy_writer = topic.stream(spark).writeStream.format("noop")
    failing_writer = topic.stream(spark).writeStream.foreachBatch(fail_batch)
    with pytest.raises(StreamingQueryException, match="the sink is gone"):
        run_streams(
            spark,
            {"healthy": Sink(healthy_writer), "broken": Sink(failing_writer)},
            place("progress"),
            every="1 second",
        )
    assert spark.streams.active == []


def test_job_with_trigger_interval_keeps_running(spark, topic, place):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 60
        while not Path(place(f"progress/parquet_archive/commits/{batch_id}")).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.05)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.archive_as_parquet,
            spark,
            topic,
            place("archive"),
            place("progress"),
            "0 seconds",
        )
        try:
            for batch_id in range(2):
                write_messages(topic, make_message(batch_id, at(), "A", batch_id))
                wait_for_batch(batch_id)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert (
        future.exception() is None
        and read_parquet_archive(spark, place("archive")).count() == 2
    )


@pytest.mark.parametrize(
    ("archive", "read"),
    [
        (ingest.archive_as_parquet, read_parquet_archive),
        (ingest.archive_as_json, read_json_archive),
    ],
    ids=["parquet", "json"],
)
def test_every_message_is_archived_exactly_once(spark, topic, place, archive, read):
    write_messages(topic, make_message(1, at(), "A", 1), make_message(2, at(), "A", 1))
    archive(spark, topic, place("archive"), place("progress"))
    remove_last_commit(place("progress"))
    # Simulate an orphan file left by a task that was lost before its batch committed.
    part_file = next(Path(place("archive")).rglob("part-*"))
    part_file.with_name(f"part-lost{part_file.suffix}").write_bytes(
        part_file.read_bytes()
    )

    write_messages(topic, (3, 1, at(), at(), b"junk"))
    archive(spark, topic, place("archive"), place("progress"))
    assert_same_rows(
        rows_of(read(spark, place("archive")).select("city")), [("A",), ("A",), (None,)]
    )


def test_json_archive_is_partitioned_by_arrival_date_and_keeps_null_fields(
    spark, topic, place
):
    write_messages(topic, (1, 1, at(seconds=-1), at(), make_payload("Å", 1).encode()))
    ingest.archive_as_json(spark, topic, place("archive"), place("progress"))
    (json_file,) = Path(place("archive")).glob("year=2024/month=01/day=01/*.json")
    assert json.loads(json_file.read_bytes()) == {
        **dict.fromkeys(["country", "humidity", "wind_speed", "weather_description"]),
        "city": "Å",
        "temperature_c": 1.0,
        "event_time": "2024-01-01T00:00:00.000000+00:00",
        "object_key": "year=2024/month=01/day=01/processed_weather_000000_000000.json",
    }


def test_publishing_resumes_and_quarantines_failed_responses(spark, place):
    output_topic = MessageFolder(place("messages"))
    for i in (0, 2):
        responses = [
            make_response(i, at(), "A", 200, "{}"),
            make_response(i + 1, at(), "A", 404 if i else None, "{}"),
        ]
        write_rows(place("responses"), schemas.RESPONSES, responses)
        ingest.publish_responses(
            spark,
            place("responses"),
            output_topic,
            place("quarantine"),
            place("progress"),
        )
        remove_last_commit(place("progress"))

    assert_same_rows(
        rows_of(output_topic.read(spark).select("message_id", "payload")),
        [(0, b"{}"), (2, b"{}")],
    )
    quarantine_df = spark.read.parquet(place("quarantine")).select(
        "response_id", "error_kind"
    )
    assert_same_rows(rows_of(quarantine_df), [(1, "request_error"), (3, "api_error")])


def test_publishes_responses_from_json_lines(spark, tmp_path, place):
    response = {
        "response_id": 1,
        "polled_at": "2024-01-01T00:00:00Z",
        "city": "A",
        "status_code": 200,
        "body": "{}",
    }
    (tmp_path / "log.json").write_text(json.dumps(response))
    output_topic = MessageFolder(place("messages"))
    ingest.publish_responses(
        spark,
        place("log.json"),
        output_topic,
        place("bad"),
        place("progress"),
        file_format="json",
    )
    assert rows_of(output_topic.read(spark).select("message_ts", "payload")) == [
        (at(), b"{}")
    ]


def test_validation_routes_each_message_to_one_table_with_raw_payload(
    spark, topic, place
):
    valid_message = make_message(1, at(), "A", 1)
    invalid_message = (2, 1, at(), at(), b"\xff\x00")
    for message in (valid_message, invalid_message):
        write_messages(topic, message)
        ingest.screen_messages(spark, topic, place("screened"), place("progress"))
        remove_last_commit(place("progress"))
    assert rows_of(ingest.read_validation_output(spark, place("screened"), CLEAN)) == [
        (*valid_message, None)
    ]
    assert rows_of(
        ingest.read_validation_output(spark, place("screened"), QUARANTINE)
    ) == [(*invalid_message, "not_json")]


@pytest.mark.parametrize("waiting", [0, 1])
def test_subscriber_skips_only_messages_sent_before_first_start(
    spark, topic, place, waiting
):
    for _ in range(waiting):
        write_messages(topic, make_message(0, at(9), "A", 1))
    ingest.subscribe_to_readings(spark, topic, place("readings"), place("progress"))
    for i in (1, 2):
        write_messages(topic, make_message(i, at(-i), "A", 1))
        ingest.subscribe_to_readings(spark, topic, place("readings"), place("progress"))
    assert_same_rows(
        rows_of(spark.read.parquet(place("readings"))),
        [(i, at(-i), "A", 1.0) for i in (1, 2)],
    )


def test_late_message_does_not_overwrite_current_conditions(spark, topic, place):
    first_batch = [
        make_message(1, at(5), "A", 1, wind={"speed": 9}),
        make_message(2, at(5), "B", 2),
    ]
    second_batch = [
        make_message(3, at(5), "A", 3),
        make_message(4, at(4), "B", 4),
        make_message(5, at(6), "B", None),
    ]
    for batch in (first_batch, second_batch):
        write_messages(topic, *batch)
        city_tables.track_current_conditions(
            spark, topic, place("conditions"), place("progress")
        )
        remove_last_commit(place("progress"))
    conditions_df = city_tables.read_current_conditions(spark, place("conditions"))
    assert_same_rows(
        rows_of(conditions_df.select("city", "message_id", "wind_speed")),
        [("A", 3, None), ("B", 2, None)],
    )


def test_city_averages_count_retried_batch_once_and_do_not_reread_archive(
    spark, topic, place
):
    for value in (3, 6):
        write_rows(
            place("archive"),
            schemas.OBSERVATIONS,
            [make_observation("A", 0.0), make_observation(None, None)],
        )
        write_messages(topic, make_message(value, at(), "A", value))
        city_tables.track_city_averages(
            spark, place("archive"), topic, place("snapshot"), place("progress")
        )
        remove_last_commit(place("progress"))
    snapshot_df = city_tables.read_city_averages(spark, place("snapshot"))
    assert_same_rows(rows_of(snapshot_df), [("A", 3, 3, 3.0), (None, 1, 0, None)])


def test_deduplicates_across_restarts(spark, topic, place):
    first_batch = [
        make_message(2, at(5), "A", 2, id=1, dt=1),
        make_message(1, at(5), "A", 1, id=1, dt=1),
    ]
    second_batch = [
        make_message(3, at(-9_000), "A", 3, id=1, dt=1),
        make_message(4, at(), "A", 4, id=1, dt=2),
    ]
    for batch in (first_batch, second_batch):
        write_messages(topic, *batch)
        measurements.pass_first_copies(spark, topic, place("firsts"), place("progress"))
        remove_last_commit(place("progress"))
    assert_same_rows(
        rows_of(
            measurements.read_first_copies(spark, place("firsts")).select("message_id")
        ),
        [(1,), (4,)],
    )


def test_publish_ledger_is_updated_regardless_of_arrival_order(spark, topic, place):
    def update_ledger(fetched_epoch_s: int, published_epoch_s: int) -> list[tuple]:
        body = make_payload("A", 1, id=1, dt=fetched_epoch_s)
        write_rows(
            place("responses"),
            schemas.RESPONSES,
            [make_response(fetched_epoch_s, at(), "A", 200, body)],
        )
        write_messages(
            topic,
            make_message(published_epoch_s, at(), "A", 1, id=1, dt=published_epoch_s),
        )
        measurements.track_publishing(
            spark, place("responses"), topic, place("ledger"), place("progress")
        )
        return rows_of(
            measurements.read_publish_ledger(spark, place("ledger")).select(
                "measured_epoch_s", "lost"
            )
        )

    assert update_ledger(fetched_epoch_s=1, published_epoch_s=2) == [(1, True)]
    assert_same_rows(
        update_ledger(fetched_epoch_s=2, published_epoch_s=1), [(1, False), (2, False)]
    )


def test_jump_alerts_compare_against_reading_from_before_restart(spark, topic, place):
    existing_temp_tables = set(Path(get_checkpoint_dir(spark)).glob("table-*"))
    for batch in ([(1, 5, 10)], [(2, 4, 40), (3, 5, 15.5)], [(4, 6, 20.5)]):
        write_messages(
            topic,
            *[
                make_message(message_id, at(minute), "A", value)
                for message_id, minute, value in batch
            ],
        )
        alerts.alert_on_jumps(spark, topic, place("alerts"), place("progress"))
        remove_last_commit(place("progress"))
    assert rows_of(alerts.read_jump_alerts(spark, place("alerts"))) == [
        (3, "A", at(5), 15.5, at(5), 10.0)
    ]
    assert set(Path(get_checkpoint_dir(spark)).glob("table-*")) == existing_temp_tables


def test_departure_alerts_are_appended_exactly_once(spark, topic, place):
    write_rows(
        place("archive"),
        schemas.OBSERVATIONS,
        [make_observation("A", 10.0), make_observation("A", -999.0)],
    )
    for batch in ([(1, "A", 20.5), (2, "A", 19.5)], [(3, "A", -1), (4, "Unknown", 50)]):
        write_messages(
            topic,
            *[
                make_message(message_id, at(), city, value)
                for message_id, city, value in batch
            ],
        )
        alerts.alert_on_departures(
            spark, place("archive"), topic, place("alerts"), place("progress")
        )
        remove_last_commit(place("progress"))
    alerts_df = alerts.read_departure_alerts(spark, place("alerts")).select(
        "message_id", "direction"
    )
    assert_same_rows(rows_of(alerts_df), [(1, "warm"), (3, "cold")])


def test_replay_writes_deliveries_in_numeric_order(spark, topic):
    def read_delivery_numbers(source: MessageFolder) -> list[int]:
        return sorted(row.delivery_no for row in source.read(spark).collect())

    write_messages(
        topic,
        *[make_message(delivery, at(), "A", 1, delivery) for delivery in (10, -1, 2)],
    )
    steps = [
        (delivery_no, read_delivery_numbers(source))
        for delivery_no, source in replay_deliveries(topic.read(spark))
    ]
    assert steps == [(-1, [-1]), (2, [-1, 2]), (10, [-1, 2, 10])]
    assert [
        read_delivery_numbers(source)
        for source in replay_with_restart(topic.read(spark))
    ] == [[-1], [-1, 2, 10]]


@pytest.mark.parametrize(
    "name",
    [
        "stream_current_conditions",
        "incremental_city_snapshot",
        "stream_temperature_jumps",
        "stream_distinct_measurements",
    ],
)
def test_each_delivery_is_a_separate_micro_batch(spark, tmp_path, caplog, name):
    messages = [
        make_message(i, at(i), "A", i, delivery=i, id=1, dt=i) for i in range(7)
    ]
    with caplog.at_level(logging.INFO, "vanewatch"), settings(
        spark, {SHUFFLE_PARTITIONS: "1"}
    ):
        QUERIES[name].run(spark, write_data_dir(tmp_path, raw_messages=messages))
    assert re.findall(r"batch (\d+) read [1-9]", caplog.text) == list("0123456")


def test_file_with_old_modification_time_is_archived_once(spark, topic, place):
    write_messages(topic, make_message(1, at(), "A", 1))
    ingest.archive_as_parquet(spark, topic, place("archive"), place("progress"))
    existing_files = set(Path(topic.path).iterdir())
    write_messages(topic, make_message(2, at(), "B", 1))
    (backdated_file,) = set(Path(topic.path).iterdir()) - existing_files
    os.utime(backdated_file, (time.time() - 30 * DAY,) * 2)
    for _ in range(2):
        ingest.archive_as_parquet(spark, topic, place("archive"), place("progress"))
    assert_same_rows(
        rows_of(read_parquet_archive(spark, place("archive")).select("city")),
        [("A",), ("B",)],
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.archive_as_parquet,
        ingest.archive_as_json,
        measurements.pass_first_copies,
        city_tables.track_current_conditions,
    ],
)
def test_rejects_mismatched_table_and_checkpoint(spark, topic, place, job):
    write_messages(topic, make_message(1, at(), "A", 1, id=1, dt=1))
    job(spark, topic, place("table"), place("progress"))
    original_files = sorted(Path(place("table")).rglob("*"))
    write_messages(topic, make_message(2, at(), "B", 1, id=1, dt=2))
    for table_dir, checkpoint_dir in [
        ("table", "new progress"),
        ("new table", "progress"),
    ]:
        with pytest.raises(ValueError, match="kept together"):
            job(spark, topic, place(table_dir), place(checkpoint_dir))
    assert sorted(Path(place("table")).rglob("*")) == original_files


@pytest.mark.parametrize(("newest_s", "sessions"), [(240.0004, 0), (240.0005, 1)])
def test_session_window_closes_with_microsecond_precision(
    spark, topic, place, newest_s, sessions
):
    write_messages(
        topic,
        make_message(1, at(seconds=0.0005), "A", 1),
        make_message(2, at(seconds=newest_s), "B", 1),
    )
    track_windows(
        spark, topic, "reporting_sessions", place("sessions"), place("progress")
    )
    assert (
        read_window_table(spark, "reporting_sessions", place("sessions")).count()
        == sessions
    )


def test_dashboard_refresh_reads_only_summary_and_newer_partitions(spark, topic, place):
    serving = ServingFolder(place("serving"))
    write_messages(
        topic,
        make_message(0, at(-300), "Gone", 9),
        *[make_message(i, at(i), "A", i) for i in range(-200, 0)],
    )
    serve_dashboard(spark, topic, serving, place("progress"))
    for serve, minutes in [
        (serve_dashboard, range(70)),
        (serve_series, range(70, 130)),
    ]:
        write_messages(
            topic,
            *[
                make_message(i, at(i), "AB"[i % 2], i if i < 69 else None)
                for i in minutes
            ],
        )
        serve(spark, topic, serving, place("progress"))
    counts_df = serving.read(spark, COUNT_SERIES)
    temps_df = serving.read(spark, TEMP_SERIES)
    expected = rows_of(Dashboard(limit=150).refresh(counts_df, temps_df))

    # Deliberately corrupt the older hourly partitions to verify that the refresh does not read them.
    for table_dir in Path(serving.path).glob("*.parquet"):
        for file in (
            file
            for partition_dir in sorted(table_dir.glob("*=*"))[:-2]
            for file in partition_dir.glob("part-*")
        ):
            file.write_bytes(b"unreadable")
    assert_same_rows(rows_of(refresh_dashboard(spark, serving, limit=150)), expected)
