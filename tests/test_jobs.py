"""Tests for batch job outputs and rerun behaviour. The malformed objects are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.building import (
    make_archive_object,
    at,
    make_message,
    make_observation,
    make_payload,
    make_response,
    write_messages,
    make_temp_rows,
    write_rows,
)
from tests.comparing import assert_same_rows, rows_of
from vanewatch import schemas
from vanewatch.jobs import archive, backfill, series
from vanewatch.jobs.flows import run_dated_path
from vanewatch.jobs.repair import republish_lost
from vanewatch.sources.messages import MessageFolder, open_messages
from vanewatch.sources.serving import TEMP_SERIES, ServingFolder
from vanewatch.sources.tables import get_table_path
from vanewatch.streaming.ingest import archive_as_json, relay_messages

MINUTES_PER_DAY = 1_440
FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)


@pytest.fixture
def serving(place) -> ServingFolder:
    rows = [
        (-MINUTES_PER_DAY, "A", 1.0),
        (-MINUTES_PER_DAY, "A", 2.0),
        (0, "A", 50.0),
        (0, None, 50.0),
        (0, "B", 3.0),
    ]
    write_rows(
        get_table_path(place("serving"), TEMP_SERIES),
        schemas.TEMP_SERIES,
        make_temp_rows(rows),
    )
    return ServingFolder(place("serving"))


def test_rebuild_fully_overwrites_previous_snapshot(spark, place):
    for name, rows in {
        "old": [make_observation("Gone", 1.0)],
        "new": [make_observation("A", 2.0)],
        "empty": [],
    }.items():
        write_rows(place(name), schemas.OBSERVATIONS, rows)
        snapshot_df = archive.rebuild_snapshot(spark, place(name), place("snapshot"))
        assert rows_of(snapshot_df) == [(city, value) for city, _, value, *_ in rows]


@pytest.mark.parametrize(
    "snapshot", ["archive", "archive/inner", "", "notes", "notes/todo.txt"]
)
def test_snapshot_refuses_to_overwrite_input_or_unrelated_files(spark, place, snapshot):
    write_rows(place("archive"), schemas.OBSERVATIONS, [make_observation("A", 1.0)])
    Path(place("notes")).mkdir()
    Path(place("notes/todo.txt")).touch()
    with pytest.raises(ValueError, match="overlap|something other"):
        archive.rebuild_snapshot(spark, place("archive"), place(snapshot))


def test_validation_quarantines_invalid_rows_and_is_idempotent(spark, place):
    write_rows(
        place("archive"),
        schemas.OBSERVATIONS,
        [make_observation("A", 1.0), make_observation("A", 293.0, wind=-1.0)],
    )
    for _ in range(2):
        report_df = archive.validate_archive(spark, place("archive"), place("checked"))
    assert rows_of(report_df) == [("A", 2, 0, 1, 0, 1, 1)]
    validated_df = spark.read.parquet(place("checked")).select(
        "outcome", "temperature_c", "failed_checks"
    )
    assert_same_rows(
        rows_of(validated_df),
        [("clean", 1.0, []), ("quarantine", 293.0, ["bad_temperature", "bad_wind"])],
    )


def test_compaction_rerun_overwrites_only_partitions_in_input(spark, place):
    truncated = ("year=2024/month=01/day=02/cut.json", '{"city": "A')
    undated = ("ü" * 300 + "/stray.json", "")
    inputs = {
        "both": [
            make_archive_object(at(), "A", 1),
            make_archive_object(at(MINUTES_PER_DAY), "A", 2),
            truncated,
            undated,
        ],
        "second": [make_archive_object(at(MINUTES_PER_DAY), "A", 3), truncated],
    }
    for name, objects in inputs.items():
        write_rows(place(name), schemas.ARCHIVE_OBJECTS, objects)
        compacted_df = archive.compact_objects(
            spark, place(name), place("table"), place("quarantine")
        )
        summary_df = archive.summarise_days(spark, place(name), place("summary"))

    expected = [(FIRST_DAY, 1.0), (SECOND_DAY, 3.0)]
    assert_same_rows(
        rows_of(compacted_df.select("event_date", "temperature_c")), expected
    )
    assert_same_rows(rows_of(summary_df.select("event_date", "avg_temp_c")), expected)
    assert_same_rows(
        rows_of(spark.read.parquet(place("quarantine"))),
        [(*truncated, SECOND_DAY), (*undated, None)],
    )
    assert Path(place("table/event_date=2024-01-02")).is_dir()


def test_incremental_compaction_matches_full_compaction(spark, place):
    objects = [
        make_archive_object(
            at(day * MINUTES_PER_DAY + 5), "A", day, weather_description="fog"
        )
        for day in range(3)
    ]
    for day in (1, 2):
        # The event time is just before midnight, but the object is stored in the next day's partition.
        _, text = make_archive_object(
            at(day * MINUTES_PER_DAY, seconds=-1),
            "A",
            10 * day,
            weather_description="rain",
        )
        objects += [
            (f"year=2024/month=01/day=0{day + 1}/late_{i}.json", text) for i in range(2)
        ]
    write_rows(
        place("objects"),
        schemas.ARCHIVE_OBJECTS,
        [*objects, ("year=2024/month=01/day=02/cut.json", "{")],
    )

    def run_jobs(name: str, days: list[date] | None) -> list[list[tuple]]:
        output_paths = place(f"{name}/table"), place(f"{name}/bad")
        compacted_df = archive.compact_objects(
            spark, place("objects"), *output_paths, days=days
        )
        summary_df = archive.summarise_days(
            spark, place("objects"), place(f"{name}/summary"), days=days
        )
        return [
            sorted(rows_of(df))
            for df in (
                compacted_df,
                summary_df,
                spark.read.parquet(place(f"{name}/bad")),
            )
        ]

    for day in (2, 1, 3, 2):
        incremental = run_jobs("stepwise", [date(2024, 1, day)])
    assert incremental == run_jobs("at once", None) and [
        len(rows) for rows in incremental
    ] == [7, 3, 1]


def test_repaired_or_corrupted_object_moves_between_table_and_quarantine(spark, place):
    (first_key, first_text), (second_key, second_text) = make_archive_object(
        at(), "A", 1
    ), make_archive_object(at(MINUTES_PER_DAY), "A", 2)
    for name, texts in {
        "before": (first_text[:-1], second_text),
        "after": (first_text, second_text[:-1]),
    }.items():
        write_rows(
            place(name),
            schemas.ARCHIVE_OBJECTS,
            list(zip((first_key, second_key), texts, strict=True)),
        )
        compacted_df = archive.compact_objects(
            spark, place(name), place("table"), place("quarantine")
        )
        summary_df = archive.summarise_days(spark, place(name), place("summary"))
    assert rows_of(compacted_df.select("object_key")) == [(first_key,)]
    assert rows_of(summary_df.select("event_date")) == [(FIRST_DAY,)]
    assert rows_of(spark.read.parquet(place("quarantine")).select("object_key")) == [
        (second_key,)
    ]


def test_dated_path_skips_partitions_without_new_messages(spark, topic, place):
    files_per_run = []
    for minutes in [(0, MINUTES_PER_DAY), (MINUTES_PER_DAY + 1,)]:
        write_messages(
            topic, *[make_message(minute, at(minute), "A", 1) for minute in minutes]
        )
        summary_df = run_dated_path(
            spark, topic, place("objects"), place("summary"), place("progress")
        )
        files_per_run.append(
            list(Path(place("summary/event_date=2024-01-01")).glob("part-*"))
        )
        # Truncate the first day's file so that reprocessing it would change the summary.
        next(
            Path(place("objects/year=2024/month=01/day=01")).glob("part-*")
        ).write_text("")
    assert_same_rows(
        rows_of(summary_df.select("event_date", "readings")),
        [(FIRST_DAY, 1), (SECOND_DAY, 2)],
    )
    assert files_per_run[0] == files_per_run[1]


@pytest.mark.parametrize("additions", [False, True])
def test_lost_measurement_is_republished_once_from_earliest_response(
    spark, topic, place, additions
):
    write_messages(topic, make_message(1, at(), "A", 1, id=1, dt=1))
    polls = [
        (1, 0, 200, 1),
        (4, 2, 200, 2),
        (3, 2, 200, 2),
        (2, 3, 200, 2),
        (5, 1, 500, 2),
        (6, 0, 200, None),
    ]
    responses = [
        make_response(i, at(minute), "A", status, make_payload("A", i, id=1, dt=dt))
        for i, minute, status, dt in polls
    ]
    write_rows(place("responses"), schemas.RESPONSES, responses)
    messages = open_messages(
        f"{topic.path}?additions={place('more')}" if additions else topic.path
    )

    assert [
        republish_lost(spark, place("responses"), messages).count() for _ in range(2)
    ] == [1, 0]
    relay_messages(
        spark, messages, sink := MessageFolder(place("received")), place("progress")
    )
    assert_same_rows(
        rows_of(sink.read(spark).select("message_id", "message_ts")),
        [(1, at()), (3, at(2))],
    )
    with pytest.raises(ValueError, match="belongs to a stream"):
        sink.append(topic.read(spark))


def test_compaction_reads_json_archiver_output(spark, topic, place):
    write_messages(topic, make_message(1, at(), "A", 1))
    archive_as_json(spark, topic, place("lines"), place("progress"))
    compacted_df = archive.compact_objects(
        spark, place("lines"), place("table"), place("quarantine"), layout="lines"
    )
    object_key = "year=2024/month=01/day=01/processed_weather_000000_000000.json"
    assert rows_of(compacted_df.select("object_key", "event_time", "city")) == [
        (object_key, at(), "A")
    ]


def test_compaction_reads_file_per_object_layout(spark, place):
    object_key, text = make_archive_object(at(), "A", 1)
    file = Path(place("my objects")) / object_key
    file.parent.mkdir(parents=True)
    file.write_text(text)
    for input_path, days in [
        (place("my objects"), None),
        (place("my objects"), [FIRST_DAY]),
        (str(file.parent), None),
    ]:
        compacted_df = archive.compact_objects(
            spark, input_path, place("table"), place("quarantine"), "files", days
        )
        assert rows_of(compacted_df.select("object_key", "event_time", "city")) == [
            (object_key, at(), "A")
        ]


def test_summary_update_fails_when_totals_are_missing(spark, place):
    Path(place("summary/event_date=2024-01-01")).mkdir(parents=True)
    with pytest.raises(ValueError, match="without their totals"):
        archive.summarise_days(spark, place("objects"), place("summary"))


def test_backfill_rewrites_only_affected_hours_and_is_idempotent(
    spark, topic, place, serving
):
    write_messages(
        topic,
        make_message(1, at(), "A", 4),
        make_message(2, at(), None, None),
        make_message(3, at(1), "A", 5),
    )
    expected = [
        (at(-MINUTES_PER_DAY), "A", 2.0, "kept"),
        (at(0), "A", 4.0, "updated"),
        (at(0), None, None, "updated"),
        (at(0), "B", 3.0, "kept"),
        (at(1), "A", 5.0, "inserted"),
    ]
    files_per_run = []
    for _ in range(2):
        merged_df = backfill.backfill_temperatures(spark, topic, serving, place("copy"))
        assert_same_rows(rows_of(merged_df.drop("window_end")), expected)
        files_per_run.append(set(Path(place("copy")).rglob("part-*")))
    assert len(files_per_run[0] & files_per_run[1]) == 1


def test_series_rewrite_requires_new_output_table(spark, place, serving):
    assert series.write_deduplicated(spark, serving, place("clean")).count() == 4
    with pytest.raises(AnalysisException, match="already exists"):
        series.write_downsampled(spark, serving, place("clean"))


def test_sketches_persist_after_source_messages_expire(spark, place):
    earlier = MessageFolder(place("earlier"))
    later = MessageFolder(place("later"))
    write_messages(
        earlier,
        make_message(1, at(0), "A", 1),
        make_message(2, at(1), "B", 1),
        make_message(3, at(1), "C", 1),
    )
    write_messages(
        later, make_message(3, at(1), "C", 1), make_message(4, at(2), "D", 1)
    )
    for source in (earlier, later):
        estimates_df = series.count_active_cities(spark, source, place("sketches"))
    minute_rows = [
        ("minute", at(0), 1, 1),
        ("minute", at(1), 2, 2),
        ("minute", at(2), 1, 1),
    ]
    assert_same_rows(
        rows_of(estimates_df),
        [*minute_rows, ("hour", at(0), 4, 4), ("all", None, 4, 4)],
    )
