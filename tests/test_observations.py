"""Tests for flattening, timestamping and validating messages. The malformed payloads are synthetic."""

from collections import Counter
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.building import at, make_df, make_observation
from tests.comparing import assert_same_rows, rows_of
from vanewatch import schemas
from vanewatch.operators.observations import (
    object_partition_date,
    flatten_observations,
    preview_metrics,
    stamp_observations,
)
from vanewatch.operators.quality import (
    profile_payload_fields,
    with_quarantine_reason,
    with_failed_checks,
)

NULL_OBSERVATION = (None,) * 6
COMPLETE_PAYLOAD = (
    '{"name": "A", "sys": {"country": "X"}, "main": {"temp": 21.5, "humidity": 60}, "wind": {"speed": 3.1},'
    ' "weather": [{"description": "clear"}, {"description": "mist"}], "dt": 1}'
)


def make_messages_df(spark, payloads):
    rows = [
        (i, 1, at(i), at(i), payload and payload.encode())
        for i, payload in enumerate(payloads)
    ]
    return make_df(spark, schemas.MESSAGES, rows)


def test_malformed_field_becomes_null_without_affecting_other_fields(spark):
    expected = {
        COMPLETE_PAYLOAD: ("A", "X", 21.5, 60, 3.1, "clear"),
        '{"name": "A", "main": {"temp": 21}}': ("A", None, 21.0, None, None, None),
        '{"name": "A", "weather": [], "main": null}': ("A", *NULL_OBSERVATION[1:]),
        '{"main": {"humidity": 55.5, "temp": 21.5}, "wind": {"speed": 2}}': (
            None,
            None,
            21.5,
            None,
            2.0,
            None,
        ),
        '{"main": {"temp": "21.5", "humidity": 60}}': (
            None,
            None,
            None,
            60,
            None,
            None,
        ),
        '{"main": {"temp": "NaN", "humidity": ""}, "name": 7}': (
            "7",
            *NULL_OBSERVATION[1:],
        ),
        '{"weather": [{"description": "fog"}, 5], "name": "A"}': (
            "A",
            *NULL_OBSERVATION[2:],
            "fog",
        ),
        '{"weather": [5, {"description": "fog"}], "name": "A"}': (
            "A",
            *NULL_OBSERVATION[1:],
        ),
        '{"weather": [[{"description": "fog"}]], "name": "A"}': (
            "A",
            *NULL_OBSERVATION[1:],
        ),
        '{"weather": {"description": "fog", "name": "B"}}': NULL_OBSERVATION,
        '{"weather": [{"description": "fog"}, 5]': NULL_OBSERVATION,
        '[{"name": "A"}]': NULL_OBSERVATION,
        "not json": NULL_OBSERVATION,
        None: NULL_OBSERVATION,
    }
    assert rows_of(flatten_observations(make_messages_df(spark, expected))) == list(
        expected.values()
    )


def test_quarantine_reason_is_first_failed_check(spark):
    expected = {
        COMPLETE_PAYLOAD: None,
        '{"name": " ", "main": {"temp": 1}}': None,
        COMPLETE_PAYLOAD[:-1]: "not_json",
        None: "not_json",
        "[]": "not_object",
        '{"wind": null, "weather": []}': "bad_section",
        '{"weather": []}': "bad_weather",
        '{"weather": null}': "bad_weather",
        '{"name": 7, "main": {"temp": 1}}': "no_city",
        '{"name": "", "main": {}}': "no_city",
        '{"name": "7", "main": {"temp": "1"}}': "no_temperature",
    }
    assert rows_of(
        with_quarantine_reason(make_messages_df(spark, expected)).select("reason")
    ) == [(reason,) for reason in expected.values()]


def test_profile_counts_each_path_once_per_message_and_type(spark):
    payloads = [
        '{"a": [1, 2, {"b": null}]}',
        '{"a": "x\\": 1"}',
        '{"\\u0061": [7]}',
        "[1]",
        '{"a": 01}',
    ]
    assert_same_rows(
        rows_of(profile_payload_fields(make_messages_df(spark, payloads))),
        [
            ("a", "array", 2, at(0), at(2)),
            ("a", "string", 1, at(1), at(1)),
            ("a[]", "number", 2, at(0), at(2)),
            ("a[]", "object", 1, at(0), at(0)),
            ("a[].b", "null", 1, at(0), at(0)),
        ],
    )


def test_profile_handles_unpaired_surrogate_in_key(spark):
    profile_df = profile_payload_fields(make_messages_df(spark, ['{"\\ud800": 1}']))
    assert rows_of(profile_df.select("path", "json_type")) == [("?", "number")]


def test_lists_all_failed_checks_per_row(spark):
    rows = [
        make_observation("A", 60.0, 100, 0.0),
        make_observation("A", -999.0, 101, -1.0, None),
        NULL_OBSERVATION,
    ]
    validated_df = with_failed_checks(make_df(spark, schemas.OBSERVATIONS, rows))
    assert [
        failed_checks
        for (failed_checks,) in rows_of(validated_df.select("failed_checks"))
    ] == [
        [],
        ["incomplete", "bad_temperature", "bad_humidity", "bad_wind"],
        ["incomplete"],
    ]


def test_event_time_partition_and_object_key_use_same_timestamp(spark):
    timestamp = F.lit(datetime(2024, 1, 2, 23, 4, 5, 6, tzinfo=UTC))
    stamped_df = stamp_observations(
        make_df(spark, schemas.OBSERVATIONS, [NULL_OBSERVATION]), timestamp
    )
    object_key = "year=2024/month=01/day=02/processed_weather_230405_000006.json"
    assert rows_of(stamped_df) == [
        (
            *NULL_OBSERVATION,
            "2024-01-02T23:04:05.000006+00:00",
            "2024",
            "01",
            "02",
            object_key,
        )
    ]


def test_event_time_defaults_to_processing_time(spark):
    before = datetime.now(UTC)
    event_time = (
        stamp_observations(make_df(spark, schemas.OBSERVATIONS, [NULL_OBSERVATION]))
        .first()
        .event_time
    )
    assert before <= datetime.fromisoformat(event_time) <= datetime.now(UTC)


def test_partition_date_is_parsed_only_from_valid_archive_keys(spark):
    keys = [
        "year=2024/month=02/day=29/a.json",
        "year=2023/month=02/day=29/a.json",
        "2024-02-29",
        "../a.json",
    ]
    dates_df = make_df(spark, "object_key string", [(key,) for key in keys]).select(
        object_partition_date()
    )
    assert rows_of(dates_df) == [(date(2024, 2, 29),), (None,), (None,), (None,)]


def test_preview_returns_up_to_twenty_input_rows(spark):
    rows = [
        NULL_OBSERVATION,
        NULL_OBSERVATION,
        *[make_observation("A" * 300, float(i)) for i in range(30)],
    ]
    input_counts = Counter(
        (city, temperature, humidity, wind)
        for city, _, temperature, humidity, wind, _ in rows
    )
    preview_counts = Counter(
        rows_of(preview_metrics(make_df(spark, schemas.OBSERVATIONS, rows)))
    )
    assert preview_counts.total() == 20 and preview_counts <= input_counts
    assert preview_metrics(make_df(spark, schemas.OBSERVATIONS, rows[:3])).count() == 3
