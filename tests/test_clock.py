"""Tests that timestamp arithmetic uses UTC regardless of the session time zone."""

from datetime import datetime, timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import rows_of
from vanewatch.functions import clock

EPOCH = datetime(1970, 1, 1)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=1,
        max_size=50,
    )
)
@example(
    [
        EPOCH,
        EPOCH - timedelta(microseconds=1),
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
    ]
)
def test_truncation_formatting_and_parsing_match_python(spark, timestamps):
    formatted = clock.format_instant("time")
    columns = (
        clock.period_start("time", 10),
        clock.utc_date("time"),
        formatted,
        clock.parse_instant(formatted),
    )
    window = timedelta(seconds=10)
    assert rows_of(
        make_df(spark, "time timestamp", [(ts,) for ts in timestamps]).select(*columns)
    ) == [
        (
            ts - (ts - EPOCH) % window,
            ts.date(),
            f"{ts.isoformat(timespec='microseconds')}+00:00",
            ts,
        )
        for ts in timestamps
    ]


def test_unsupported_formats_and_invalid_timestamps_parse_to_null(spark):
    texts = [
        "2024-01-02T03:04:05Z",
        "2024-01-02 03:04:05+00:00",
        "2024-01-02T03:04:05+01:00",
        "2024-01-02T03:04:05.123+00:00",
        "2023-02-29T00:00:00+00:00",
        "2024-01-02T24:00:00+00:00",
        "2024-01-02T03:04:05+00:00\n",
    ]
    parsed_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        clock.parse_instant(F.col("text"))
    )
    assert rows_of(parsed_df) == [(None,)] * len(texts)
