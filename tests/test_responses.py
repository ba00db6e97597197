"""Tests for API response routing and poll failure analysis. The malformed bodies are synthetic."""

from tests.building import at, make_df, make_payload, make_response
from tests.comparing import assert_same_rows, rows_of
from vanewatch import schemas
from vanewatch.operators import responses


def make_polls_df(spark, outcomes: str):
    """Build one poll per minute for one city: `+` succeeds with its minute as the temperature, `-` times out."""
    rows = [
        make_response(
            minute,
            at(minute),
            "A",
            *((200, make_payload("A", minute)) if outcome == "+" else (None, None))
        )
        for minute, outcome in enumerate(outcomes)
    ]
    return make_df(spark, schemas.RESPONSES, rows)


def test_every_response_is_either_published_or_rejected(spark):
    cases = [
        (200, make_payload("A", 21), "ignored"),
        (200, "[]", None),
        (404, '{"message": "city not found"}', None),
        (500, "{}", "ignored"),
        (200, "<html>", None),
        (502, "", None),
        (None, "{}", "timeout"),
    ]
    responses_df = make_df(
        spark,
        schemas.RESPONSES,
        [make_response(i, at(), "A", *case) for i, case in enumerate(cases)],
    )
    published_df = responses.get_accepted_messages(responses_df).select(
        "message_id", "payload"
    )
    assert rows_of(published_df) == [(0, make_payload("A", 21).encode()), (1, b"[]")]
    assert rows_of(
        responses.get_rejected_responses(responses_df).select(
            "response_id", "error_kind", "message"
        )
    ) == [
        (2, "api_error", "city not found"),
        (3, "api_error", None),
        (4, "request_error", "invalid JSON body"),
        (5, "request_error", "invalid JSON body"),
        (6, "request_error", "timeout"),
    ]


def test_outage_requires_three_consecutive_failures_and_may_be_ongoing(
    spark, either_plan
):
    assert_same_rows(
        rows_of(
            responses.detect_outages(make_polls_df(spark, "--+" + "-" * 20 + "+---"))
        ),
        [(3, "A", at(3), at(22), 20, at(23)), (24, "A", at(24), at(26), 3, None)],
    )


def test_last_known_temperature_has_unbounded_lookback_and_no_lookahead(
    spark, either_plan
):
    last_known_df = responses.get_last_known_temperatures(
        make_polls_df(spark, "-+" + "-" * 20 + "+-")
    )
    assert_same_rows(
        rows_of(
            last_known_df.select("response_id", "donor_response_id", "temperature_c")
        ),
        [(0, None, None), *[(i, 1, 1.0) for i in range(2, 22)], (23, 22, 22.0)],
    )


def test_alias_groups_treat_edges_as_undirected(spark):
    edges = [
        ("d", "c"),
        ("b", "c"),
        ("b", "a"),
        ("Z", "Z"),
        ("numeric", 7),
        ("empty", ""),
    ]
    rows = [
        make_response(i, at(), requested, 200, make_payload(returned, 1))
        for i, (requested, returned) in enumerate(edges)
    ]
    responses_df = make_df(
        spark,
        schemas.RESPONSES,
        [*rows, make_response(9, at(), "Z", 404, make_payload("a", 1))],
    )
    assert_same_rows(
        rows_of(responses.find_alias_groups(responses_df)),
        [*[(name, "a", 4) for name in "abcd"], ("Z", "Z", 1)],
    )
