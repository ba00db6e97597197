"""Operators on the poller's response log: selecting responses to publish and analysing polling failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.functions.clock import MINUTE, period_start
from vanewatch.functions.strict_json import is_json_string, parse_json_documents
from vanewatch.operators.components import connected_components
from vanewatch.operators.observations import (
    MEASUREMENT_KEY,
    extract_measurements,
    with_payload_fields,
)
from vanewatch.operators.skew import with_group_aggregates
from vanewatch.operators.timeline import Timeline
from vanewatch.sources.workspace import checkpoint_eagerly

HTTP_OK = 200

ACCEPTED = "accepted"
API_ERROR = "api_error"
REQUEST_ERROR = "request_error"


def classify_responses(responses: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add each response's `outcome` and the requested payload fields, parsing the body once.

    A response with no status code or no valid JSON body is a request error. Otherwise the status code determines the
    outcome; the body's fields are not validated here.
    """
    status = F.col("status_code")
    outcome = F.when(status.isNull() | ~F.col("is_json"), REQUEST_ERROR).when(
        status == HTTP_OK, ACCEPTED
    )
    return with_payload_fields(responses, fields, "body").withColumn(
        "outcome", outcome.otherwise(API_ERROR)
    )


def get_accepted_messages(responses: DataFrame) -> DataFrame:
    """Return one message per accepted response."""
    classified = classify_responses(responses.where(F.col("status_code") == HTTP_OK))
    return responses_as_messages(classified.where(_outcome_is(ACCEPTED)))


def find_unpublished_responses(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the first response, by poll time and id, for each measurement that was fetched but never published.

    Both sides are partially aggregated to one row per measurement within each task before the anti join.
    """
    fetched = extract_measurements(
        responses.where(F.col("status_code") == HTTP_OK), source="body"
    )
    first_responses = fetched.groupBy(*MEASUREMENT_KEY).agg(
        F.min(F.struct("polled_at", "response_id", "body")).alias("first")
    )
    published = extract_measurements(messages).select(*MEASUREMENT_KEY).distinct()
    return first_responses.join(published, list(MEASUREMENT_KEY), "left_anti").select(
        "first.*"
    )


def responses_as_messages(responses: DataFrame) -> DataFrame:
    """Convert responses to the message schema, keeping the response id, poll time and full body."""
    return responses.select(
        F.col("response_id").alias("message_id"),
        F.lit(0).alias("delivery_no"),
        F.col("polled_at").alias("message_ts"),
        F.current_timestamp().alias("received_at"),
        F.col("body").cast("binary").alias("payload"),
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that were not accepted, with their error kind and the best available error message."""
    error_message = F.when(_outcome_is(API_ERROR), F.col("api_message")).otherwise(
        F.coalesce("error_text", F.lit("invalid JSON body"))
    )
    rejected = classify_responses(responses, ("api_message",)).where(
        ~_outcome_is(ACCEPTED)
    )
    error_cols = F.col("outcome").alias("error_kind"), error_message.alias("message")
    return rejected.select(
        "response_id", "polled_at", "city", "status_code", *error_cols
    )


def summarize_poll_health(responses: DataFrame) -> DataFrame:
    """Count polls by outcome for each requested city, with the success rate and last accepted poll time."""
    is_accepted = _outcome_is(ACCEPTED)
    return (
        classify_responses(responses)
        .groupBy("city")
        .agg(
            F.count("*").alias("polls"),
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(_outcome_is(API_ERROR)).alias("api_errors"),
            F.count_if(_outcome_is(REQUEST_ERROR)).alias("request_errors"),
            (F.count_if(is_accepted) / F.count("*")).alias("success_rate"),
            F.max(F.when(is_accepted, F.col("polled_at"))).alias("last_accepted_at"),
        )
    )


def detect_failure_bursts(
    responses: DataFrame, min_failure_rate: float = 0.5
) -> DataFrame:
    """Return minutes whose failure rate is at least `min_failure_rate`, suggesting a provider-wide problem.

    `usual_status` is the most frequent status code among the failures (the lowest on ties), or null if none has one.
    """
    is_failed = F.col("failed")
    status = F.col("status_code")
    status_counts = (
        classify_responses(responses)
        .withColumn("failed", ~_outcome_is(ACCEPTED))
        .groupBy(
            period_start("polled_at", MINUTE).alias("minute_start"), is_failed, status
        )
        .agg(F.count("*").alias("rows"))
    )
    most_frequent = F.min(
        F.when(is_failed & status.isNotNull(), F.struct(-F.col("rows"), status))
    )
    minute_stats = status_counts.groupBy("minute_start").agg(
        F.sum("rows").alias("polls"),
        F.sum(F.when(is_failed, F.col("rows")).otherwise(0)).alias("failures"),
        most_frequent["status_code"].alias("usual_status"),
    )
    return minute_stats.where(F.col("failures") >= min_failure_rate * F.col("polls"))


def detect_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return runs of consecutive failed polls per requested city. `recovered_at` is null for an ongoing outage."""
    polls = classify_responses(responses).withColumn("failed", ~_outcome_is(ACCEPTED))
    runs = Timeline("city", "polled_at", ("response_id",)).runs(
        polls, "failed", shortest=min_failures
    )
    return runs.where("failed").select(
        F.col("response_id").alias("first_response_id"),
        "city",
        F.col("polled_at").alias("started_at"),
        F.col("last_time").alias("last_failed_at"),
        F.col("length").alias("failures"),
        F.col("next_time").alias("recovered_at"),
    )


def get_last_known_temperatures(responses: DataFrame) -> DataFrame:
    """As-of join each failed poll to the latest temperature accepted for its city at or before the poll time."""
    polls = (
        classify_responses(responses, ("temperature_c",))
        .select(
            "city",
            "polled_at",
            "response_id",
            "temperature_c",
            (~_outcome_is(ACCEPTED)).alias("failed"),
        )
        .where(F.col("failed") | F.col("temperature_c").isNotNull())
    )
    # Sort successes before failures on timestamp ties, so a failure can match a success from the same instant.
    timeline = Timeline("city", "polled_at", ("failed", "response_id"))
    failures = timeline.with_previous(polls, among=~F.col("failed")).where("failed")
    return failures.select(
        "response_id",
        "city",
        "polled_at",
        F.col("previous.response_id").alias("donor_response_id"),
        F.col("previous.polled_at").alias("donor_polled_at"),
        "previous.temperature_c",
    )


def find_alias_groups(responses: DataFrame) -> DataFrame:
    """Group requested and returned city names into connected components, each labelled by its first name in sort order."""
    parsed = parse_json_documents(
        responses.where(F.col("status_code") == HTTP_OK), "body", "name variant"
    )
    returned_name = F.col("document.name")
    edges = parsed.where(is_json_string(returned_name)).select(
        F.col("city").alias("a"), returned_name.cast("string").alias("b")
    )
    components = checkpoint_eagerly(
        connected_components(edges.where(F.col("b") != "").distinct())
    )
    aggregates = {"group_name": F.min("node"), "group_size": F.count("*")}
    grouped = with_group_aggregates(
        components, "component", spread_by="node", **aggregates
    )
    return grouped.select(F.col("node").alias("name"), *aggregates)


def _outcome_is(outcome: str) -> Column:
    return F.col("outcome") == outcome
