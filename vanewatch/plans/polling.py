"""Health metrics and failure analysis for the API poller."""

from pyspark.sql import DataFrame, SparkSession

from vanewatch.operators import responses
from vanewatch.plans.sql_views import RESPONSES_CTE
from vanewatch.sources.tables import read_table


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected responses, classified as API or request errors, with their error messages."""
    return responses.get_rejected_responses(
        read_table(spark, data_dir, "api_responses")
    )


REJECTED_RESPONSES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, polled_at, city, status_code, outcome AS error_kind,
       if(outcome = 'api_error', doc ->> '$.message', coalesce(error_text, 'invalid JSON body')) AS message
FROM responses WHERE outcome <> 'accepted'"""


def poll_health_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poll success rate and error counts by type for each requested city."""
    return responses.summarize_poll_health(read_table(spark, data_dir, "api_responses"))


POLL_HEALTH_BY_CITY_SQL = f"""
WITH {RESPONSES_CTE}
SELECT city, count(*) AS polls, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'api_error') AS api_errors,
       count(*) FILTER (outcome = 'request_error') AS request_errors,
       accepted / polls AS success_rate, max(polled_at) FILTER (outcome = 'accepted') AS last_accepted_at
FROM responses GROUP BY city"""


def poll_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where at least half of polls failed (e.g. quota exhaustion), with the most common failure status."""
    return responses.detect_failure_bursts(read_table(spark, data_dir, "api_responses"))


POLL_FAILURE_BURSTS_SQL = f"""
WITH {RESPONSES_CTE},
polls AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, polled_at) AS minute_start, outcome <> 'accepted' AS failed, status_code,
         count(*) OVER (PARTITION BY minute_start, failed, status_code) AS votes
  FROM responses)
SELECT minute_start, count(*) AS polls, count(*) FILTER (failed) AS failures,
       any_value(status_code ORDER BY votes DESC, status_code) FILTER (failed) AS usual_status
FROM polls GROUP BY minute_start HAVING 2 * failures >= count(*)"""


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages of at least three consecutive failed polls per city, with their recovery times."""
    return responses.detect_outages(read_table(spark, data_dir, "api_responses"))


POLL_OUTAGES_SQL = f"""
WITH {RESPONSES_CTE},
polls AS (
  SELECT *, count(*) FILTER (outcome = 'accepted') OVER by_time AS successes, row_number() OVER by_time AS nth,
         lead(polled_at) OVER by_time AS next_at
  FROM responses WINDOW by_time AS (PARTITION BY city ORDER BY polled_at, response_id))
SELECT arg_min(response_id, nth) AS first_response_id, city, min(polled_at) AS started_at,
       max(polled_at) AS last_failed_at, count(*) AS failures, arg_max_null(next_at, nth) AS recovered_at
FROM polls WHERE outcome <> 'accepted' GROUP BY city, successes HAVING failures >= 3"""


def failed_polls_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed poll with its city's last known temperature as of the poll time."""
    return responses.get_last_known_temperatures(
        read_table(spark, data_dir, "api_responses")
    )


FAILED_POLLS_LAST_KNOWN_SQL = f"""
WITH {RESPONSES_CTE},
donors AS (
  SELECT * FROM responses WHERE outcome = 'accepted' AND temperature_c IS NOT NULL
  QUALIFY response_id = max(response_id) OVER (PARTITION BY city, polled_at))
SELECT failed.response_id, failed.city, failed.polled_at, donors.response_id AS donor_response_id,
       donors.polled_at AS donor_polled_at, donors.temperature_c
FROM (FROM responses WHERE outcome <> 'accepted') failed
ASOF LEFT JOIN donors ON failed.city = donors.city AND failed.polled_at >= donors.polled_at"""


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requested and returned city names into connected components to find series split or mixed across names."""
    return responses.find_alias_groups(read_table(spark, data_dir, "api_responses"))


CITY_ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE {RESPONSES_CTE},
links AS (
  SELECT DISTINCT unnest([city, name]) AS name, unnest([name, city]) AS other
  FROM (FROM responses WHERE outcome = 'accepted' AND json_type(doc, '$.name') = 'VARCHAR' AND name <> '')),
reach AS (
  SELECT name, name AS reached FROM links
  UNION SELECT reach.name, links.other FROM reach JOIN links ON links.name = reach.reached)
SELECT name, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY name"""
