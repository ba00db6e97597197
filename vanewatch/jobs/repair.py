"""Republish missing messages to the topic from the poller's response log."""

from pyspark.sql import DataFrame, SparkSession

from vanewatch import schemas
from vanewatch.operators.responses import (
    responses_as_messages,
    find_unpublished_responses,
)
from vanewatch.sources.messages import MessageStore
from vanewatch.sources.tables import read_files
from vanewatch.sources.workspace import materialize_to_temp_table


def republish_lost(
    spark: SparkSession,
    responses: str,
    messages: MessageStore,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish fetched measurements that are missing from the retained messages, and return the new messages.

    Response ids and poll times are preserved. The job is idempotent: a rerun finds them in the topic and adds nothing.
    """
    responses_df = read_files(spark, responses, schemas.RESPONSES, file_format)
    unpublished_df = materialize_to_temp_table(
        responses_as_messages(
            find_unpublished_responses(responses_df, messages.read(spark))
        )
    )
    if not unpublished_df.isEmpty():
        messages.append(unpublished_df)
    return unpublished_df
