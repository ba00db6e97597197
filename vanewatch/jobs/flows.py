"""End-to-end pipelines. Each run incrementally processes the data that has arrived since the previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch import schemas
from vanewatch.jobs.archive import rebuild_snapshot, summarise_new_days
from vanewatch.jobs.dashboard import refresh_dashboard, serve_dashboard
from vanewatch.operators.dashboard import DEFAULT_ROWS, hottest_cities
from vanewatch.operators.quality import summarize_stores
from vanewatch.sources.archives import read_json_archive, read_parquet_archive
from vanewatch.sources.messages import MessageStore
from vanewatch.sources.serving import COUNT_SERIES, TEMP_SERIES, ServingStore
from vanewatch.sources.tables import read_files, write_table
from vanewatch.sources.workspace import Workspace
from vanewatch.streaming.ingest import (
    archive_as_json,
    archive_as_parquet,
    publish_responses,
)
from vanewatch.streaming.replay import replay_deliveries


def run_live_path(
    spark: SparkSession,
    responses: str,
    messages: MessageStore,
    quarantine: str,
    serving: ServingStore,
    progress: str,
) -> DataFrame:
    """Publish landed API responses, average the closed one-minute windows, and return the ten hottest cities."""
    publish_responses(spark, responses, messages, quarantine, progress)
    serve_dashboard(
        spark, messages.from_earliest(), serving, progress, series=[TEMP_SERIES]
    )
    # Round so that floating-point error, which depends on summation order, cannot affect the ranking.
    return hottest_cities(serving.extract(spark, TEMP_SERIES).latest, decimals=6)


def run_dashboard_path(
    spark: SparkSession,
    source: MessageStore,
    serving: ServingStore,
    progress: str,
    limit: int = DEFAULT_ROWS,
    city: str | None = None,
) -> DataFrame:
    """Aggregate messages into both serving tables and return the refreshed dashboard."""
    serve_dashboard(spark, source, serving, progress)
    return refresh_dashboard(spark, serving, limit, city)


def replay_dashboard(
    spark: SparkSession,
    source: MessageStore,
    serving: ServingStore,
    limit: int = DEFAULT_ROWS,
    city: str | None = None,
) -> DataFrame:
    """Replay retained messages into empty serving tables, and return the dashboard state after each delivery."""
    workspace = Workspace(spark, "refreshes")
    for delivery_no, replay_source in replay_deliveries(source.read(spark)):
        panels_df = run_dashboard_path(
            spark, replay_source, serving, workspace / "progress", limit, city
        )
        refresh_df = panels_df.select(
            F.lit(delivery_no).cast("int").alias("delivery_no"), "*"
        )
        write_table(refresh_df, workspace / "panels", "append")
    return read_files(spark, workspace / "panels", refresh_df.schema)


def run_archive_path(
    spark: SparkSession,
    source: MessageStore,
    archive: str,
    snapshot: str,
    progress: str,
) -> DataFrame:
    """Write messages to the Parquet archive and rebuild the city snapshot."""
    archive_as_parquet(spark, source, archive, progress)
    return rebuild_snapshot(spark, archive, snapshot)


def run_dated_path(
    spark: SparkSession, source: MessageStore, objects: str, target: str, progress: str
) -> DataFrame:
    """Archive messages as date-partitioned JSON and update the daily city summaries for days with new objects."""
    archive_as_json(spark, source, objects, progress)
    return summarise_new_days(spark, objects, target)


def run_all_paths(
    spark: SparkSession,
    responses: str,
    messages: MessageStore,
    quarantine: str,
    objects: str,
    archive: str,
    snapshot: str,
    serving: ServingStore,
    progress: str,
) -> DataFrame:
    """Load landed API responses into both archives, both series and the snapshot, and summarise each store per city.

    Each consumer has its own checkpoint. If any step fails, the run fails, and the next run resumes each step.
    """
    publish_responses(spark, responses, messages, quarantine, progress)
    source = messages.from_earliest()
    serve_dashboard(spark, source, serving, progress)
    archive_as_json(spark, source, objects, progress)
    snapshot_df = run_archive_path(spark, source, archive, snapshot, progress)
    return summarize_stores(
        quarantine=(read_files(spark, quarantine, schemas.REJECTIONS), None),
        json_archive=(read_json_archive(spark, objects), "temperature_c"),
        parquet_archive=(read_parquet_archive(spark, archive), "temperature_c"),
        snapshot=(snapshot_df, "avg_temp_c"),
        temp_series=(serving.read(spark, TEMP_SERIES), "avg_temp_c"),
        count_series=(serving.read(spark, COUNT_SERIES), "events"),
    )
