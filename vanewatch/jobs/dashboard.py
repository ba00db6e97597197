"""Jobs that populate the serving tables, and the dashboard's refresh queries. The caller decides what to collect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vanewatch.operators.dashboard import DEFAULT_ROWS, Dashboard
from vanewatch.operators.windows import ALLOWED_LATENESS_S
from vanewatch.sources.messages import MessageStore
from vanewatch.sources.serving import COUNT_SERIES, TEMP_SERIES, ServingStore
from vanewatch.streaming.series import serve_series


def serve_dashboard(
    spark: SparkSession,
    source: MessageStore,
    serving: ServingStore,
    progress: str,
    every: str | None = None,
    series: Sequence[str] = (COUNT_SERIES, TEMP_SERIES),
    lateness_s: int = ALLOWED_LATENESS_S,
) -> None:
    """Populate the serving tables with message counts per 10 seconds and mean temperature per city and minute.

    Late messages whose window has closed are dropped. File-based stores maintain a summary alongside each series so
    that refreshes do not scan the full history.
    """

    def update_summaries() -> None:
        for series_name in series:
            serving.summarise(spark, series_name)

    serve_series(
        spark,
        source,
        serving,
        progress,
        every,
        series,
        lateness_s,
        upkeep=update_summaries,
    )


def refresh_dashboard(
    spark: SparkSession,
    serving: ServingStore,
    limit: int = DEFAULT_ROWS,
    city: str | None = None,
) -> DataFrame:
    """Compute all eight panels, loading `limit` recent rows (50 to 2000), for one city or all cities."""
    dashboard = Dashboard(limit, city)
    return dashboard.refresh_from(
        *(
            serving.extract(spark, series, limit)
            for series in (COUNT_SERIES, TEMP_SERIES)
        )
    )


def temperature_chart(
    spark: SparkSession,
    serving: ServingStore,
    limit: int = DEFAULT_ROWS,
    city: str | None = None,
) -> DataFrame:
    """Build the filled line chart of the `limit` most recent temperature rows, pivoted to one column per city."""
    return Dashboard(limit, city).wide_chart(
        serving.extract(spark, TEMP_SERIES, limit).newest
    )
