"""The dashboard's two serving tables, stored as Parquet or in a JDBC database."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vanewatch import schemas
from vanewatch.functions.clock import HOUR, period_start
from vanewatch.operators.dashboard import MAX_ROWS
from vanewatch.operators.extracts import Extract, newest_rows
from vanewatch.operators.series import get_latest_value_per_city
from vanewatch.sources.batch_tables import VersionedTable
from vanewatch.sources.files import Location
from vanewatch.sources.serving_sql import SqlStatementBuilder
from vanewatch.sources.sinks import Sink, parquet_sink
from vanewatch.sources.tables import create_empty_df, read_files, get_table_path
from vanewatch.sources.workspace import cached

COUNT_SERIES = "count_series"
TEMP_SERIES = "temp_series"

# The table name of each series in a serving database.
DATABASE_TABLES = {COUNT_SERIES: "events_per_window", TEMP_SERIES: "avg_temp_by_city"}

_HOUR_PARTITION_COLUMN = "from_epoch_s"


@dataclass(frozen=True)
class ServingFolder:
    """Parquet serving tables in the data directory layout, partitioned by hour, with exactly-once appends.

    Windows close in order, so a summary up to a given window stays valid. An extract combines that summary with the
    later windows, so it is correct however stale the summary is. Without a summary, it scans the whole series.
    """

    path: str

    def read(self, spark: SparkSession, series: str) -> DataFrame:
        """Read a series. One that has not been written yet is empty; a missing serving directory is an error."""
        return self._rows_after(spark, series, None)

    def extract(
        self, spark: SparkSession, series: str, limit: int = MAX_ROWS
    ) -> Extract:
        """Return the data needed for a dashboard refresh of `limit` rows."""
        if limit > MAX_ROWS:
            return Extract.of(self.read(spark, series))
        return self._extract_and_tail(spark, series)[0]

    def summarise(self, spark: SparkSession, series: str) -> None:
        """Update the summary: the row count, the most recent rows, and each city's latest value."""
        extract, tail_df = self._extract_and_tail(spark, series)
        if tail_df.isEmpty():
            return
        size_df = extract.size.agg(F.sum("rows").alias("rows"))
        parts = {"size": size_df, "newest": newest_rows(extract.newest, MAX_ROWS)}
        if series == TEMP_SERIES:
            parts["latest"] = get_latest_value_per_city(extract.latest)
        summary_df = create_empty_df(spark, _summary_schema(series))
        for name, part_df in parts.items():
            summary_df = summary_df.unionByName(
                part_df.withColumn("part", F.lit(name)), allowMissingColumns=True
            )
        self._summary(spark, series).replace(summary_df)

    def sink(self, windows_df: DataFrame, series: str) -> Sink:
        """Return a sink that appends each window when it closes."""
        with_hour_df = windows_df.withColumn(
            _HOUR_PARTITION_COLUMN, _hour_start_epoch(F.col("window_start"))
        )
        return parquet_sink(
            with_hour_df, get_table_path(self.path, series), _HOUR_PARTITION_COLUMN
        )

    def _extract_and_tail(
        self, spark: SparkSession, series: str
    ) -> tuple[Extract, DataFrame]:
        if not self._summary(spark, series).exists():
            return Extract.of(series_df := self.read(spark, series)), series_df
        summary_df = self._summary(spark, series).read()
        size_df, newest_df, latest_df = (
            summary_df.where(F.col("part") == name)
            for name in ("size", "newest", "latest")
        )
        tail_df = self._rows_after(
            spark,
            series,
            newest_df.agg(F.max(F.unix_seconds("window_start"))).first()[0],
        )
        summary_extract = Extract(
            size_df.select("rows"),
            newest_df.select(tail_df.columns),
            latest_df.select(tail_df.columns),
        )
        return summary_extract + Extract.of(tail_df), tail_df

    def _rows_after(
        self, spark: SparkSession, series: str, epoch_s: int | None
    ) -> DataFrame:
        path = get_table_path(self.path, series)
        schema = schemas.TABLES[series]
        if not Location(spark, path).exists() and Location(spark, self.path).exists():
            return create_empty_df(spark, schema)
        if epoch_s is None:
            return read_files(spark, path, schema)
        cutoff_ts = F.timestamp_seconds(F.lit(epoch_s))
        df = read_files(spark, path, f"{schema}, {_HOUR_PARTITION_COLUMN} bigint")
        partition_filter = F.col(_HOUR_PARTITION_COLUMN).isNull() | (
            F.col(_HOUR_PARTITION_COLUMN) >= _hour_start_epoch(cutoff_ts)
        )
        return df.where(partition_filter & (F.col("window_start") > cutoff_ts)).drop(
            _HOUR_PARTITION_COLUMN
        )

    def _summary(self, spark: SparkSession, series: str) -> VersionedTable:
        return VersionedTable(
            spark,
            posixpath.join(self.path, f"{series}.summary"),
            _summary_schema(series),
        )


@dataclass(frozen=True)
class ServingDatabase:
    """Serving tables accessed over JDBC. `options` are Spark's JDBC options, including credentials.

    A micro-batch replayed after a restart inserts only the missing rows. A task lost just after its commit can still
    write a window twice, but the series operators deduplicate by window and city, so these duplicates never affect
    a chart.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, series: str) -> DataFrame:
        """Read a series over parallel connections, partitioned by time range."""
        return self._scan(spark, series, self._stretches(spark, series))

    def extract(
        self, spark: SparkSession, series: str, limit: int = MAX_ROWS
    ) -> Extract:
        """Return the data for a dashboard refresh of `limit` rows. Each part is a separate query, run only if used."""
        sql_builder = self._statements(spark, series)
        size_df = (
            self._answer(spark, sql_builder.size())
            .toDF("rows")
            .select(F.col("rows").cast("long"))
        )
        newest_df = _cast_to_schema(
            self._answer(spark, sql_builder.newest_rows(limit)), series
        )
        if series == COUNT_SERIES:
            return Extract(size_df, newest_df, newest_df)
        return Extract(
            size_df,
            newest_df,
            _cast_to_schema(self._answer(spark, sql_builder.latest_rows()), series),
        )

    def summarise(self, spark: SparkSession, series: str) -> None:
        """No-op: the database serves refresh queries from its own indexes."""

    def sink(self, windows_df: DataFrame, series: str) -> Sink:
        """Return a sink that appends each window when it closes, creating the table if it is missing."""
        batches_since_start = count()

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Only the first micro-batch after a start can be a replay.
            append_fn = (
                self.append if next(batches_since_start) else self.append_missing
            )
            append_fn(batch_df, series)

        return Sink(
            windows_df.writeStream.outputMode("append").foreachBatch(write_batch)
        )

    def append(self, windows_df: DataFrame, series: str) -> None:
        """Append rows to a series, creating its table if it is missing."""
        # Repartition explicitly, or Spark would coalesce to the connection limit and reduce the aggregation's parallelism.
        writer = windows_df.repartition(self.connections).write.format("jdbc")
        writer.options(**self._table_options(series)).mode("append").save()

    def append_missing(self, windows_df: DataFrame, series: str) -> None:
        """Insert the rows whose window and city are not stored yet. Only their time range is read for the anti join."""
        # An empty append ensures that the table exists before it is read.
        self.append(windows_df.limit(0), series)
        with cached(windows_df):
            min_start, max_start = windows_df.agg(
                F.min("window_start"), F.max("window_start")
            ).first()
            if min_start is None:
                return
            join_keys = [
                name for name in ("window_start", "city") if name in windows_df.columns
            ]
            in_range = F.col("window_start").between(
                min_start.astimezone(), max_start.astimezone()
            )
            existing_df = self._scan(windows_df.sparkSession, series).where(in_range)
            join_condition = [
                windows_df[name].eqNullSafe(existing_df[name]) for name in join_keys
            ]
            self.append(
                windows_df.join(existing_df, join_condition, "left_anti"), series
            )

    def _scan(
        self,
        spark: SparkSession,
        series: str,
        partition_options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        df = (
            spark.read.format("jdbc")
            .options(**{**(partition_options or {}), **self._table_options(series)})
            .load()
        )
        return _cast_to_schema(df, series)

    def _answer(self, spark: SparkSession, query: str) -> DataFrame:
        """Run a query without predicate pushdown: results are small, and Spark compares names exactly."""
        options = {
            "url": self.url,
            "query": query,
            **self.options,
            "pushDownPredicate": "false",
        }
        return spark.read.format("jdbc").options(**options).load()

    def _statements(self, spark: SparkSession, series: str) -> SqlStatementBuilder:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return SqlStatementBuilder(
            DATABASE_TABLES[series], self.url.split(":")[1], dialect.quoteIdentifier
        )

    def _table_options(self, series: str) -> dict[str, str]:
        base_options = {
            "url": self.url,
            "dbtable": DATABASE_TABLES[series],
            "numPartitions": str(self.connections),
        }
        return {**base_options, **self.options}

    def _stretches(self, spark: SparkSession, series: str) -> dict[str, str]:
        """Return JDBC options that partition a scan by time. The bounds only set the stride and do not filter rows."""
        bounds_df = self._answer(spark, self._statements(spark, series).extent())
        lower_bound, upper_bound = bounds_df.select(
            [F.col(name).cast("string") for name in bounds_df.columns]
        ).first()
        return (
            {
                "partitionColumn": "window_start",
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
            if lower_bound
            else {}
        )


ServingStore = ServingFolder | ServingDatabase


def open_serving_store(
    location: str, options: Mapping[str, str] | None = None
) -> ServingStore:
    """Open a `ServingDatabase` for a `jdbc:` URL, otherwise a `ServingFolder`."""
    return (
        ServingDatabase(location, options or {})
        if location.startswith("jdbc:")
        else ServingFolder(location)
    )


def _summary_schema(series: str) -> str:
    return f"{schemas.TABLES[series]}, part string, rows bigint"


def _hour_start_epoch(timestamp: Column) -> Column:
    return F.unix_seconds(period_start(timestamp, HOUR))


def _cast_to_schema(df: DataFrame, series: str) -> DataFrame:
    schema = StructType.fromDDL(schemas.TABLES[series])
    return df.select(
        [
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        ]
    )
