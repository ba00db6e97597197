"""Parquet tables with idempotent writes for `foreachBatch` jobs, since Spark may replay a micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.sources.files import Location
from vanewatch.sources.tables import create_empty_df, read_files, write_table


class BatchLog:
    """An append-only table with one partition per micro-batch. A retried batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""
        write_table(df, (self._root / f"batch_id={batch_id}").uri, "overwrite")

    def read(self) -> DataFrame:
        """Read all appended rows."""
        if not self._root.exists():
            return create_empty_df(self._spark, self._schema)
        return read_files(self._spark, self._root.uri, self._schema)


class KeyedLog:
    """A last-write-wins table for high-cardinality keys, where each micro-batch upserts only a few of them.

    Batches use tiered compaction: every `fan_in` runs at one level are merged into one run at the next. A read
    therefore opens fewer than `fan_in` directories per level, and a row is rewritten only once per level. A run is
    committed by its marker file. Runs rotate through twice as many slots as are in use, so in-flight reads can finish.
    """

    _MARKER = "_batches_"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fan_in: int = 8,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = f"{schema}, batch_id bigint"
        self._key, self._fan_in = key, fan_in

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch with one row per key, unless it is already committed. Batch IDs start at 0."""
        if not _validate_next_version(self._root, batch_id, newest=self._batches() - 1):
            return
        level, run_number = 0, batch_id + 1
        while run_number % self._fan_in == 0:
            level = level + 1
            run_number = run_number // self._fan_in
        run_df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if level:
            run_df = self._newest(
                self._read_runs(batch_id, levels=level).unionByName(run_df)
            )
        write_table(run_df, self._slot(level, run_number).uri, "overwrite")
        (self._slot(level, run_number) / f"{self._MARKER}{batch_id + 1}").touch()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        num_batches = self._batches()
        return self._newest(
            self._read_runs(num_batches, levels=num_batches.bit_length())
        ).drop("batch_id")

    def _batches(self) -> int:
        return _get_max_marker(self._root, self._MARKER, default=0)

    def _read_runs(self, num_batches: int, levels: int) -> DataFrame:
        """Read the runs that are active in the lowest `levels` levels after `num_batches` batches."""
        paths = []
        for level in range(levels):
            last_run = num_batches // self._fan_in**level
            paths += [
                self._slot(level, last_run - offset).uri
                for offset in range(last_run % self._fan_in)
            ]
        return (
            read_files(self._spark, paths, self._schema)
            if paths
            else create_empty_df(self._spark, self._schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max_by(name, "batch_id").alias(name)
            for name in df.columns
            if name not in self._key
        ]
        return df.groupBy(*self._key).agg(*agg_exprs)

    def _slot(self, level: int, run_number: int) -> Location:
        return self._root / f"slot-{level}-{run_number % (2 * self._fan_in)}"


class VersionedTable:
    """A table that each micro-batch rewrites in full, for keys such as cities that nearly every batch updates.

    Each version is written alongside the previous one and committed by its marker file, so a failure at any point
    leaves the last committed version intact. Versions rotate through a fixed number of slots, which bounds storage
    and lets in-flight reads finish while newer versions are written.
    """

    SLOTS = 4
    _MARKER = "_version_"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self._read_version(self._newest_version())

    def revise(self, version: int, update_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Write `update_fn(current rows)` as `version`, unless it is already committed. Versions start at 0."""
        latest_version = self._newest_version()
        if not _validate_next_version(self._root, version, latest_version):
            return
        slot = self._slot(version)
        write_table(
            update_fn(self._read_version(latest_version)), slot.uri, "overwrite"
        )
        (slot / f"{self._MARKER}{version}").touch()

    def replace(self, df: DataFrame) -> None:
        """Write `df` as the next version."""
        self.revise(self._newest_version() + 1, lambda _current_df: df)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._newest_version() >= 0

    def _newest_version(self) -> int:
        return _get_max_marker(self._root, self._MARKER, default=-1)

    def _read_version(self, version: int) -> DataFrame:
        if version < 0:
            return create_empty_df(self._spark, self._schema)
        return read_files(self._spark, self._slot(version).uri, self._schema)

    def _slot(self, version: int) -> Location:
        return self._root / f"slot-{version % self.SLOTS}"


def _get_max_marker(root: Location, prefix: str, default: int) -> int:
    return max(
        (int(name.removeprefix(prefix)) for name in root.names(f"slot-*/{prefix}*")),
        default=default,
    )


def _validate_next_version(root: Location, version: int, newest: int) -> bool:
    """Return True for the next version and False for a replay of `newest`. Raise `ValueError` for any other."""
    if version not in (newest, newest + 1):
        raise ValueError(
            f"{root.uri} is at version {newest} and cannot take version {version}; "
            "a table and its progress folder must be kept together"
        )
    return version > newest
