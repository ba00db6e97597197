"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from vanewatch.session import is_local_mode
from vanewatch.sources.files import ScratchFolder
from vanewatch.sources.tables import create_table

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without and use a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = ScratchFolder(spark, tempfile.gettempdir(), "vanewatch").uri
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class Workspace:
    """A temporary directory for one run; `workspace / "name"` returns a path inside it.

    Results are read lazily, so the directory is kept until the application exits. When used as a context manager, it
    is deleted at the end of the `with` block.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._scratch = ScratchFolder(spark, get_checkpoint_dir(spark), label)
        self.folder = self._scratch.uri

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._scratch.remove()


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` eagerly so that multiple consumers can reuse the result without recomputing it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_temp_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    Unlike a checkpoint, a table supports column pruning and gives the optimizer accurate size statistics, which suits
    large results and iterative algorithms.
    """
    workspace = Workspace(rows.sparkSession, "table")
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.enter_context(workspace)
    return create_table(rows, workspace / "rows")


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the block's `materialize_to_temp_table` outputs so that a stream does not accumulate them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
