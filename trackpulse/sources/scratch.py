"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trackpulse.session import session_settings
from trackpulse.sources.filesystem import FileSystem, ManagedFolder
from trackpulse.sources.tables import COMPRESSION

_workspace: ContextVar[ManagedFolder | None] = ContextVar("workspace", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackpulse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the checkpoint root that is deleted on application exit, and return its path."""
    folder = _new_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate their lineage.

    Unlike ``checkpoint()``, this gives downstream steps column pruning and size statistics.
    """
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediate tables it materialized."""
    result_path = f"{create_scratch_folder(spark, label)}/rows"
    work_folder = _new_folder(spark, "work")
    token = _workspace.set(work_folder)
    try:
        return _write_and_reload(compute(), result_path)
    finally:
        _workspace.reset(token)
        work_folder.remove()


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted when the block exits, for long-running jobs."""
    folder = _new_folder(spark, "batch")
    try:
        yield lambda rows, name: _write_and_reload(rows, f"{folder.path}/{name}")
    finally:
        folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files on query completion instead of on garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    workspace = _workspace.get()
    root = workspace.path if workspace else checkpoint_root(spark)
    return FileSystem(spark, root).new_folder(root, f"trackpulse-{label}")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
