"""Error handling and concurrent execution for job steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_STEPS = 8


class StepFailedError(RuntimeError):
    """Raised when a job fails on a table. The original exception is chained as the cause."""

    def __init__(self, table: str) -> None:
        super().__init__(f"failed at table {table}")
        self.table = table


@contextmanager
def step(table: str) -> Iterator[None]:
    """Wrap exceptions from the block in a ``StepFailedError`` for ``table``, unless already wrapped."""
    try:
        yield
    except StepFailedError:
        raise
    except Exception as error:
        raise StepFailedError(table) from error


def build_tables_concurrently(
    spark: SparkSession, tables: Iterable[str], build: Callable[[str], T]
) -> dict[str, T]:
    """Build independent tables concurrently, so that straggler tasks do not leave the cluster idle.

    All builds finish before the first failure is raised, so no write is still running when the job exits.
    """

    def run_step(table: str) -> T:
        with step(table):
            return build(table)

    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = {
            table: pool.submit(inheritable_thread_target(spark)(run_step), table)
            for table in tables
        }
    return {table: future.result() for table, future in futures.items()}
