"""Spark's internal size estimates, which the Python API does not expose.

They are read from the session's JVM objects. When those are unavailable, as with Spark Connect, every table is
treated as very large and never small enough to broadcast, which is always safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_UNKNOWN_SIZE_BYTES = 1 << 62


def source_bytes(table: DataFrame) -> int:
    """Return the total estimated size in bytes of the sources that a table is computed from."""

    def sum_leaf_sizes() -> int:
        leaves = table._jdf.queryExecution().analyzed().collectLeaves()
        return sum(
            int(str(leaves.apply(i).computeStats().sizeInBytes()))
            for i in range(leaves.size())
        )

    return _read_jvm_value(sum_leaf_sizes, _UNKNOWN_SIZE_BYTES)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the size estimate that the optimiser uses to decide whether to broadcast a table."""
    return _read_jvm_value(
        lambda: int(
            str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        ),
        _UNKNOWN_SIZE_BYTES,
    )


def broadcast_limit(spark: SparkSession) -> int:
    return _read_jvm_value(
        lambda: spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(),
        -1,
    )


def _read_jvm_value(getter: Callable[[], int], fallback: int) -> int:
    try:
        return getter()
    except AttributeError:
        return fallback
