"""Helpers for controlling expression evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Prevent re-evaluation of an expensive expression in downstream filters or joins, preserving its value.

    During predicate pushdown, the optimiser inlines an expression into every filter, including those inferred
    from joins, and each copy is evaluated. Non-deterministic expressions are not pushed down, so this marks
    ``expr`` as non-deterministic, as ``asNondeterministic`` does for a UDF. Column pruning still applies.
    """
    return F.when(F.spark_partition_id() >= 0, expr)
