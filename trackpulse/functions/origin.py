"""Expressions for the ``origin`` column, a numeric array that sorts rows in the order they were produced.

Distributed tables are unordered, so merges use this column as their sort key. Stored rows sort first, followed
by fetched rows ordered by run, request and list position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_origin(seq: Column) -> Column:
    """Build the origin of a row that existed in the table before the first merge."""
    return F.array(F.lit(0), F.coalesce(seq, F.lit(0))).cast("array<bigint>")


def fetched_origin(*positions: Column | str) -> Column:
    """Build the origin of a fetched row from its position columns, most significant first."""
    return F.array(F.lit(1), *positions).cast("array<bigint>").alias("origin")


def origin_response(origin: Column) -> list[Column]:
    """Return the run and request that first produced a row, or nulls if the row predates the first merge."""
    return [F.when(origin[0] == 1, origin[index]) for index in (1, 2)]
