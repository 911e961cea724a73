"""Keyed merges and unions.

Keeping the first or last ``origin`` (see ``trackpulse.functions.origin``) per key is idempotent, and the result
does not depend on the order or batching of the input rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of changed rows whose key hashes are broadcast, at eight bytes each.
MAX_BROADCAST_CHANGES = 2_000_000

# Deduplicates a DataFrame to one row per key.
MergeRule = Callable[[DataFrame], DataFrame]


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_distinct(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name and drop duplicate rows."""
    return union_tables(*tables).distinct()


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("origin",)
) -> DataFrame:
    """Keep the first row per key by ``order`` (insert if absent). Null is treated as a regular key value."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("origin",)
) -> DataFrame:
    """Keep the last row per key by ``order`` (upsert). Null is treated as a regular key value."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    change_count: int,
    keys: Sequence[str],
    merge_rule: MergeRule,
) -> DataFrame:
    """Merge ``change_count`` materialized ``changes`` into an already deduplicated ``target`` using ``merge_rule``.

    If the changed keys are few enough to broadcast, target rows that match none of them skip the shuffle.
    """
    if change_count > MAX_BROADCAST_CHANGES:
        return merge_rule(union_tables(target, changes))
    hashes = F.broadcast(changes.select(F.xxhash64(*keys).alias("_changed")))
    unmatched, matched = (
        target.join(hashes, F.xxhash64(*keys) == F.col("_changed"), how)
        for how in ("anti", "semi")
    )
    return union_tables(unmatched, merge_rule(union_tables(matched, changes)))


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # With partial aggregation, each map task shuffles one row per key regardless of the number of duplicates.
    values = F.struct([name for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(rows.columns)
