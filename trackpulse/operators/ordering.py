"""Top-k, row numbers, ranks and medians, computed without moving a whole table or group to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.operators.skew import lookup_join
from trackpulse.sources.scratch import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based ``position``."""
    # The unpartitioned window is safe because it runs on at most k rows, after the limit.
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``position``.

    For ``k`` up to 1,000, Spark pushes down the window group limit, so each task shuffles at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def most_frequent(df: DataFrame, column: str, count_name: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values of a column. Ties go to the smaller value."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count_name))
    )
    return top_k(counts, [F.desc(count_name), F.asc(column)], k)


def with_running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: Column,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``weight_before``, the cumulative weight of the group's preceding rows, and the group's ``total_weight``.

    A plain window would sort each group in one task. Instead, the table is range-partitioned, and each partition
    offsets its local running total by the totals of the preceding partitions. ``order`` must be unique within a group.
    """
    # Range boundaries are sampled, so materialize once to keep them consistent across both passes and task retries.
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    ).withColumn("_cell", F.struct("_range", *group_keys))

    # These windows process only one row per range partition of each group.
    group_window = Window.partitionBy(*[F.col("_cell")[name] for name in group_keys])
    offsets = (
        partitioned.groupBy("_cell")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_cell",
            (
                F.sum("_weight").over(group_window.orderBy("_cell._range"))
                - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total_weight"),
        )
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_before = F.col("_offset") + F.sum(weight).over(running_window) - weight
    return partitioned.join(offsets, "_cell").select(
        *df.columns, weight_before.alias("weight_before"), "total_weight"
    )


def with_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a consecutive, 0-based ``row_no`` following ``order``, which must be unique."""
    numbered = with_running_total(df, order, F.lit(1))
    return numbered.select(*df.columns, F.col("weight_before").alias("row_no"))


def rank_descending(df: DataFrame, score: str, rank_name: str) -> DataFrame:
    """Add each row's rank by a non-null score: 1 plus the number of rows with a higher score.

    ``df`` is read twice, so pass a materialized table.
    """
    counts = df.groupBy(score).agg(F.count("*").alias("_rows"))
    ranks = with_running_total(counts, [F.desc(score)], F.col("_rows"))
    return lookup_join(
        df,
        ranks.select(score, (F.col("weight_before") + 1).alias(rank_name)),
        [score],
        "inner",
    )


def exact_median(
    df: DataFrame, group_keys: Sequence[str], column: str, median_name: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, averaging the middle two if the count is even.

    Avoids the built-in ``median``, which holds all of a group's values in the memory of one task.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_keys, column)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_counts = with_running_total(
        counts, [F.asc(column)], F.col("_rows"), group_keys
    )
    rows_before = F.col("weight_before")
    total_rows = F.col("total_weight")
    spans_midpoint = (2 * rows_before <= total_rows) & (
        2 * (rows_before + F.col("_rows")) >= total_rows
    )
    return (
        cumulative_counts.filter(spans_midpoint)
        .groupBy(*group_keys)
        .agg(F.avg(column).alias(median_name))
    )
