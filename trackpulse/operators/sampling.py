"""Stratified random sampling with a fixed sample size per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.operators.ordering import top_k_per_group

_MANTISSA_BITS = 53


def sample_per_group(
    df: DataFrame, group_key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows from each non-null group without replacement. Smaller groups are returned in full.

    Adds the sampling ``weight``: the number of rows in the group that each sampled row represents.

    Every row gets a random arrival time and the earliest are sampled. Times come from a hash of the row, so
    the sample depends on the seed but not on partitioning, row order or task retries. Duplicate rows need independent
    times, but only their ``size`` earliest can be sampled, and those order statistics can be generated directly:
    among c exponential times, the gap before the i-th is exponential with rate c - i + 1.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    columns = df.columns
    copies = F.col("_copies")
    copy_number = F.col("_copy")
    counts = (
        df.filter(F.col(group_key).isNotNull())
        .groupBy(columns)
        .agg(F.count("*").alias("_copies"))
    )
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), copy_number, *columns), 64 - _MANTISSA_BITS
    )
    gap = -F.log((random_bits + 1) / 2.0**_MANTISSA_BITS) / (copies - copy_number + 1)
    arrivals = counts.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.least(copies, F.lit(size))))
    ).withColumn(
        "_arrival", F.sum(gap).over(Window.partitionBy(columns).orderBy(copy_number))
    )
    sampled = top_k_per_group(
        arrivals, [group_key], [F.asc(name) for name in ("_arrival", *columns)], size
    )
    group_size = F.sum(copies)
    weights = counts.groupBy(group_key).agg(
        (group_size / F.least(group_size, F.lit(size))).alias("weight")
    )
    return sampled.join(weights, group_key).select(*columns, "weight")
