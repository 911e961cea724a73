"""Equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, column: str, bins: int, count_name: str) -> DataFrame:
    """Count the non-null values of an integer column in equal-width bins from its minimum to its maximum.

    Returns ``bin`` (1-based), ``lower_edge``, ``upper_edge`` and the count for each non-empty bin. The maximum
    falls in the last bin. Binning uses integer arithmetic, so values on a bin edge are assigned exactly.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = df.select(F.col(column).cast("bigint").alias("value")).filter(
        F.col("value").isNotNull()
    )
    bounds = values.agg(
        F.struct(F.min("value").alias("low"), F.max("value").alias("high"))
    ).scalar()
    min_value = F.col("bounds.low")
    value_range = F.col("bounds.high") - F.col("bounds.low")
    bin_number = F.col("bin")
    bin_index = F.call_function(
        "div", (F.col("value") - min_value) * bins, F.greatest(value_range, F.lit(1))
    )
    return (
        values.groupBy("value")
        .count()
        .withColumn("bounds", bounds)
        .withColumn("bin", F.least(bin_index + 1, F.lit(bins)).cast("int"))
        .groupBy(
            "bin",
            (min_value + (bin_number - 1) * value_range / bins).alias("lower_edge"),
            (min_value + bin_number * value_range / bins).alias("upper_edge"),
        )
        .agg(F.sum("count").alias(count_name))
        .orderBy("bin")
    )
