"""Approximate aggregations and sampling for metrics where an exact result does not justify a full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.sampling import sample_per_group
from trackpulse.plans.video_insights import video_tags
from trackpulse.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_HLL_REGISTER_BITS = 14
# The rank error of a quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Merge the map-side tag sketches across this many shards to avoid a single-task bottleneck.
_SKETCH_SHARDS = 256


def approx_genre_reach(matches: DataFrame) -> DataFrame:
    """Return the exact match count and HyperLogLog distinct counts of tracks, artists and videos per genre."""

    def estimate_distinct_count(column: str) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed_value, _HLL_REGISTER_BITS))

    return matches.groupBy("youtube_genre").agg(
        F.count("*").alias("row_count"),
        estimate_distinct_count("track_id").alias("approx_tracks"),
        estimate_distinct_count("artist_name").alias("approx_artists"),
        estimate_distinct_count("video_id").alias("approx_videos"),
    )


def approx_engagement_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the engagement rate per genre."""
    rate = F.col("youtube_engagement_rate")
    quantiles = F.percentile_approx(rate, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        silver.filter(rate.isNotNull())
        .groupBy("youtube_genre")
        .agg(
            F.count("*").alias("row_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def approx_frequent_tags(videos: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return tags that account for at least ``min_share`` of all video-tag pairs, with estimated counts.

    Each shard builds a frequent-items sketch, so the long tail of rare tags is never shuffled. A sketch
    overcounts by less than ``min_share / 4`` of its shard and only omits tags rarer than that. The summed
    counts therefore have the same relative error bound, and no tag below ``min_share / 2`` is returned.
    """
    top_k = math.ceil(8 / min_share)
    sketch = F.call_function("approx_top_k", "tag", F.lit(top_k), F.lit(4 * top_k))
    shards = materialize(
        video_tags(videos)
        .select("tag", (F.spark_partition_id() % _SKETCH_SHARDS).alias("shard"))
        .groupBy("shard")
        .agg(sketch.alias("top"), F.count("*").alias("pairs")),
        "sketches",
    )
    return (
        shards.select(F.inline("top"))
        .groupBy(F.col("item").alias("tag"))
        .agg(F.sum("count").alias("approx_videos"))
        .withColumn("total_pairs", shards.agg(F.sum("pairs")).scalar())
        .filter(F.col("approx_videos") >= 0.75 * min_share * F.col("total_pairs"))
    )


def scatter_sample(
    silver: DataFrame, rows_per_genre: int = 500, seed: int = 0
) -> DataFrame:
    """Sample plottable rows uniformly within each genre, weighting each by the number of rows it represents."""
    plottable = silver.filter(
        F.col("duration_seconds").isNotNull()
        & F.col("youtube_engagement_rate").isNotNull()
    ).select(
        "youtube_genre",
        "track_title",
        "artist_name",
        "duration_seconds",
        "youtube_engagement_rate",
    )
    return sample_per_group(plottable, "youtube_genre", rows_per_genre, seed)
