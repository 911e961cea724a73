"""Gold layer: silver rows aggregated by artist and by genre.

Averages include every silver row, so tracks with many videos carry more weight. Rows without a video are excluded
from ``avg_engagement`` but count as 0 in ``avg_trend_score``. When silver does not need to be persisted, ``totals``
computes the same metrics without building the silver rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.metrics import match_mean
from trackpulse.functions.temporal import month_start


def artist_performance(silver: DataFrame) -> DataFrame:
    """Compute the distinct track count, mean engagement rate and mean trend score per artist."""
    return silver.groupBy("artist_name").agg(
        F.count_distinct("track_id").alias("track_count"), *_averages(silver)
    )


def genre_trends(silver: DataFrame) -> DataFrame:
    """Compute the mean engagement rate and trend score per genre (including null) and analysis month."""
    genre = F.col("youtube_genre")
    month = month_start(F.col("analysis_date"))
    return silver.groupBy(genre.alias("genre"), month.alias("month")).agg(
        *_averages(silver)
    )


GOLD_MODELS = {
    "artist_performance_gold": artist_performance,
    "genre_trends_gold": genre_trends,
}


def sort_artist_performance(artists: DataFrame) -> DataFrame:
    """Sort the artist table for display. Apply after reading, since files do not preserve row order."""
    return artists.orderBy(F.desc("avg_trend_score"), "artist_name")


def sort_genre_trends(genres: DataFrame) -> DataFrame:
    """Sort the genre table for display."""
    return genres.orderBy(F.desc("month"), F.asc_nulls_last("genre"))


def _averages(silver: DataFrame) -> list[Column]:
    return [
        match_mean(silver, F.col("youtube_engagement_rate")).alias("avg_engagement"),
        match_mean(silver, F.col("trend_score")).alias("avg_trend_score"),
    ]
