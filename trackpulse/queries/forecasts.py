"""Machine learning queries for prediction, classification and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackpulse.ml import engagement, genres, hits, segments
from trackpulse.plans.bronze import spotify_tracks_bronze
from trackpulse.plans.totals import artist_performance
from trackpulse.queries.inputs import RUN_TIME, bronze_view, load_raw_table


def hit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalogue song's probability of charting. Uncharted songs with high scores are potential hits."""
    bronze = bronze_view(spark, data_dir)
    catalogue = spotify_tracks_bronze(
        load_raw_table(spark, data_dir, "spotify_tracks"), RUN_TIME, ["popularity"]
    )
    return hits.predict_hits(catalogue, bronze.charts, bronze.videos)


def engagement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's engagement rate from the features available at upload time."""
    return engagement.predict_engagement(bronze_view(spark, data_dir).videos_with_genre)


def video_genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each video's genre, training on the tags, titles, channels and durations of labelled videos."""
    return genres.predict_video_genres(bronze_view(spark, data_dir).videos_with_genre)


def artist_segments(
    spark: SparkSession, data_dir: str, segment_count: int = 5
) -> DataFrame:
    """Cluster artists into marketing segments by catalogue size and trend score."""
    return segments.segment_artists(
        artist_performance(bronze_view(spark, data_dir)), segment_count
    )
