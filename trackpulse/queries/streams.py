"""Queries that backfill each stream from all landed responses in micro-batches, starting from the stored tables.

A stream writes its tables and checkpoints to ``output_dir``. A rerun with the same directory reads only the
files that have not been fully processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackpulse.queries.inputs import get_output_folder
from trackpulse.sources.tables import TableFolder
from trackpulse.streaming import aggregates, raw_tables
from trackpulse.streaming.base import ResponseStream


def stream_chart_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream upserts into the chart table, keeping the record from the latest request for each track."""
    return _run_stream_to_table(spark, data_dir, output_dir, raw_tables.ChartStream)


def stream_genre_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream genre lists and top tracks into the genre table, handling out-of-order arrival."""
    return _run_stream_to_table(
        spark, data_dir, output_dir, raw_tables.GenreTrackStream
    )


def stream_album_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream inserts into the album table, keeping the record from the earliest request for each album."""
    return _run_stream_to_table(spark, data_dir, output_dir, raw_tables.AlbumStream)


def stream_album_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream album searches and track pages into the track table, handling out-of-order arrival."""
    return _run_stream_to_table(
        spark, data_dir, output_dir, raw_tables.AlbumTrackStream
    )


def stream_video_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream upserts into the video table, including engagement rates."""
    return _run_stream_to_table(spark, data_dir, output_dir, raw_tables.VideoStream)


def stream_video_genres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each video's top-ranked genre, along with the search cache."""
    return _run_stream_to_table(
        spark, data_dir, output_dir, raw_tables.VideoGenreStream
    )


def stream_daily_engagement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals of fetched videos and their engagement by request date."""
    return _run_stream_to_table(
        spark, data_dir, output_dir, aggregates.DailyEngagementStream
    )


def stream_artist_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the artist gold table as new and changed videos arrive."""
    return _run_stream_to_table(
        spark, data_dir, output_dir, aggregates.ArtistPerformanceStream
    )


def _run_stream_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    stream_type: type[ResponseStream],
) -> DataFrame:
    data_folder = TableFolder(spark, data_dir)
    stream = stream_type(data_folder, get_output_folder(spark, output_dir))
    stream.backfill(data_folder)
    return stream.table().drop("origin")
