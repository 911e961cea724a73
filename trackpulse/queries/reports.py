"""Queries for dashboard charts, table previews and exports."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.jobs import extracts
from trackpulse.jobs.layers import raw_sources, refresh_layers
from trackpulse.plans import dashboard, gold, totals
from trackpulse.plans.quality import row_counts
from trackpulse.queries.inputs import (
    RUN_TIME,
    SELECTED_GENRES,
    bronze_view,
    genre_groups_view,
    get_output_folder,
    load_raw_table,
    silver_view,
)
from trackpulse.queries.layers import tracks_silver
from trackpulse.sources.scratch import materialize
from trackpulse.sources.tables import TableFolder


def dashboard_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    genres: Collection[str] = SELECTED_GENRES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the layers, write an extract per chart, then read the extracts back and return their row counts."""
    models_folder, extracts_folder = map(
        get_output_folder(spark, output_dir).child, ("models", "extracts")
    )
    refresh_layers(raw_sources(TableFolder(spark, data_dir)), models_folder, run_time)
    written_extracts = extracts.write_dashboard_extracts(
        models_folder.read, extracts_folder, genres
    )
    return row_counts(
        {name: extracts_folder.read(name) for name in written_extracts}, "extract_name"
    )


def dashboard_previews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    genres: Collection[str] = SELECTED_GENRES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the layers and preview the selected silver rows, both gold tables and the two catalogue tables."""
    models_folder = get_output_folder(spark, output_dir)
    refresh_layers(raw_sources(TableFolder(spark, data_dir)), models_folder, run_time)
    return dashboard.build_table_previews(models_folder.read, genres)


def export_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Write the silver table and return its highest-scoring rows as JSON objects."""
    return dashboard.export_records(tracks_silver(spark, data_dir, output_dir), limit)


def export_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "spotify_tracks",
) -> DataFrame:
    """Write a raw table as CSV and return the rows read back from the export."""
    export_folder = get_output_folder(spark, output_dir)
    raw_df = load_raw_table(spark, data_dir, table)
    extracts.export_csv(raw_df, export_folder, table)
    return (
        extracts.read_csv_export(export_folder, table)
        if export_folder.current(table)
        else raw_df.limit(0)
    )


def rank_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all silver rows by trend score."""
    silver_df = silver_view(spark, data_dir).select(dashboard.RANKED_COLUMNS)
    return dashboard.rank_tracks(materialize(silver_df, "silver"))


def preview_videos(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first bronze videos ordered by id, with the table's ingestion time and row count."""
    columns = [
        "video_id",
        "video_title",
        "channel_title",
        "published_at",
        "engagement_rate",
        "ingested_at",
    ]
    return dashboard.preview(
        bronze_view(spark, data_dir).videos.select(columns), [F.asc("video_id")], rows
    )


def video_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum likes, comments and views across all videos."""
    return dashboard.video_metric_totals(bronze_view(spark, data_dir).videos)


def videos_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos by publication year (UTC)."""
    return dashboard.videos_per_year(bronze_view(spark, data_dir).videos)


def tracks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue tracks by release year."""
    return dashboard.tracks_per_year(bronze_view(spark, data_dir).catalogue)


def duration_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Return an equal-width histogram of catalogue track durations."""
    return dashboard.duration_histogram(bronze_view(spark, data_dir).catalogue, bins)


def album_size_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Return an equal-width histogram of album track counts."""
    return dashboard.album_size_histogram(bronze_view(spark, data_dir).albums, bins)


def top_video_genres(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the genres with the most videos."""
    return dashboard.top_video_genres(bronze_view(spark, data_dir).videos_with_genre, k)


def top_channels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the channel titles with the most videos."""
    return dashboard.top_channels(bronze_view(spark, data_dir).videos, k)


def top_track_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the artists with the most catalogue tracks."""
    return dashboard.top_track_artists(bronze_view(spark, data_dir).catalogue, k)


def top_searched_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the artists that appear most often in album search results."""
    return dashboard.top_searched_artists(bronze_view(spark, data_dir).albums, k)


def available_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres available for filtering the silver table."""
    return dashboard.available_genres(genre_groups_view(spark, data_dir))


def filter_genres(
    spark: SparkSession, data_dir: str, genres: Collection[str] = SELECTED_GENRES
) -> DataFrame:
    """Return the silver rows for the selected genres, or all rows if ``genres`` is empty."""
    return dashboard.filter_genres(silver_view(spark, data_dir), genres)


def trend_by_genre(
    spark: SparkSession, data_dir: str, genres: Collection[str] = ()
) -> DataFrame:
    """Return the mean trend score by genre."""
    return dashboard.trend_by_genre(_selected_genre_groups(spark, data_dir, genres))


def trend_by_release_year(
    spark: SparkSession, data_dir: str, genres: Collection[str] = ()
) -> DataFrame:
    """Return the mean trend score by release year."""
    return dashboard.trend_by_release_year(
        totals.silver_by_release(bronze_view(spark, data_dir), genres)
    )


def virality_by_genre(
    spark: SparkSession, data_dir: str, genres: Collection[str] = ()
) -> DataFrame:
    """Count silver rows by genre and virality label."""
    return dashboard.virality_by_genre(_selected_genre_groups(spark, data_dir, genres))


def duration_vs_engagement(
    spark: SparkSession, data_dir: str, genres: Collection[str] = ()
) -> DataFrame:
    """Return each silver row's track duration and engagement rate, for a scatter plot."""
    return dashboard.duration_vs_engagement(filter_genres(spark, data_dir, genres))


def top_artists_by_engagement(
    spark: SparkSession, data_dir: str, genres: Collection[str] = (), k: int = 15
) -> DataFrame:
    """Return the artists with the highest mean engagement rate."""
    return dashboard.top_artists_by_engagement(
        totals.silver_by_release(bronze_view(spark, data_dir), genres), k
    )


def top_artists_by_trend(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the artists with the highest mean trend score, scoring tracks without a video as 0."""
    return dashboard.top_artists_by_trend(
        totals.artist_scores(bronze_view(spark, data_dir)), k
    )


def track_count_vs_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's track count and mean engagement, for a scatter plot."""
    return dashboard.track_count_vs_engagement(
        totals.artist_performance(bronze_view(spark, data_dir))
    )


def genre_engagement_vs_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's mean engagement and mean trend score, for the genre charts."""
    return dashboard.genre_engagement_vs_trend(
        gold.genre_trends(genre_groups_view(spark, data_dir))
    )


def _selected_genre_groups(
    spark: SparkSession, data_dir: str, genres: Collection[str]
) -> DataFrame:
    return dashboard.filter_genres(genre_groups_view(spark, data_dir), genres)
