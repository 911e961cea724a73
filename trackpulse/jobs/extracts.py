"""Extracts for downstream consumers: dashboard data, CSV exports and video fetch requests."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from trackpulse.jobs.layers import SILVER
from trackpulse.jobs.steps import build_tables_concurrently
from trackpulse.plans import dashboard, youtube
from trackpulse.plans.bronze import Bronze, TableReader
from trackpulse.sources.csv_files import read_csv, write_csv
from trackpulse.sources.raw import read_raw
from trackpulse.sources.responses import read_responses
from trackpulse.sources.search_cache import SEARCH_CACHE
from trackpulse.sources.tables import TableFolder

FETCH_REQUESTS = "video_fetch_requests"


def write_dashboard_extracts(
    models: TableReader, output: TableFolder, genres: Collection[str] = ()
) -> dict[str, int]:
    """Write an extract for each dashboard chart from the stored layers.

    ``genres`` filters the charts built from silver rows; an empty selection disables the filter.
    """
    bronze, silver = Bronze(models), models(SILVER)
    filtered_silver = dashboard.filter_genres(silver, genres)
    artists = models("artist_performance_gold")
    charts = {
        "top_video_genres": (dashboard.top_video_genres, bronze.videos_with_genre),
        "top_channels": (dashboard.top_channels, bronze.videos),
        "video_metric_totals": (dashboard.video_metric_totals, bronze.videos),
        "videos_per_year": (dashboard.videos_per_year, bronze.videos),
        "top_track_artists": (dashboard.top_track_artists, bronze.catalogue),
        "duration_histogram": (dashboard.duration_histogram, bronze.catalogue),
        "tracks_per_year": (dashboard.tracks_per_year, bronze.catalogue),
        "top_searched_artists": (dashboard.top_searched_artists, bronze.albums),
        "album_size_histogram": (dashboard.album_size_histogram, bronze.albums),
        "available_genres": (dashboard.available_genres, silver),
        "trend_by_genre": (dashboard.trend_by_genre, filtered_silver),
        "top_artists_by_engagement": (
            dashboard.top_artists_by_engagement,
            filtered_silver,
        ),
        "trend_by_release_year": (dashboard.trend_by_release_year, filtered_silver),
        "virality_by_genre": (dashboard.virality_by_genre, filtered_silver),
        "duration_vs_engagement": (dashboard.duration_vs_engagement, filtered_silver),
        "top_artists_by_trend": (dashboard.top_artists_by_trend, artists),
        "track_count_vs_engagement": (dashboard.track_count_vs_engagement, artists),
        "genre_engagement_vs_trend": (
            dashboard.genre_engagement_vs_trend,
            models("genre_trends_gold"),
        ),
    }

    def write_extract(name: str) -> int:
        build_report, source_df = charts[name]
        return output.replace(name, build_report(source_df))

    return build_tables_concurrently(output.spark, charts, write_extract)


def export_csv(df: DataFrame, exports: TableFolder, name: str) -> int:
    """Overwrite a CSV export unless ``df`` is empty. Use ``exports.paths(name)`` to locate the output folder."""
    return exports.replace(name, df, skip_empty=True, writer=write_csv)


def read_csv_export(exports: TableFolder, name: str) -> DataFrame:
    """Read a CSV export using the schema it was written with."""
    paths = exports.paths(name)
    return read_csv(exports.spark, paths, exports.current(name).schema)


def missing_video_ids(raw: TableFolder, landing: TableFolder) -> DataFrame:
    """Return video IDs from the search cache or landed search responses that are missing from the video table."""
    cache = read_raw(raw, SEARCH_CACHE, missing_ok=True)
    videos = read_raw(raw, "youtube_videos", missing_ok=True)
    return youtube.missing_video_ids(cache, read_responses(landing, "youtube"), videos)


def write_fetch_requests(
    raw: TableFolder,
    landing: TableFolder,
    output: TableFolder,
    batch_size: int = youtube.FETCH_BATCH_SIZE,
) -> DataFrame:
    """Overwrite the fetch request table (one row per request) and return each video's ``batch_no``."""
    batch_assignments = youtube.assign_fetch_batches(
        missing_video_ids(raw, landing), batch_size
    )
    output.replace(FETCH_REQUESTS, youtube.fetch_requests(batch_assignments))
    return batch_assignments
