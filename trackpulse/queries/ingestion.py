"""Queries that ingest landed responses into the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackpulse.genres import SEARCH_GENRES
from trackpulse.jobs import extracts
from trackpulse.jobs.catch_up import CatchUpJob
from trackpulse.jobs.ingest import (
    CLEAN_VIDEOS,
    IngestJob,
    RowCounts,
    store_clean_videos,
)
from trackpulse.operators.merge import union_distinct
from trackpulse.plans import deezer, spotify, youtube
from trackpulse.queries.inputs import get_output_folder, load_raw_table, load_responses
from trackpulse.sources import responses as api
from trackpulse.sources.raw import read_raw, read_raw_whole, read_raw_with_origin
from trackpulse.sources.schemas import VIDEOS_WITH_ENGAGEMENT_SCHEMA
from trackpulse.sources.search_cache import SEARCH_CACHE
from trackpulse.sources.tables import TableFolder


def deezer_charts_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert every landed chart and return the chart table, with the latest row per track."""
    return _ingest_and_read(
        spark, data_dir, output_dir, IngestJob.deezer_charts, "deezer_charts"
    )


def deezer_genres_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the top tracks of each genre's listed artists and return the genre table."""
    return _ingest_and_read(
        spark, data_dir, output_dir, IngestJob.deezer_genres, "deezer_genres"
    )


def deezer_albums_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the tracks of every album on the merged chart and return the album track table."""
    return _ingest_and_read(
        spark, data_dir, output_dir, IngestJob.deezer_albums, "deezer_albums"
    )


def spotify_albums_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new albums from search results and return the album table. Existing albums are not updated."""
    return _ingest_and_read(
        spark, data_dir, output_dir, IngestJob.spotify_albums, "spotify_search"
    )


def spotify_tracks_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new tracks of albums found by search and return the track table. Existing tracks are not updated."""
    return _ingest_and_read(
        spark, data_dir, output_dir, IngestJob.spotify_tracks, "spotify_tracks"
    )


def youtube_search_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge every landed search into the cache and return each video's resolved genre."""
    return _ingest_and_read(
        spark, data_dir, output_dir, IngestJob.youtube_search, "youtube_search"
    )


def youtube_videos_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert every complete fetched video and return the video table with engagement rates."""
    data_folder = TableFolder(spark, data_dir)
    output_folder = get_output_folder(spark, output_dir)
    IngestJob(data_folder, data_folder, output_folder).youtube_videos()
    return output_folder.read(
        "youtube_videos", VIDEOS_WITH_ENGAGEMENT_SCHEMA, missing_ok=True
    )


def raw_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all landing days into the raw tables, and return the keys that each day inserted, updated or deleted.

    Reruns with the same ``output_dir`` are incremental and need only the responses landed since the last run.
    """
    data_folder = TableFolder(spark, data_dir)
    job = CatchUpJob(data_folder, data_folder, get_output_folder(spark, output_dir))
    job.run()
    return job.changes()


def clean_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored videos with engagement rates and with emoji and symbols removed from their titles."""
    output_folder = get_output_folder(spark, output_dir)
    store_clean_videos(
        read_raw_whole(TableFolder(spark, data_dir), "youtube_videos").drop("origin"),
        output_folder,
    )
    return output_folder.read(CLEAN_VIDEOS)


def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored videos with engagement rates (reactions per view), leaving titles unchanged."""
    return youtube.with_engagement_rate(
        load_raw_table(spark, data_dir, "youtube_videos")
    )


def flatten_chart_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each chart response to one row per track, with its chart position."""
    return deezer.flatten_chart_tracks(
        _distinct_responses(spark, data_dir, api.DEEZER_CHART)
    )


def flatten_genre_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each artist on a genre list to their top tracks from the same run, before any merge."""
    return deezer.flatten_genre_tracks(load_responses(spark, data_dir, "deezer"))


def distinct_chart_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct albums on the merged chart, used to fetch album tracks."""
    return deezer.chart_albums(_merged_charts(spark, data_dir))


def flatten_chart_album_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each response for an album on the merged chart to one row per track."""
    album_responses = _distinct_responses(spark, data_dir, api.DEEZER_ALBUM_TRACKS)
    return deezer.flatten_chart_album_tracks(
        _merged_charts(spark, data_dir), album_responses
    )


def flatten_album_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each search response to one row per album, with its first artist and the search term."""
    return spotify.flatten_album_search(
        _distinct_responses(spark, data_dir, api.SPOTIFY_ALBUM_SEARCH)
    )


def flatten_album_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid track pages of each album found by search, adding the album's name, date and search term."""
    return spotify.flatten_album_tracks(load_responses(spark, data_dir, "spotify"))


def flatten_recommendations(
    spark: SparkSession, data_dir: str, per_page: int = 50, max_results: int = 2000
) -> DataFrame:
    """Flatten the paginated track recommendations of each run and genre, up to the result limit."""
    return spotify.flatten_recommendations(
        load_responses(spark, data_dir, "spotify"), per_page, max_results
    )


def flatten_video_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each video search response to one row per hit, with the search term as its genre."""
    return youtube.flatten_video_search(
        _distinct_responses(spark, data_dir, api.YOUTUBE_SEARCH)
    )


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per video fetch, skipping incomplete items."""
    return youtube.flatten_videos(load_responses(spark, data_dir, "youtube"))


def merge_search_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (video, genre) pairs from the cache and landed searches."""
    return youtube.merge_search_cache(
        load_raw_table(spark, data_dir, SEARCH_CACHE),
        load_responses(spark, data_dir, "youtube"),
    )


def resolve_video_genre(
    spark: SparkSession, data_dir: str, genre_order: Sequence[str] = SEARCH_GENRES
) -> DataFrame:
    """Return each cached video with its highest-priority genre."""
    return youtube.resolve_video_genre(
        load_raw_table(spark, data_dir, SEARCH_CACHE), genre_order
    )


def missing_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video ids from search results that have no stored details yet."""
    data_folder = TableFolder(spark, data_dir)
    return extracts.missing_video_ids(data_folder, data_folder)


def video_fetch_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = youtube.FETCH_BATCH_SIZE,
) -> DataFrame:
    """Write the batched fetch requests and return each missing video's batch assignment."""
    data_folder = TableFolder(spark, data_dir)
    return extracts.write_fetch_requests(
        data_folder, data_folder, get_output_folder(spark, output_dir), batch_size
    )


def union_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three Deezer tables by column name and drop duplicate rows."""
    tables = ("deezer_charts", "deezer_genres", "deezer_albums")
    return union_distinct(*[load_raw_table(spark, data_dir, name) for name in tables])


def _ingest_and_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    merge: Callable[[IngestJob], RowCounts],
    table: str,
) -> DataFrame:
    data_folder = TableFolder(spark, data_dir)
    output_folder = get_output_folder(spark, output_dir)
    merge(IngestJob(data_folder, data_folder, output_folder))
    return read_raw(output_folder, table, missing_ok=True)


def _distinct_responses(
    spark: SparkSession, data_dir: str, endpoint: api.Endpoint
) -> DataFrame:
    return api.deduplicate_responses(
        load_responses(spark, data_dir, endpoint.platform), endpoint
    )


def _merged_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    existing_charts = read_raw_with_origin(
        TableFolder(spark, data_dir), "deezer_charts", missing_ok=True
    )
    return deezer.merge_charts(
        existing_charts, load_responses(spark, data_dir, "deezer")
    )
