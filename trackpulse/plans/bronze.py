"""The bronze layer: the six source tables with typed columns and names normalised for matching.

Normalisation differs by source, which affects downstream matching: Deezer names are not trimmed, and video
titles and channels are only lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.temporal import (
    as_utc,
    millis_to_seconds,
    parse_release_date,
    utc_wall_time,
)
from trackpulse.functions.text import normalize_name
from trackpulse.operators.merge import union_tables
from trackpulse.operators.skew import HotKeys, KeySample
from trackpulse.plans.youtube import clean_videos, resolve_video_genre

# Reads a table by name.
TableReader = Callable[[str], DataFrame]

SOURCE_TABLES = (
    "deezer_charts",
    "deezer_genres",
    "spotify_search",
    "spotify_tracks",
    "youtube_search",
    "youtube_videos_clean",
)

# Columns of each raw table that must be non-null for a row to be included in the bronze layer.
REQUIRED_COLUMNS = {
    "deezer_charts": [],
    "deezer_genres": ["id", "title", "artist"],
    "spotify_search": ["album_id", "artist"],
    "spotify_tracks": ["track_id", "name", "artist"],
    "youtube_search_cache": ["video_id", "genre"],
    "youtube_videos": ["video_id", "channel_id"],
}


def source_table(raw: TableReader, name: str) -> DataFrame:
    """Return one of ``SOURCE_TABLES``. The two video sources are derived; the others are unmodified raw tables."""
    if name == "youtube_search":
        return resolve_video_genre(raw("youtube_search_cache"))
    if name == "youtube_videos_clean":
        return clean_videos(raw("youtube_videos"))
    return raw(name)


def deezer_charts_bronze(charts: DataFrame, run_time: datetime) -> DataFrame:
    """Return all chart rows with normalised names."""
    return charts.select(
        F.col("id").alias("deezer_chart_id"),
        *_normalized_name_columns("title", trim=False),
        F.col("duration").try_cast("int").alias("duration_seconds"),
        _ingested_at(run_time),
    )


def deezer_genre_bronze(genre_tracks: DataFrame, run_time: datetime) -> DataFrame:
    """Return valid genre top tracks with normalised names. Note that ``deezer_genre_id`` is the track id."""
    return genre_tracks.filter(has_required_columns("deezer_genres")).select(
        F.col("id").alias("deezer_genre_id"),
        *_normalized_name_columns("title", trim=False),
        "genre_id",
        F.col("duration").try_cast("int").alias("duration_seconds"),
        _ingested_at(run_time),
    )


def spotify_search_bronze(albums: DataFrame, run_time: datetime) -> DataFrame:
    """Return valid album search results with normalised names and parsed release dates."""
    return albums.filter(has_required_columns("spotify_search")).select(
        "album_id",
        normalize_name("query").alias("search_query"),
        normalize_name("artist").alias("artist_name"),
        parse_release_date(F.col("release_date")).alias("release_date"),
        F.col("total_tracks").try_cast("int").alias("total_tracks"),
        _ingested_at(run_time),
    )


def spotify_tracks_bronze(
    tracks: DataFrame, run_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid catalogue tracks with normalised names, parsed release dates and durations in whole seconds.

    ``keep`` lists extra raw columns to pass through that the stored table omits, such as ``popularity``.
    """
    return tracks.filter(has_required_columns("spotify_tracks")).select(
        "track_id",
        *_normalized_name_columns("name", trim=True),
        parse_release_date(F.col("release_date")).alias("release_date"),
        millis_to_seconds("duration_ms").alias("duration_seconds"),
        normalize_name("query", strip=False).alias("query"),
        _ingested_at(run_time),
        *keep,
    )


def youtube_clean_bronze(cleaned_videos: DataFrame, run_time: datetime) -> DataFrame:
    """Return cleaned videos that have a channel, with lower-case titles and UTC publication times."""
    return cleaned_videos.filter(has_required_columns("youtube_videos")).select(
        "video_id",
        "channel_id",
        F.lower("title").alias("video_title"),
        F.lower("channel_title").alias("channel_title"),
        utc_wall_time("published_at").alias("published_at"),
        "duration_seconds",
        "views",
        "likes",
        "comment_count",
        "tags",
        "engagement_rate",
        _ingested_at(run_time),
    )


def youtube_search_bronze(video_genres: DataFrame, run_time: datetime) -> DataFrame:
    """Return each video in the search results with its resolved, normalised genre."""
    return video_genres.filter(has_required_columns("youtube_search_cache")).select(
        "video_id", normalize_name("genre").alias("genre"), _ingested_at(run_time)
    )


# Maps each bronze table to its source table and model function.
BRONZE_MODELS = {
    "deezer_charts_bronze": ("deezer_charts", deezer_charts_bronze),
    "deezer_genre_bronze": ("deezer_genres", deezer_genre_bronze),
    "spotify_search_bronze": ("spotify_search", spotify_search_bronze),
    "spotify_tracks_bronze": ("spotify_tracks", spotify_tracks_bronze),
    "youtube_clean_bronze": ("youtube_videos_clean", youtube_clean_bronze),
    "youtube_search_bronze": ("youtube_search", youtube_search_bronze),
}


def bronze_table(sources: TableReader, name: str, run_time: datetime) -> DataFrame:
    """Build one of ``BRONZE_MODELS`` from its source table."""
    source, model = BRONZE_MODELS[name]
    return model(sources(source), run_time)


def matchable_videos(raw_videos: DataFrame) -> DataFrame:
    """Derive the bronze columns used to match and score raw videos, along with each row's ``origin``.

    Rows that bronze would drop are retained with null titles, so that they can supersede an earlier valid version.
    """
    is_valid = has_required_columns("youtube_videos")
    return clean_videos(raw_videos).select(
        "video_id",
        F.when(is_valid, F.lower("title")).alias("video_title"),
        F.when(is_valid, F.lower("channel_title")).alias("channel_title"),
        utc_wall_time("published_at").alias("published_at"),
        "engagement_rate",
        "origin",
    )


class Bronze:
    """The bronze tables, stored or computed. Each is loaded lazily, so a report needs only the tables it uses."""

    def __init__(self, tables: TableReader) -> None:
        self._open = tables

    @classmethod
    def computed(cls, sources: TableReader, run_time: datetime | None = None) -> Bronze:
        """Build the tables as query plans over their sources, without persisting them."""
        return cls(
            partial(bronze_table, sources, run_time=run_time or datetime.now(UTC))
        )

    @cached_property
    def catalogue(self) -> DataFrame:
        return self._open("spotify_tracks_bronze")

    @cached_property
    def albums(self) -> DataFrame:
        return self._open("spotify_search_bronze")

    @cached_property
    def charts(self) -> DataFrame:
        return self._open("deezer_charts_bronze")

    @cached_property
    def genre_tracks(self) -> DataFrame:
        return self._open("deezer_genre_bronze")

    @cached_property
    def videos(self) -> DataFrame:
        return self._open("youtube_clean_bronze")

    @cached_property
    def video_genres(self) -> DataFrame:
        return self._open("youtube_search_bronze")

    @cached_property
    def videos_with_genre(self) -> DataFrame:
        """All videos with their ``genre``, null if absent from the search results. The join is one-to-one."""
        return self.videos.join(
            self.video_genres.select("video_id", "genre"), "video_id", "left"
        )

    @cached_property
    def track_keys(self) -> list[KeySample]:
        """Samples of the catalogue, chart and genre track name columns, shared across joins for hot key detection.

        The catalogue sample also includes the release date.
        """
        key_columns = ["track_title", "artist_name", "album_name"]
        deezer_samples = [
            KeySample(tracks, key_columns, shared=True)
            for tracks in (self.charts, self.genre_tracks)
        ]
        return [
            KeySample(self.catalogue, [*key_columns, "release_date"], shared=True),
            *deezer_samples,
        ]

    @cached_property
    def crowded_artists(self) -> DataFrame | None:
        """Artists whose row count, or join fan-out per song or album, is too large for one task; None if no skew."""
        artist_col = "artist_name"
        all_sources = [
            *self.track_keys,
            self.albums.select(F.col("search_query").alias("album_name"), artist_col),
        ]
        specs = [
            ([artist_col], all_sources, []),
            (["track_title", artist_col], self.track_keys, self.track_keys[1:]),
            (["album_name", artist_col], all_sources, all_sources[-1:]),
        ]
        grids = [
            hot_keys.grid
            for hot_keys in HotKeys.find_all(specs, however_small=True)
            if hot_keys.grid is not None
        ]
        return union_tables(*grids).select(artist_col) if grids else None


def has_required_columns(table_name: str) -> Column:
    """Check that the table's ``REQUIRED_COLUMNS`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    condition = F.lit(True)
    for name in REQUIRED_COLUMNS[table_name]:
        condition &= F.col(name).isNotNull()
    return condition


def _normalized_name_columns(title_col: str, *, trim: bool) -> list[Column]:
    renames = {title_col: "track_title", "artist": "artist_name", "album": "album_name"}
    return [
        normalize_name(source, trim=trim).alias(target)
        for source, target in renames.items()
    ]


def _ingested_at(run_time: datetime) -> Column:
    return F.lit(as_utc(run_time).isoformat()).cast("timestamp").alias("ingested_at")
