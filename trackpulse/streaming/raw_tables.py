"""Streams that incrementally update the raw tables, using the same merge rules as the daily ingest jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.merge import MergeRule, keep_last, union_tables
from trackpulse.plans import deezer, spotify, youtube
from trackpulse.sources.raw import read_raw, read_raw_with_origin
from trackpulse.sources.schemas import RAW_TABLES
from trackpulse.sources.search_cache import SEARCH_CACHE, write_by_genre
from trackpulse.sources.tables import TableFolder
from trackpulse.streaming.base import ResponseStream
from trackpulse.streaming.live_table import MergeOnReadTable


class _KeyedStream(ResponseStream):
    """Base stream for a raw table that ``merge`` deduplicates by ID, ordering rows by origin."""

    merge: ClassVar[MergeRule]

    def __init__(self, stored: TableFolder, output: TableFolder) -> None:
        super().__init__(stored, output)
        self.rows = MergeOnReadTable(
            self.state, "rows", tuple(RAW_TABLES[self.name].names[:1]), self.merge
        )

    def prepare(self) -> None:
        self.rows.create(
            lambda: read_raw_with_origin(self.stored, self.name, missing_ok=True)
        )

    def table(self) -> DataFrame:
        return self.rows.read()


class ChartStream(_KeyedStream):
    """Maintains the chart table, keeping the row from the latest request for each track."""

    name, platform = "deezer_charts", "deezer"
    merge = staticmethod(deezer.latest_tracks)

    def apply(self, batch: DataFrame) -> None:
        self.rows.add(deezer.incoming_tracks(deezer.flatten_chart_tracks(batch)))


class AlbumStream(_KeyedStream):
    """Maintains the album table, keeping each album's stored row or else the row from its earliest request."""

    name, platform = "spotify_search", "spotify"
    merge = staticmethod(spotify.earliest_albums)

    def apply(self, batch: DataFrame) -> None:
        self.rows.add(spotify.incoming_albums(batch))


class VideoStream(_KeyedStream):
    """Maintains the video table with engagement rates, keeping the latest complete record for each video."""

    name, platform = "youtube_videos", "youtube"
    merge = staticmethod(youtube.latest_videos)

    def apply(self, batch: DataFrame) -> None:
        self.rows.add(youtube.incoming_videos(batch))

    def table(self) -> DataFrame:
        return youtube.with_engagement_rate(super().table())


class GenreTrackStream(_KeyedStream):
    """Maintains the genre table by joining genre listings to top tracks. Join state never expires."""

    name, platform = "deezer_genres", "deezer"
    merge = staticmethod(deezer.latest_tracks)

    def __init__(self, stored: TableFolder, output: TableFolder) -> None:
        super().__init__(stored, output)
        self.listings = MergeOnReadTable(
            self.state, "listings", tuple(deezer.RUN_ARTIST_KEYS), deezer.last_listings
        )
        self.top_tracks = MergeOnReadTable(
            self.state,
            "top_tracks",
            (*deezer.RUN_ARTIST_KEYS, "id"),
            deezer.last_top_tracks,
        )

    def apply(self, batch: DataFrame) -> None:
        updates = {
            self.listings: deezer.genre_listings(batch),
            self.top_tracks: deezer.artist_top_tracks(batch),
        }
        tracks = deezer.genre_tracks(
            *_update_and_read_join_state(updates, deezer.RUN_ARTIST_KEYS)
        )
        self.rows.add(deezer.incoming_genre_tracks(tracks))


class AlbumTrackStream(_KeyedStream):
    """Maintains the track table by joining album search results to track pages. Join state never expires.

    A late response can supersede a page and retract its tracks, which may restore rows they had overridden.
    Fetched tracks are therefore stored by page, and each micro-batch replaces the pages of the affected albums.
    """

    name, platform = "spotify_tracks", "spotify"
    merge = staticmethod(spotify.earliest_tracks)

    def __init__(self, stored: TableFolder, output: TableFolder) -> None:
        super().__init__(stored, output)
        page_keys = (*spotify.RUN_ALBUM_KEYS, "page")
        self.findings = MergeOnReadTable(
            self.state,
            "findings",
            tuple(spotify.RUN_ALBUM_KEYS),
            spotify.first_findings,
        )
        self.pages = MergeOnReadTable(
            self.state, "pages", page_keys, spotify.first_page_deliveries
        )
        self.found_pages = MergeOnReadTable(
            self.state,
            "found_pages",
            page_keys,
            lambda df: keep_last(df, page_keys, ["revision"]),
        )

    def apply(self, batch: DataFrame) -> None:
        updates = {
            self.findings: spotify.flatten_album_search(batch),
            self.pages: spotify.album_pages(batch),
        }
        matched_pages = spotify.join_first_search_result(
            *_update_and_read_join_state(updates, spotify.RUN_ALBUM_KEYS)
        )
        self.found_pages.add(
            matched_pages.withColumn(
                "revision", F.lit(self.found_pages.next_revision())
            )
        )

    def table(self) -> DataFrame:
        if not self.state.exists(self.found_pages.name):
            return super().table()
        return self.merge(
            union_tables(
                super().table(), spotify.incoming_tracks(self.found_pages.read())
            )
        )


class VideoGenreStream(ResponseStream):
    """Maintains the search cache and each video's best genre, which only a higher-ranked genre can replace."""

    name, platform = "youtube_search", "youtube"

    def __init__(self, stored: TableFolder, output: TableFolder) -> None:
        super().__init__(stored, output)
        self.cache = MergeOnReadTable(
            self.state,
            "cache",
            ("video_id", "genre"),
            youtube.distinct_hits,
            write_by_genre,
        )
        self.genres = MergeOnReadTable(
            self.state, "rows", ("video_id",), youtube.resolve_video_genre
        )

    def prepare(self) -> None:
        self.cache.create(lambda: read_raw(self.stored, SEARCH_CACHE, missing_ok=True))
        self.genres.create(self.cache.read)

    def apply(self, batch: DataFrame) -> None:
        self.genres.add(self.cache.add(youtube.flatten_video_search(batch)))

    def table(self) -> DataFrame:
        return self.genres.read()


def _update_and_read_join_state(
    updates: dict[MergeOnReadTable, DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Upsert a micro-batch into each side of a join, and return each side's old and new rows for the affected keys.

    Rows only join within a run, so filtering on the batch's ``run_id`` range lets the scan skip unrelated files.
    """
    affected_keys = union_tables(
        *[table.add(df).select(*keys) for table, df in updates.items()]
    )
    in_run_range = F.col("run_id").between(
        *affected_keys.agg(F.min("run_id"), F.max("run_id")).first()
    )
    return [
        table.unmerged().filter(in_run_range).join(affected_keys, list(keys), "semi")
        for table in updates
    ]
