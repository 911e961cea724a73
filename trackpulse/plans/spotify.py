"""Flatten Spotify responses and merge them into the album and track tables, keeping the earliest row per id."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackpulse.functions.origin import fetched_origin
from trackpulse.functions.text import first_artist
from trackpulse.operators.merge import keep_first
from trackpulse.operators.skew import lookup_join
from trackpulse.sources.responses import (
    RESPONSE_ID,
    SPOTIFY_ALBUM_SEARCH,
    SPOTIFY_ALBUM_TRACKS,
    SPOTIFY_RECOMMENDATIONS,
    Endpoint,
    explode_items,
    parse_successful_responses,
    deduplicate_responses,
)
from trackpulse.sources.schemas import RAW_TABLES
from trackpulse.sources.scratch import materialize

# API page sizes: 50 tracks per album page and at most 100 recommendations per page.
ALBUM_PAGE_SIZE = 50
MAX_RECOMMENDATIONS_PER_PAGE = 100

# Search results and track pages are only joined within the same collector run.
RUN_ALBUM_KEYS = ["run_id", "album_id"]
_TRACK_POSITION_COLUMNS = [*RESPONSE_ID, "album_pos", "page", "track_pos"]


def earliest_albums(rows: DataFrame) -> DataFrame:
    """Apply the album table's merge rule: keep the row with the earliest origin per album id."""
    return keep_first(rows, ["album_id"])


def earliest_tracks(rows: DataFrame) -> DataFrame:
    """Apply the track table's merge rule: keep the row with the earliest origin per track id."""
    return keep_first(rows, ["track_id"])


def flatten_album_search(responses: DataFrame) -> DataFrame:
    """Return one row per album in each search response, with its ``run_id``, ``request_no`` and ``album_pos``."""
    return explode_items(responses, SPOTIFY_ALBUM_SEARCH).select(
        *RESPONSE_ID,
        F.col("pos").alias("album_pos"),
        F.col("item.id").alias("album_id"),
        "item.name",
        first_artist("item.artists").alias("artist"),
        "item.release_date",
        "item.total_tracks",
        F.col("request_key").alias("query"),
    )


def incoming_albums(responses: DataFrame) -> DataFrame:
    """Convert album search results into rows to merge into the album table."""
    origin = fetched_origin(*RESPONSE_ID, "album_pos")
    return flatten_album_search(responses).select(
        *RAW_TABLES["spotify_search"].names, origin
    )


def album_pages(responses: DataFrame) -> DataFrame:
    """Parse album track pages from successful responses."""
    return _parse_pages(responses, SPOTIFY_ALBUM_TRACKS, "album_id").dropna(
        subset="album_id"
    )


def first_page_deliveries(pages: DataFrame, key: str = "album_id") -> DataFrame:
    """Deduplicate pages within each run, keeping the earliest successful request."""
    return keep_first(pages, ["run_id", key, "page"], ["page_request_no"])


def first_findings(albums: DataFrame) -> DataFrame:
    """Keep the first search result per run and album, since the merge would discard tracks from later results."""
    return keep_first(
        albums.dropna(subset="album_id"), RUN_ALBUM_KEYS, ["request_no", "album_pos"]
    )


def mask_unreachable_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page, setting ``items`` to null unless all preceding pages are present and full."""
    full_pages_before = F.count_if(F.size("items") >= ALBUM_PAGE_SIZE).over(
        _preceding_pages_window("album_id")
    )
    items = F.when(full_pages_before == F.col("page"), F.col("items"))
    return first_page_deliveries(pages).select(
        *RUN_ALBUM_KEYS, "page", items.alias("items")
    )


def flatten_page_tracks(
    matched_pages: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode pages joined to their search result into tracks with the album's name, release date and search query."""
    return matched_pages.select(
        "*", F.posexplode("items").alias("track_pos", "track")
    ).select(
        *_TRACK_POSITION_COLUMNS,
        "track.track_id",
        "track.name",
        "track.artist",
        F.col("name").alias("album"),
        "release_date",
        "track.duration_ms",
        "track.popularity",
        "query",
        *extra_cols,
    )


def flatten_album_tracks(responses: DataFrame) -> DataFrame:
    """Return one row per search result and album track. An album in two results yields its tracks twice."""
    albums = materialize(
        flatten_album_search(deduplicate_responses(responses, SPOTIFY_ALBUM_SEARCH)),
        "found-albums",
    )
    pages = mask_unreachable_pages(album_pages(responses))
    return flatten_page_tracks(
        lookup_join(albums, pages, RUN_ALBUM_KEYS, "inner", ["request_no", "album_pos"])
    )


def join_first_search_result(albums: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each page to the first search result for its album in the same run."""
    return mask_unreachable_pages(pages).join(first_findings(albums), RUN_ALBUM_KEYS)


def incoming_tracks(
    matched_pages: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert matched pages into track rows to merge, passing through the page columns in ``extra_cols``."""
    columns = [
        *RAW_TABLES["spotify_tracks"].names,
        fetched_origin(*_TRACK_POSITION_COLUMNS),
        *extra_cols,
    ]
    return flatten_page_tracks(matched_pages, extra_cols).select(columns)


def winning_tracks(responses: DataFrame) -> DataFrame:
    """Extract candidate track rows for the merge, using only the first search result per run and album."""
    return incoming_tracks(
        join_first_search_result(
            flatten_album_search(responses), album_pages(responses)
        )
    )


def flatten_recommendations(
    responses: DataFrame, per_page: int = 50, max_results: int = 2000
) -> DataFrame:
    """Return the recommended tracks for each run and genre, including duplicates.

    Whole pages are read in order until a page is missing, ``max_results`` tracks have been read, or the number
    of pages needed to hold ``max_results`` tracks is reached.
    """
    page_limit = math.ceil(max_results / min(per_page, MAX_RECOMMENDATIONS_PER_PAGE))
    pages = _parse_pages(
        responses.filter(F.col("page") < page_limit), SPOTIFY_RECOMMENDATIONS, "genre"
    )
    preceding_window = _preceding_pages_window("genre")
    tracks_before = F.coalesce(F.sum(F.size("items")).over(preceding_window), F.lit(0))
    should_read = (F.count("*").over(preceding_window) == F.col("page")) & (
        tracks_before < max_results
    )
    return (
        first_page_deliveries(pages, "genre")
        .withColumn("is_read", should_read)
        .filter("is_read")
        .select("run_id", "genre", "page", F.posexplode("items").alias("pos", "track"))
        .select("run_id", "genre", "page", "pos", "track.*")
    )


def _parse_pages(responses: DataFrame, endpoint: Endpoint, key: str) -> DataFrame:
    return parse_successful_responses(
        responses.filter(F.col("page") >= 0), endpoint
    ).select(
        "run_id",
        F.col("request_key").alias(key),
        "page",
        F.col("request_no").alias("page_request_no"),
        F.transform("items", _track_struct).alias("items"),
    )


def _track_struct(item: Column) -> Column:
    return F.struct(
        item["id"].alias("track_id"),
        item["name"].alias("name"),
        first_artist(item["artists"]).alias("artist"),
        item["duration_ms"].alias("duration_ms"),
        item["popularity"].alias("popularity"),
    )


def _preceding_pages_window(key: str) -> WindowSpec:
    """Return a window over a paginated request's preceding pages. Assumes duplicates and retries are removed."""
    return (
        Window.partitionBy("run_id", key)
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
