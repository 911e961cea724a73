"""Flatten Deezer responses and upsert them into the chart, genre and album tables, keeping the latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.origin import fetched_origin
from trackpulse.operators.merge import keep_last, union_tables
from trackpulse.operators.skew import HotKeys, KeySources, lookup_join
from trackpulse.sources.responses import (
    DEEZER_ALBUM_TRACKS,
    DEEZER_ARTIST_TOP,
    DEEZER_CHART,
    DEEZER_GENRE_ARTISTS,
    RESPONSE_ID,
    Endpoint,
    explode_items,
    deduplicate_responses,
)
from trackpulse.sources.schemas import RAW_TABLES
from trackpulse.sources.scratch import materialize

# Genre listings and top tracks are joined only within the same collector run.
RUN_ARTIST_KEYS = ["run_id", "artist_id"]
GENRE_TRACK_POSITION_COLUMNS = [
    "run_id",
    "genre_request_no",
    "artist_pos",
    "request_no",
    "pos",
]
_POSITION_COLUMNS = [*RESPONSE_ID, "pos"]


def latest_tracks(rows: DataFrame) -> DataFrame:
    """Deduplicate by track id, keeping the row with the latest origin. All three tables use this merge rule."""
    return keep_last(rows, ["id"])


def flatten_chart_tracks(responses: DataFrame) -> DataFrame:
    """Return one row per track in each chart response, with its ``run_id``, ``request_no`` and ``pos``."""
    return _flatten_tracks(responses, DEEZER_CHART)


def incoming_tracks(tracks: DataFrame) -> DataFrame:
    """Project flattened chart or album tracks to the raw table schema, adding ``origin`` for the merge."""
    return tracks.select(
        *RAW_TABLES["deezer_charts"].names, fetched_origin(*_POSITION_COLUMNS)
    )


def merge_charts(existing: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert chart responses into the existing table, keeping the latest values of every track ever charted."""
    return latest_tracks(
        union_tables(existing, incoming_tracks(flatten_chart_tracks(responses)))
    )


def chart_albums(charts: DataFrame) -> DataFrame:
    """Return the distinct albums on the chart, whose tracks should be fetched."""
    return charts.select("album").dropna().distinct()


def filter_album_responses(
    charts: DataFrame, responses: DataFrame, *, charted: bool
) -> DataFrame:
    """Return the album responses for albums on the chart if ``charted`` is true, otherwise all other ones."""
    album_responses = responses.filter(F.col("endpoint") == DEEZER_ALBUM_TRACKS.name)
    albums = chart_albums(charts).withColumnRenamed("album", "request_key")
    return lookup_join(
        album_responses,
        albums,
        ["request_key"],
        "semi" if charted else "anti",
        RESPONSE_ID,
    )


def flatten_chart_album_tracks(charts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per track in each album response, limited to albums on the chart."""
    return _flatten_tracks(
        filter_album_responses(charts, responses, charted=True), DEEZER_ALBUM_TRACKS
    )


def requested_album_tracks(responses: DataFrame) -> DataFrame:
    """Return one row per track in each album response, charted or not. ``request_key`` is the requested album."""
    return _flatten_tracks(responses, DEEZER_ALBUM_TRACKS, F.col("request_key"))


def genre_listings(responses: DataFrame) -> DataFrame:
    """Return one row per artist in each genre listing."""
    return (
        explode_items(responses, DEEZER_GENRE_ARTISTS)
        .select(
            "run_id",
            F.col("item.id").cast("string").alias("artist_id"),
            F.col("request_key").try_cast("bigint").alias("genre_id"),
            F.col("request_no").alias("genre_request_no"),
            F.col("pos").alias("artist_pos"),
        )
        .dropna(subset="artist_id")
    )


def artist_top_tracks(responses: DataFrame) -> DataFrame:
    """Return one row per track in each artist's top tracks responses."""
    tracks = _flatten_tracks(
        responses, DEEZER_ARTIST_TOP, F.col("request_key").alias("artist_id")
    )
    return tracks.dropna(subset="artist_id")


def last_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing per run and artist. The merge would discard tracks joined to earlier listings."""
    return keep_last(listings, RUN_ARTIST_KEYS, ["genre_request_no", "artist_pos"])


def last_top_tracks(top_tracks: DataFrame) -> DataFrame:
    """Return the latest row per run, artist and track."""
    return keep_last(top_tracks, [*RUN_ARTIST_KEYS, "id"], ["request_no", "pos"])


def genre_tracks(
    listings: DataFrame, top_tracks: DataFrame, key_sources: KeySources = ()
) -> DataFrame:
    """Join top tracks to their artist's latest genre listing in the same run.

    Both sides are deduplicated first, so duplicates and repeated listings cannot cause join fan-out.
    If given, ``key_sources`` are sampled instead of ``top_tracks`` to detect hot keys.
    """
    hot_keys = HotKeys.find(RUN_ARTIST_KEYS, key_sources or [top_tracks])
    return hot_keys.lookup(
        last_top_tracks(top_tracks), last_listings(listings), "inner", ["id"]
    )


def flatten_genre_tracks(responses: DataFrame) -> DataFrame:
    """Join every artist listing to all of that artist's top tracks in the run, dropping only duplicate responses."""
    listings = materialize(
        genre_listings(deduplicate_responses(responses, DEEZER_GENRE_ARTISTS)),
        "listings",
    )
    top_tracks = materialize(
        artist_top_tracks(deduplicate_responses(responses, DEEZER_ARTIST_TOP)),
        "top-tracks",
    )
    hot_keys = HotKeys.find(RUN_ARTIST_KEYS, [top_tracks], [listings])
    joined = hot_keys.join(
        top_tracks, listings, "inner", GENRE_TRACK_POSITION_COLUMNS, multiplies=True
    )
    return joined.select(
        *GENRE_TRACK_POSITION_COLUMNS, "artist_id", *RAW_TABLES["deezer_genres"].names
    )


def incoming_genre_tracks(tracks: DataFrame) -> DataFrame:
    """Project genre tracks to the raw table schema, adding ``origin`` for the merge."""
    return tracks.select(
        *RAW_TABLES["deezer_genres"].names,
        fetched_origin(*GENRE_TRACK_POSITION_COLUMNS),
    )


def winning_genre_tracks(responses: DataFrame) -> DataFrame:
    """Return the genre tracks that the merge could select. Hot keys are detected without parsing response bodies."""
    request_keys = responses.select("run_id", F.col("request_key").alias("artist_id"))
    return incoming_genre_tracks(
        genre_tracks(
            genre_listings(responses), artist_top_tracks(responses), [request_keys]
        )
    )


def _flatten_tracks(
    responses: DataFrame, endpoint: Endpoint, *extra_columns: Column
) -> DataFrame:
    return explode_items(responses, endpoint).select(
        *_POSITION_COLUMNS,
        *extra_columns,
        "item.id",
        "item.title",
        F.col("item.artist.name").alias("artist"),
        F.col("item.album.title").alias("album"),
        "item.link",
        "item.duration",
    )
