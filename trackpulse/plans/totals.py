"""Aggregates of the silver table for reports, computed without materializing the track-video join.

An artist with n tracks and n channel videos has up to n * n pairs. By inclusion-exclusion, the pair count is channel
matches plus title matches minus matches on both, and each term is a running total. Tracks and videos are partitioned
by artist, by title and by song, with the ``calendar`` column holding the match type. Within a partition, a video
matches the tracks released on or after its first matching release date; title partitions ignore dates. Sums and
maxima over the pairs therefore cost about as much as scanning the tracks and the videos.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.functions.evaluation import evaluate_once
from trackpulse.functions.metrics import (
    WEIGHT_COLUMN,
    ViralityRule,
    is_recent,
    trend_score,
    virality_label,
)
from trackpulse.operators.merge import union_tables
from trackpulse.operators.sieve import BloomFilter, is_costly_to_shuffle
from trackpulse.operators.skew import HotKeys, KeySources, lookup_join
from trackpulse.plans.bronze import Bronze
from trackpulse.plans.silver import (
    SONG_KEYS,
    drop_junk_tracks,
    first_matching_release,
    score_matches,
    unified_tracks,
)
from trackpulse.sources.scratch import materialize

_BY_CHANNEL, _BY_TITLE, _BY_BOTH = range(3)


def artist_match_totals(
    tracks: DataFrame, videos: DataFrame, track_keys: KeySources = ()
) -> DataFrame:
    """Aggregate the matches between ``tracks`` and bronze ``videos`` per artist.

    Returns the artist's ``track_rows``, the counts with a title match, a channel match or neither (``title_rows``,
    ``channel_rows``, ``unmatched_rows``), and the ``pair_count`` and ``rate_sum`` of all matching pairs.
    """
    sum_columns = [
        "track_rows",
        "title_rows",
        "channel_rows",
        "unmatched_rows",
        "pair_count",
        "rate_sum",
    ]
    daily_totals = _track_totals(tracks, videos, track_keys)
    return daily_totals.groupBy("artist_name").agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )


def artist_averages(
    tracks: DataFrame, videos: DataFrame, track_keys: KeySources = ()
) -> DataFrame:
    """Compute the gold table's ``avg_engagement`` and ``avg_trend_score`` for each artist in ``tracks``."""
    silver_row_count = F.col("pair_count") + F.col("unmatched_rows")
    return artist_match_totals(tracks, videos, track_keys).select(
        "artist_name",
        F.try_divide("rate_sum", "pair_count").alias("avg_engagement"),
        trend_score(F.col("rate_sum") / silver_row_count).alias("avg_trend_score"),
    )


def artist_track_counts(tracks: DataFrame) -> DataFrame:
    return tracks.groupBy("artist_name").agg(
        F.count_distinct("track_id").alias("track_count")
    )


def artist_scores(bronze: Bronze) -> DataFrame:
    """Build the artist gold table without track counts."""
    return artist_averages(
        drop_junk_tracks(unified_tracks(bronze)), bronze.videos, bronze.track_keys
    )


def artist_performance(bronze: Bronze) -> DataFrame:
    """Build the artist gold table."""
    tracks = materialize(
        drop_junk_tracks(unified_tracks(bronze)).select(
            "track_id", *SONG_KEYS, "release_date"
        ),
        "tracks",
    )
    return artist_track_counts(tracks).join(
        artist_averages(tracks, bronze.videos), "artist_name"
    )


def silver_by_release(bronze: Bronze, genres: Collection[str] = ()) -> DataFrame:
    """Pre-aggregate silver rows by artist and release date, optionally filtered to ``genres``.

    Each group has its row count in ``WEIGHT_COLUMN`` and its mean engagement rate and trend score. A group never
    mixes rows with and without a video.
    """
    videos = (
        bronze.videos_with_genre.filter(F.col("genre").isin(*genres))
        if genres
        else bronze.videos
    )
    avg_rate = F.try_divide("rate_sum", "pair_count")
    weight = (
        F.col("pair_count") if genres else F.col("pair_count") + F.col("unmatched_rows")
    )
    return (
        _track_totals(
            drop_junk_tracks(unified_tracks(bronze)), videos, bronze.track_keys
        )
        .filter(weight > 0)
        .select(
            "artist_name",
            "release_date",
            avg_rate.alias("youtube_engagement_rate"),
            trend_score(avg_rate).alias("trend_score"),
            weight.alias(WEIGHT_COLUMN),
        )
    )


def matches_by_genre(
    tracks: DataFrame, bronze: Bronze, flag: Column, **video_columns: Column
) -> DataFrame:
    """Aggregate the rows that ``match_videos`` would return by genre, ``video_columns`` and ``is_flagged``.

    Each group has its row count in ``WEIGHT_COLUMN`` and its mean engagement rate. ``is_flagged`` is whether the
    track satisfies ``flag``. Rows without a video form a single group with null grouping keys.
    """
    video_columns = {"youtube_genre": F.col("genre"), **video_columns}
    videos = _videos_as_track_columns(
        bronze.videos_with_genre,
        *[value.alias(name) for name, value in video_columns.items()],
    )
    match_type = F.col("calendar")
    flagged_count = F.col("flagged_rows_ahead")

    def build_matched_group(is_flagged: bool, track_count: Column) -> Column:
        signed_count = F.when(match_type == _BY_BOTH, -track_count).otherwise(
            track_count
        )
        return build_group(
            F.lit(is_flagged),
            signed_count * F.col("videos"),
            signed_count * F.col("rates"),
        )

    def build_group(is_flagged: Column, row_count: Column, rate_sum: Column) -> Column:
        return F.struct(
            is_flagged.alias("is_flagged"),
            row_count.alias(WEIGHT_COLUMN),
            rate_sum.alias("rate_sum"),
        )

    groups = F.when(
        F.col("is_track"),
        F.array(build_group(F.lit(None), _unmatched_rows(), F.lit(None))),
    ).otherwise(
        F.array(
            build_matched_group(True, flagged_count),
            build_matched_group(False, F.col("rows_ahead") - flagged_count),
        )
    )
    return (
        _daily_running_totals(
            tracks, videos, bronze.track_keys, flag, list(video_columns)
        )
        .select(*video_columns, F.inline(groups))
        .groupBy(*video_columns, "is_flagged")
        .agg(
            F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
            F.sum("rate_sum").alias("rate_sum"),
        )
        .filter(F.col(WEIGHT_COLUMN) > 0)
        .withColumn("youtube_engagement_rate", F.try_divide("rate_sum", WEIGHT_COLUMN))
    )


def silver_by_genre(
    bronze: Bronze, analysis_date: date, rule: ViralityRule = ViralityRule()
) -> DataFrame:
    """Pre-aggregate silver rows by genre and virality label, with row counts (``WEIGHT_COLUMN``) and mean scores."""
    rate = F.col("engagement_rate")
    groups = matches_by_genre(
        drop_junk_tracks(unified_tracks(bronze)),
        bronze,
        is_recent(F.col("release_date"), analysis_date, rule),
        if_recent=virality_label(rate, F.lit(True), rule),
        if_older=virality_label(rate, F.lit(False), rule),
    )
    label = F.when(F.col("is_flagged"), F.col("if_recent")).otherwise(F.col("if_older"))
    return groups.select(
        "youtube_genre",
        "youtube_engagement_rate",
        trend_score(F.col("youtube_engagement_rate")).alias("trend_score"),
        F.coalesce(label, virality_label(F.lit(None), F.lit(False), rule)).alias(
            "virality_potential"
        ),
        F.lit(analysis_date).alias("analysis_date"),
        WEIGHT_COLUMN,
    )


def best_silver_rows(bronze: Bronze, analysis_date: date) -> DataFrame:
    """Return silver-like rows with each track's highest engagement rate per genre, for reports that take maxima.

    Each track gets its best title match and its best channel match per genre, plus one row without a video.
    """
    tracks = materialize(drop_junk_tracks(unified_tracks(bronze)), "tracks")
    videos = materialize(
        _videos_as_track_columns(
            bronze.videos_with_genre, F.col("genre").alias("youtube_genre")
        ),
        "uploads",
    )
    channel_keys = ["artist_name", "youtube_genre"]
    release_keys = ["artist_name", "release_date"]
    rate_column = "youtube_engagement_rate"
    releases = (
        tracks.select(release_keys)
        .distinct()
        .join(videos.select(channel_keys).distinct(), "artist_name")
    )
    max_by_release = (
        union_tables(releases, videos)
        .dropna(subset=release_keys)
        .groupBy(*channel_keys, "release_date")
        .agg(F.max("rate").alias(rate_column))
        .withColumn(
            rate_column,
            F.max(rate_column).over(
                Window.partitionBy(*channel_keys).orderBy("release_date")
            ),
        )
        .dropna(subset=rate_column)
    )
    max_by_title = videos.groupBy("track_title", "youtube_genre").agg(
        F.max("rate").alias(rate_column)
    )
    matches = union_tables(
        lookup_join(tracks, max_by_release, release_keys, "inner", ["track_title"]),
        lookup_join(tracks, max_by_title, ["track_title"], "inner", ["artist_name"]),
        tracks,
    )
    return score_matches(matches, analysis_date)


def _videos_as_track_columns(videos: DataFrame, *extra_columns: Column) -> DataFrame:
    """Alias video columns to the track join keys. ``release_date`` is the earliest release a video matches by channel."""
    return videos.select(
        F.col("channel_title").alias("artist_name"),
        evaluate_once(F.col("video_title")).alias("track_title"),
        first_matching_release(F.col("published_at")).alias("release_date"),
        F.col("engagement_rate").alias("rate"),
        *extra_columns,
    )


def _track_totals(
    tracks: DataFrame, videos: DataFrame, track_keys: KeySources
) -> DataFrame:
    """Compute partial aggregates for ``artist_match_totals``, each covering one artist and release date."""
    row_count = F.col("rows")
    is_channel = F.col("calendar") == _BY_CHANNEL

    def compute_pair_total(title_column: str, running_column: str) -> Column:
        # Song-level rows add only the title matches not already counted as channel matches.
        return F.when(is_channel, row_count * F.col(running_column)).otherwise(
            F.col(title_column) - row_count * F.col(running_column)
        )

    return (
        _daily_running_totals(
            tracks, _videos_as_track_columns(videos), track_keys, F.lit(False), []
        )
        .filter(F.col("is_track") & (F.col("calendar") != _BY_TITLE))
        .select(
            "artist_name",
            "release_date",
            F.when(is_channel, row_count).otherwise(0).alias("track_rows"),
            F.when(is_channel, F.col("titled_rows")).otherwise(0).alias("title_rows"),
            F.when(is_channel & (F.col("videos_so_far") > 0), row_count)
            .otherwise(0)
            .alias("channel_rows"),
            _unmatched_rows().alias("unmatched_rows"),
            compute_pair_total("title_videos", "videos_so_far").alias("pair_count"),
            compute_pair_total("title_rates", "rates_so_far").alias("rate_sum"),
        )
    )


def _unmatched_rows() -> Column:
    has_no_channel_match = (F.col("calendar") == _BY_CHANNEL) & (
        F.col("videos_so_far") == 0
    )
    return F.when(has_no_channel_match, F.col("rows") - F.col("titled_rows")).otherwise(
        0
    )


def _with_title_totals(
    tracks: DataFrame, videos: DataFrame, track_keys: KeySources
) -> DataFrame:
    """Left join each title's video count and rate sum onto ``tracks``, which must have a ``flag`` column.

    ``copies`` is the number of tracks that each output row represents.
    """
    title_keys = ["track_title"]
    release_keys = ["artist_name", "release_date"]
    title_totals = videos.groupBy(title_keys).agg(
        F.count("*").alias("title_videos"), F.sum("rate").alias("title_rates")
    )
    hot_titles = HotKeys.find(title_keys, track_keys or [tracks])
    if not is_costly_to_shuffle(tracks):
        return hot_titles.lookup(
            tracks.withColumn("copies", F.lit(1)), title_totals, "left", ["artist_name"]
        )

    def null_unless_candidate(name: str) -> Column:
        return F.when(F.col("is_candidate"), F.col(name))

    # Nulling titles that match no video lets most tracks aggregate to one row per artist and release date.
    marked = BloomFilter.of(videos, title_keys).mark(tracks, title_keys, "is_candidate")
    grouped = marked.groupBy(
        null_unless_candidate("track_title").alias("track_title"), *release_keys, "flag"
    )
    # Null titles would skew the join into one task, so salt them and discard any accidental matches on the salt.
    salted_title = F.coalesce("track_title", F.hash(*release_keys).cast("string"))
    salted = grouped.agg(F.count("*").alias("copies")).withColumns(
        {"track_title": salted_title, "is_candidate": F.col("track_title").isNotNull()}
    )
    joined = hot_titles.lookup(salted, title_totals, "left", ["artist_name"])
    return joined.withColumns(
        {name: null_unless_candidate(name) for name in title_totals.columns}
    )


def _daily_running_totals(
    tracks: DataFrame,
    videos: DataFrame,
    track_keys: KeySources,
    flag: Column,
    video_columns: Sequence[str],
) -> DataFrame:
    """Aggregate each match partition's tracks by day and videos by day and ``video_columns``, with running totals."""
    tracks_with_totals = _with_title_totals(
        tracks.withColumn("flag", flag), videos, track_keys
    )
    is_track = F.col("is_track")
    match_type = F.col("calendar")
    # Most track titles match no video and need no title partition. Every track is counted in its artist's partition.
    by_title = F.when(is_track, F.col("title_videos").isNotNull()).otherwise(
        F.col("track_title").isNotNull()
    )
    by_channel = is_track | (
        F.col("artist_name").isNotNull() & F.col("release_date").isNotNull()
    )
    match_types = [
        F.when(by_channel, _BY_CHANNEL),
        F.when(by_title, _BY_TITLE),
        F.when(by_channel & by_title, _BY_BOTH),
    ]

    # The window has only a few rows per day. Tracks with a null date sort first, before any video is counted.
    window = Window.partitionBy("calendar", *SONG_KEYS).orderBy(
        F.asc_nulls_first("release_date"), "is_track"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        f"{name}_so_far": F.sum(name).over(running_window)
        for name in ("videos", "rates")
    }
    totals |= {
        f"{name}_ahead": F.sum(name).over(full_window)
        - F.sum(name).over(running_window)
        for name in ("rows", "flagged_rows")
    }

    def count_tracks(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return (
        union_tables(
            tracks_with_totals.withColumn("is_track", F.lit(True)),
            videos.withColumn("is_track", F.lit(False)),
        )
        .withColumn("calendar", F.explode(F.array(match_types)))
        .filter(match_type.isNotNull())
        .groupBy(
            "calendar",
            F.when(match_type != _BY_CHANNEL, F.col("track_title")).alias(
                "track_title"
            ),
            *[
                F.when(match_type != _BY_TITLE, F.col(name)).alias(name)
                for name in ("artist_name", "release_date")
            ],
            "is_track",
            *video_columns,
        )
        .agg(
            count_tracks(is_track).alias("rows"),
            count_tracks(F.col("flag")).alias("flagged_rows"),
            count_tracks(F.col("title_videos").isNotNull()).alias("titled_rows"),
            *[
                F.sum(F.col("copies") * F.col(name)).alias(name)
                for name in ("title_videos", "title_rates")
            ],
            F.count("rate").alias("videos"),
            F.zeroifnull(F.sum("rate")).alias("rates"),
        )
        .withColumns(totals)
    )
