"""Reports on songs, artists, albums and the chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackpulse.functions.metrics import match_mean, match_weight
from trackpulse.functions.temporal import utc_date
from trackpulse.operators.merge import union_tables
from trackpulse.operators.ordering import top_k, top_k_per_group
from trackpulse.plans.bronze import Bronze
from trackpulse.plans.silver import SONG_KEYS, platform_tracks
from trackpulse.sources.responses import DEEZER_CHART, explode_items

_LABELS_BEST_FIRST = ("High", "Medium", "Low")
_PLATFORM_FLAGS = ("in_spotify", "in_charts", "in_genres")


def top_artists_by_virality(silver: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` artists with the most high-potential tracks. Each track counts once, under its best label."""
    label_rank = F.array_position(
        F.lit(list(_LABELS_BEST_FIRST)), F.col("virality_potential")
    )
    label_counts = [
        F.count_if(F.col("grade") == rank).alias(f"{label.lower()}_tracks")
        for rank, label in enumerate(_LABELS_BEST_FIRST, start=1)
    ]
    artists = (
        silver.filter(F.col("track_id").isNotNull())
        .groupBy("artist_name", "track_id")
        .agg(F.min(label_rank).alias("grade"))
        .groupBy("artist_name")
        .agg(*label_counts)
    )
    return top_k(
        artists,
        [F.desc("high_tracks"), F.desc("medium_tracks"), F.asc("artist_name")],
        k,
    )


def top_tracks_per_genre(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` songs per genre, ranked by their highest trend score from a video of that genre."""
    songs = (
        silver.filter(F.col("youtube_genre").isNotNull())
        .groupBy("youtube_genre", *SONG_KEYS)
        .agg(F.max("trend_score").alias("best_trend_score"))
    )
    order_by = [F.desc("best_trend_score"), F.asc("artist_name"), F.asc("track_title")]
    top_songs = top_k_per_group(songs, ["youtube_genre"], order_by, k)
    return top_songs.select("youtube_genre", "position", *SONG_KEYS, "best_trend_score")


def platform_overlap(bronze: Bronze) -> DataFrame:
    """Count songs and distinct artists for each combination of sources: catalogue, chart and genre lists."""
    platform_songs = [
        tracks.select(*SONG_KEYS, F.lit(flag).alias("platform"))
        for flag, tracks in zip(_PLATFORM_FLAGS, platform_tracks(bronze), strict=True)
    ]
    return (
        union_tables(*platform_songs)
        .dropna()
        .groupBy(*SONG_KEYS)
        .agg(
            *[
                F.bool_or(F.col("platform") == flag).alias(flag)
                for flag in _PLATFORM_FLAGS
            ]
        )
        .groupBy(*_PLATFORM_FLAGS)
        .agg(
            F.count("*").alias("song_count"),
            F.count_distinct("artist_name").alias("artist_count"),
        )
    )


def chart_engagement_lift(matches: DataFrame) -> DataFrame:
    """Compare the mean video engagement of charted and uncharted tracks per genre."""
    is_charted = F.col("is_on_deezer_charts") == 1
    rate = F.col("youtube_engagement_rate")
    return (
        matches.filter(rate.isNotNull())
        .groupBy("youtube_genre")
        .agg(
            F.sum(F.when(is_charted, match_weight(matches)).otherwise(0)).alias(
                "charted_rows"
            ),
            F.sum(F.when(~is_charted, match_weight(matches)).otherwise(0)).alias(
                "other_rows"
            ),
            match_mean(matches, F.when(is_charted, rate)).alias("charted_engagement"),
            match_mean(matches, F.when(~is_charted, rate)).alias("other_engagement"),
        )
        .withColumn("lift", F.try_divide("charted_engagement", "other_engagement"))
    )


def chart_history(deezer_responses: DataFrame) -> DataFrame:
    """Return each charted track's first and last day, days on the chart, best position and longest streak."""
    daily_positions = (
        explode_items(deezer_responses, DEEZER_CHART)
        .filter(F.col("item.id").isNotNull())
        .groupBy(F.col("item.id").alias("id"), utc_date("fetched_at").alias("day"))
        .agg((F.min("pos") + 1).alias("position"))
    )
    # Gaps and islands: with one row per day, the date minus its row number is constant within a streak.
    streak_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("id").orderBy("day"))
    )
    return (
        daily_positions.withColumn("streak", streak_id)
        .withColumn(
            "streak_days", F.count("*").over(Window.partitionBy("id", "streak"))
        )
        .groupBy("id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days_on_chart"),
            F.min("position").alias("best_position"),
            F.max("streak_days").cast("int").alias("longest_streak"),
        )
    )
