"""Ad hoc analytics queries on tracks, videos, matches and graphs that the dashboard does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.functions.temporal import run_date
from trackpulse.plans import (
    channels,
    estimates,
    matching,
    networks,
    scorecards,
    suggestions,
    totals,
    track_insights,
    video_insights,
)
from trackpulse.plans.silver import track_video_matches, unified_tracks
from trackpulse.queries.inputs import (
    RUN_TIME,
    bronze_view,
    merged_bronze_view,
    load_raw_table,
    load_responses,
    silver_view,
    stored,
)
from trackpulse.sources.search_cache import SEARCH_CACHE

_SONG_TABLES = ("spotify_tracks", "deezer_charts", "deezer_genres", "youtube_videos")


def top_artists_by_virality(
    spark: SparkSession, data_dir: str, k: int = 15
) -> DataFrame:
    """Return the artists with the most tracks of high virality potential."""
    best_silver_df = totals.best_silver_rows(
        bronze_view(spark, data_dir), run_date(RUN_TIME)
    )
    return track_insights.top_artists_by_virality(best_silver_df, k)


def top_tracks_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the highest-scoring songs in each genre."""
    best_silver_df = totals.best_silver_rows(
        bronze_view(spark, data_dir), run_date(RUN_TIME)
    )
    return track_insights.top_tracks_per_genre(best_silver_df, k)


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap of songs and artists across the catalogue, chart and genre sources."""
    return track_insights.platform_overlap(bronze_view(spark, data_dir))


def chart_engagement_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the video engagement of charted and uncharted tracks in each genre."""
    bronze = bronze_view(spark, data_dir)
    groups_df = totals.matches_by_genre(
        unified_tracks(bronze), bronze, F.col("is_on_deezer_charts") == 1
    )
    is_charted = F.col("is_flagged").cast("int")
    return track_insights.chart_engagement_lift(
        groups_df.withColumn("is_on_deezer_charts", is_charted)
    )


def chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charted track's days on the chart, peak position and longest consecutive streak."""
    return track_insights.chart_history(load_responses(spark, data_dir, "deezer"))


def engagement_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement by genre and publication month, with the prior month and a three-month rolling mean."""
    return video_insights.engagement_over_time(
        bronze_view(spark, data_dir).videos_with_genre
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's reach, typical engagement and most viewed video."""
    return video_insights.channel_performance(bronze_view(spark, data_dir).videos)


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's reach and mean engagement."""
    return video_insights.tag_engagement(bronze_view(spark, data_dir).videos)


def genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos shared by each pair of search genres, an overlap lost by assigning one genre per video."""
    return video_insights.genre_overlap(load_raw_table(spark, data_dir, SEARCH_CACHE))


def release_timing_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video engagement on artists' own channels by week offset from the nearest album release."""
    bronze = bronze_view(spark, data_dir)
    return video_insights.release_timing_engagement(bronze.albums, bronze.videos)


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth rate of video views between fetches."""
    return video_insights.video_view_growth(load_responses(spark, data_dir, "youtube"))


def video_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's tracks that match a video by title, match by channel or are unmatched."""
    return matching.video_match_coverage(bronze_view(spark, data_dir))


def unmatched_engaging_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-engagement videos that match no known track, as candidates for follow-up."""
    return matching.unmatched_engaging_videos(bronze_view(spark, data_dir))


def video_title_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match videos to the songs whose artist and title appear in the video title."""
    return matching.video_title_mentions(bronze_view(spark, data_dir))


def near_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos whose title differs from a track title by one character."""
    return matching.near_title_matches(bronze_view(spark, data_dir))


def song_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all ids of a song to a canonical key, across platforms, reissues and title changes."""
    return networks.song_identity_clusters(bronze_view(spark, data_dir))


def song_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each song's ids, chart history, videos, views and engagement after merging all responses."""
    songs_df = scorecards.song_scorecard(
        merged_bronze_view(spark, data_dir, _SONG_TABLES),
        chart_history(spark, data_dir),
    )
    return stored(songs_df, output_dir, "song_scorecard")


def artist_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists who rose, fell, entered or left the trend ranking after merging the landed responses."""
    merged_bronze = merged_bronze_view(
        spark, data_dir, [*_SONG_TABLES, "spotify_search"]
    )
    return scorecards.artist_movers(
        totals.artist_scores(bronze_view(spark, data_dir)),
        totals.artist_scores(merged_bronze),
    )


def artist_collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's influence in the collaboration graph built from shared track credits."""
    return networks.artist_collaboration_rank(
        load_responses(spark, data_dir, "spotify")
    )


def artist_channel_resolution(
    spark: SparkSession, data_dir: str, label: channels.LabelRule = channels.LabelRule()
) -> DataFrame:
    """Classify each channel as artist, label, fan or other, and resolve the artist who owns it."""
    return channels.resolve_channels(bronze_view(spark, data_dir), label=label)


def similar_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each artist's most similar artists by genres, tags, channels and credits, with match reasons."""
    return suggestions.similar_artists(
        bronze_view(spark, data_dir), load_responses(spark, data_dir, "spotify"), k
    )


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tracks, artists and videos in each genre's matches."""
    return estimates.approx_genre_reach(
        track_video_matches(bronze_view(spark, data_dir))
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of engagement per genre, to validate the virality thresholds."""
    return estimates.approx_engagement_quantiles(silver_view(spark, data_dir))


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent video tags, with approximate counts."""
    return estimates.approx_frequent_tags(
        bronze_view(spark, data_dir).videos, min_share
    )


def scatter_sample(
    spark: SparkSession, data_dir: str, rows_per_genre: int = 500, seed: int = 0
) -> DataFrame:
    """Return a weighted sample, stratified by genre, small enough to plot track duration against engagement."""
    return estimates.scatter_sample(silver_view(spark, data_dir), rows_per_genre, seed)
