"""Datasets for the dashboard's charts, previews and record feed.

Charts cannot display a null label, so unlike the gold tables these reports exclude null groups. Reports that
only count or average silver rows also accept the weighted, pre-aggregated rows produced by ``totals``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.metrics import match_mean, match_weight
from trackpulse.functions.temporal import minute_label
from trackpulse.operators.histogram import histogram
from trackpulse.operators.merge import union_tables
from trackpulse.operators.ordering import (
    most_frequent,
    with_row_number,
    rank_descending,
    top_k,
)
from trackpulse.plans.bronze import TableReader

VIDEO_METRICS = ("likes", "comment_count", "views")
RANKED_COLUMNS = [
    "track_id",
    "track_title",
    "artist_name",
    "youtube_genre",
    "trend_score",
    "analysis_date",
]

# Means are rounded to this precision for ranking, so that floating-point summation order cannot break a tie.
RANKING_DECIMALS = 9


def preview(df: DataFrame, order: Sequence[Column], rows: int = 20) -> DataFrame:
    """Return a table's first rows by ``order``, with ``total_rows`` and the formatted ingestion time, if present."""
    preview_df = df.orderBy(*order).limit(rows)
    if "ingested_at" in df.columns:
        preview_df = preview_df.withColumn(
            "ingested_at_formatted", minute_label("ingested_at")
        ).drop("ingested_at")
    return preview_df.withColumn("total_rows", df.agg(F.count("*")).scalar())


def build_table_previews(
    models: TableReader, genres: Collection[str] = (), rows: int = 20
) -> DataFrame:
    """Union the first rows of the dashboard's five tables, each with its table's ``total_rows``.

    ``genres`` filters only the silver table. Ties are broken by each table's own columns; missing columns are null.
    """
    sort_keys = {
        "tracks_silver": [F.desc("trend_score")],
        "artist_performance_gold": [
            F.round("avg_trend_score", RANKING_DECIMALS).desc()
        ],
        "genre_trends_gold": [F.desc("month")],
        "spotify_tracks_bronze": [],
        "spotify_search_bronze": [],
    }

    def build_preview(name: str) -> DataFrame:
        df = (
            filter_genres(models(name), genres)
            if name == "tracks_silver"
            else models(name)
        )
        preview_df = top_k(
            df, [*sort_keys[name], *map(F.asc_nulls_last, df.columns)], rows
        )
        return preview_df.withColumns(
            {"table_name": F.lit(name), "total_rows": df.agg(F.count("*")).scalar()}
        )

    return union_tables(*map(build_preview, sort_keys)).select(
        "table_name",
        "position",
        "total_rows",
        *models("tracks_silver").columns,
        *("track_count", "genre", "month", "avg_engagement", "avg_trend_score"),
        *("query", "album_id", "search_query", "total_tracks"),
        minute_label("ingested_at").alias("ingested_at_formatted"),
    )


def video_metric_totals(videos: DataFrame) -> DataFrame:
    """Sum each ``VIDEO_METRICS`` column present in the table. Totals are 0 for an empty table."""
    metrics = [name for name in VIDEO_METRICS if name in videos.columns]
    totals = videos.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics]
    )
    return totals.unpivot([], metrics, "metric", "total")


def videos_per_year(videos: DataFrame) -> DataFrame:
    """Count videos by UTC publication year."""
    return _count_per_year(videos, "published_at", "video_count")


def tracks_per_year(catalogue: DataFrame) -> DataFrame:
    """Count catalogue rows by release year."""
    return _count_per_year(catalogue, "release_date", "track_count")


def duration_histogram(catalogue: DataFrame, bins: int = 50) -> DataFrame:
    """Build a histogram of catalogue rows by duration in seconds."""
    return histogram(catalogue, "duration_seconds", bins, "track_count")


def album_size_histogram(albums: DataFrame, bins: int = 20) -> DataFrame:
    """Build a histogram of album rows by declared track count."""
    return histogram(albums, "total_tracks", bins, "album_count")


def top_video_genres(videos_with_genre: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by video count."""
    return most_frequent(videos_with_genre, "genre", "video_count", k)


def top_channels(videos: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` channel titles by video count. Channels with the same title are counted together."""
    return most_frequent(videos, "channel_title", "video_count", k)


def top_track_artists(catalogue: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` artists by catalogue row count, without filtering out junk tracks."""
    return most_frequent(catalogue, "artist_name", "track_count", k)


def top_searched_artists(albums: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` artists by number of album search results."""
    return most_frequent(albums, "artist_name", "album_count", k)


def available_genres(silver: DataFrame) -> DataFrame:
    """Return the options for the genre filter, numbered alphabetically from 1."""
    genres = (
        silver.select("youtube_genre")
        .filter(F.col("youtube_genre").isNotNull())
        .distinct()
    )
    numbered = with_row_number(genres, [F.asc("youtube_genre")])
    return numbered.select(
        (F.col("row_no") + 1).cast("int").alias("position"), "youtube_genre"
    ).orderBy("position")


def filter_genres(silver: DataFrame, genres: Collection[str]) -> DataFrame:
    """Filter to the selected genres. An empty selection returns all rows, including those with a null genre."""
    return silver.filter(F.col("youtube_genre").isin(*genres)) if genres else silver


def trend_by_genre(silver: DataFrame) -> DataFrame:
    """Return the mean trend score per genre. A video is counted once for each track that it matches."""
    return _mean_trend_score(silver, F.col("youtube_genre"), "youtube_genre")


def trend_by_release_year(silver: DataFrame) -> DataFrame:
    """Return the mean trend score per release year. A track without a video scores 0."""
    return _mean_trend_score(silver, F.year("release_date"), "release_year")


def virality_by_genre(silver: DataFrame) -> DataFrame:
    """Count silver rows by virality label and genre."""
    return (
        silver.filter(F.col("youtube_genre").isNotNull())
        .groupBy("virality_potential", "youtube_genre")
        .agg(F.sum(match_weight(silver)).alias("row_count"))
    )


def duration_vs_engagement(silver: DataFrame) -> DataFrame:
    """Return one scatter plot point per silver row. Use ``estimates.scatter_sample`` to downsample for plotting."""
    return silver.select(
        "duration_seconds",
        "youtube_engagement_rate",
        "youtube_genre",
        "track_title",
        "artist_name",
    )


def top_artists_by_engagement(silver: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` artists by mean engagement rate. Artists without a video sort last."""
    mean = match_mean(silver, F.col("youtube_engagement_rate"))
    return _top_artists(
        silver.groupBy("artist_name").agg(mean.alias("avg_engagement")),
        "avg_engagement",
        k,
    )


def top_artists_by_trend(artists: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` artists in the gold table by mean trend score."""
    return _top_artists(artists, "avg_trend_score", k)


def track_count_vs_engagement(artists: DataFrame) -> DataFrame:
    """Return one scatter plot point per artist in the gold table."""
    return artists.select("artist_name", "track_count", "avg_engagement")


def genre_engagement_vs_trend(genres: DataFrame) -> DataFrame:
    """Return one scatter plot point per genre and month in the gold table."""
    return genres.select("genre", "month", "avg_engagement", "avg_trend_score")


def rank_tracks(stored_silver: DataFrame) -> DataFrame:
    """Return all silver rows with a ``trend_rank``, highest score first. Ties share a rank and leave a gap."""
    ranked = rank_descending(
        stored_silver.select(RANKED_COLUMNS), "trend_score", "trend_rank"
    )
    # All rows without a video score 0, which skews the sort. A final salt key spreads them across tasks.
    sort_salt = F.hash("track_id", F.spark_partition_id())
    return ranked.orderBy(F.desc("trend_score"), "analysis_date", sort_salt).select(
        "trend_rank", *RANKED_COLUMNS
    )


def export_records(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest-scoring silver rows, each serialised as a JSON ``record`` that includes null fields."""
    tie_breakers = [
        F.asc_nulls_last(name) for name in silver.columns if name != "trend_score"
    ]
    record = F.to_json(F.struct(silver.columns), {"ignoreNullFields": "false"})
    top_rows = top_k(silver, [F.desc("trend_score"), *tie_breakers], limit)
    return top_rows.select(
        "position", "track_id", "trend_score", record.alias("record")
    )


def _count_per_year(rows: DataFrame, date_col: str, count_col: str) -> DataFrame:
    return (
        rows.groupBy(F.year(date_col).alias("year"))
        .agg(F.count(date_col).alias(count_col))
        .filter(F.col(count_col) > 0)
        .orderBy("year")
    )


def _mean_trend_score(silver: DataFrame, key: Column, name: str) -> DataFrame:
    return (
        silver.filter(key.isNotNull())
        .groupBy(key.alias(name))
        .agg(match_mean(silver, F.col("trend_score")).alias("avg_trend_score"))
    )


def _top_artists(artists: DataFrame, metric_col: str, k: int) -> DataFrame:
    order = [
        F.round(metric_col, RANKING_DECIMALS).desc_nulls_last(),
        F.asc("artist_name"),
    ]
    return top_k(artists.select("artist_name", metric_col), order, k)
