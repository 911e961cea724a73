"""Cross-platform marketing summaries: song performance and artist rank changes between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.merge import union_tables
from trackpulse.operators.ordering import rank_descending
from trackpulse.operators.skew import lookup_join
from trackpulse.plans.bronze import Bronze
from trackpulse.plans.dashboard import RANKING_DECIMALS
from trackpulse.plans.matching import video_title_mentions
from trackpulse.plans.networks import record_names, song_identity_clusters
from trackpulse.plans.silver import SONG_KEYS
from trackpulse.sources.scratch import materialize, eager_shuffle_cleanup


def song_scorecard(bronze: Bronze, chart_history: DataFrame) -> DataFrame:
    """Return one row per song in ``song_identity_clusters`` with its name, id counts, and chart and video metrics.

    The name is the song's first in sort order. A video counts once per song if it has one of the song's titles or
    mentions one of its names. Title matches are pre-aggregated to avoid a many-to-many join on common titles.
    """

    def count_platform_ids(platform: str) -> Column:
        is_from_platform = F.col("record_key").startswith(f"{platform}:")
        return F.count_if(is_from_platform & F.col("first_name").isNull()).alias(
            f"{platform}_ids"
        )

    trimmed_keys = {name: F.nullif(F.trim(name), F.lit("")) for name in SONG_KEYS}
    has_title = F.col("track_title") != ""
    chart_aggs = [
        F.bool_or("charted").alias("charted"),
        F.min("best_position").alias("best_position"),
    ]
    positions = chart_history.select(
        F.concat(F.lit("deezer:"), "id").alias("record_key"), "best_position"
    )
    with eager_shuffle_cleanup(positions.sparkSession):
        records = song_identity_clusters(bronze, record_names(bronze, positions))
        # Each name belongs to exactly one song, and the records are already sorted by name.
        song_key = F.min("song_key").alias("song_key")
        names = records.groupBy(SONG_KEYS).agg(
            song_key,
            count_platform_ids("spotify"),
            count_platform_ids("deezer"),
            *chart_aggs,
        )
        names = materialize(names, "song-names")
        mentions = materialize(
            video_title_mentions(bronze)
            .withColumns(trimmed_keys)
            .select("video_id", *SONG_KEYS),
            "mentions",
        )
        video_totals = _video_totals(names.filter(has_title), bronze.videos, mentions)
    song_stats = names.groupBy("song_key").agg(
        F.min(F.when(has_title, F.struct(*SONG_KEYS))).alias("name"),
        *[F.sum(name).alias(name) for name in ("spotify_ids", "deezer_ids")],
        *chart_aggs,
    )
    return song_stats.join(video_totals, "song_key", "left").select(
        "song_key",
        "name.*",
        "spotify_ids",
        "deezer_ids",
        "charted",
        "best_position",
        F.zeroifnull("videos").alias("video_count"),
        F.zeroifnull("views").alias("total_views"),
        F.try_divide("rates", "videos").alias("avg_engagement"),
    )


def artist_movers(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare each artist's score and rank across two gold tables and label them up, down, same, new or gone."""

    def rank_artists(artists: DataFrame, prefix: str) -> DataFrame:
        score = F.col("avg_trend_score")
        rounded = F.round(score, RANKING_DECIMALS).alias("rounded")
        scores = materialize(
            artists.select("artist_name", score.alias(f"{prefix}_score"), rounded),
            f"{prefix}-scores",
        )
        return rank_descending(scores, "rounded", f"{prefix}_rank").drop("rounded")

    rank_gain = F.col("previous_rank") - F.col("current_rank")
    movement = (
        F.when(F.col("previous_rank").isNull(), "new")
        .when(F.col("current_rank").isNull(), "gone")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    metric_cols = ["previous_score", "current_score", "previous_rank", "current_rank"]
    return (
        rank_artists(previous, "previous")
        .join(rank_artists(current, "current"), "artist_name", "full")
        .select(
            "artist_name",
            *metric_cols,
            rank_gain.alias("rank_gain"),
            movement.alias("movement"),
        )
    )


def _video_totals(
    names: DataFrame, videos: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return the ``videos`` count and summed ``views`` and ``rates`` for each song with at least one video."""
    derived_cols = {
        "videos": F.lit(1),
        "rates": F.col("engagement_rate"),
        "track_title": F.col("video_title"),
    }
    videos = videos.withColumns(derived_cols).select("video_id", "views", *derived_cols)
    sum_aggs = [F.sum(name).alias(name) for name in ("videos", "views", "rates")]
    titles = names.select("song_key", "track_title")
    by_title = lookup_join(
        titles,
        videos.groupBy("track_title").agg(*sum_aggs),
        ["track_title"],
        "inner",
        ["song_key"],
    )
    by_title = materialize(by_title.dropDuplicates(titles.columns), "titled-songs")
    by_mention_only = (
        lookup_join(mentions, names, SONG_KEYS, "inner", ["video_id"])
        .select("song_key", "video_id")
        .distinct()
        .join(videos, "video_id")
        .groupBy(titles.columns)
        .agg(*sum_aggs)
        .join(by_title, titles.columns, "anti")
    )
    return union_tables(by_title, by_mention_only).groupBy("song_key").agg(*sum_aggs)
