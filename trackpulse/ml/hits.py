"""Score catalogue songs by their probability of charting."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.ml.features import (
    is_held_out,
    log2_bucket,
    feature_token,
    with_features,
)
from trackpulse.operators.skew import HotKeys
from trackpulse.plans.silver import SONG_KEYS
from trackpulse.sources.scratch import materialize

_DIMENSIONS = 1 << 14
# Ridge penalty as a pseudo-count of rows: how much evidence it takes to move a weight away from zero.
_PRIOR_ROWS = 10.0
_MAX_ITERATIONS = 30


def build_song_examples(
    catalogue: DataFrame, charts: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return each catalogue song with ``charted``, ``held_out`` and ``tokens``. Only the label uses chart data."""
    songs = materialize(
        catalogue.groupBy(*SONG_KEYS).agg(
            F.count("*").alias("issues"),
            F.max("release_date").alias("release_date"),
            F.max("popularity").alias("popularity"),
            F.avg("duration_seconds").alias("seconds"),
            F.min("query").alias("search_term"),
        ),
        "songs",
    )
    views = F.col("views").cast("double")
    rate = F.col("engagement_rate")
    titles = videos.groupBy(F.col("video_title").alias("track_title")).agg(
        F.max(views).alias("title_views")
    )
    # Auto-generated channels are named after the artist, with this suffix appended.
    channel_artist = F.regexp_replace("channel_title", " - topic$", "").alias(
        "artist_name"
    )
    channels = videos.groupBy(channel_artist).agg(
        F.count("*").alias("channel_videos"),
        F.expm1(F.avg(F.log1p(views))).alias("channel_views"),
        F.avg(F.least(rate, F.lit(1.0))).alias("channel_rate"),
    )
    artists = (
        songs.groupBy("artist_name")
        .agg(
            F.count("*").alias("artist_songs"),
            F.avg("popularity").alias("artist_popularity"),
        )
        .join(channels, "artist_name", "left")
    )
    charted = charts.select(*SONG_KEYS, F.lit(1).alias("charted")).distinct()

    enriched = songs.join(charted, SONG_KEYS, "left")
    for join_key, salt_key, stats in (
        ("track_title", "artist_name", titles),
        ("artist_name", "track_title", artists),
    ):
        enriched = HotKeys.find([join_key], [songs]).lookup(
            enriched, stats, "left", [salt_key]
        )
    numeric_columns = (
        "issues",
        "seconds",
        "artist_songs",
        "title_views",
        "channel_videos",
        "channel_views",
    )
    tokens = F.array(
        *[feature_token(name, log2_bucket(name)) for name in numeric_columns],
        feature_token("channel_rate", log2_bucket(F.col("channel_rate") * 1000)),
        feature_token("popularity", F.floor(F.col("popularity") / 10)),
        feature_token("artist_popularity", F.floor(F.col("artist_popularity") / 5)),
        feature_token("year", F.year("release_date")),
        feature_token("search_term", F.col("search_term")),
    )
    return enriched.select(
        *SONG_KEYS,
        F.zeroifnull("charted").alias("charted"),
        is_held_out("track_title").alias("held_out"),
        tokens.alias("tokens"),
    )


def predict_hits(
    catalogue: DataFrame, charts: DataFrame, videos: DataFrame
) -> DataFrame:
    """Fit a logistic regression on the training split and return a ``hit_probability`` for every catalogue song.

    Expects the bronze tables, with ``popularity`` retained in the catalogue.
    """
    songs = with_features(
        materialize(build_song_examples(catalogue, charts, videos), "examples"),
        _DIMENSIONS,
    )
    training = songs.filter("not held_out")
    row_count, hit_count = training.agg(
        F.count("*"), F.count_if(F.col("charted") == 1)
    ).first()
    if hit_count in (0, row_count):
        probability = F.lit(float(hit_count > 0))
    else:
        estimator = LogisticRegression(
            labelCol="charted",
            regParam=_PRIOR_ROWS / row_count,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        songs = estimator.fit(training).transform(songs)
        probability = vector_to_array(F.col("probability"))[1]
    return songs.select(
        *SONG_KEYS, "charted", "held_out", probability.alias("hit_probability")
    )
