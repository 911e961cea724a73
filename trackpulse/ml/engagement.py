"""Predict a video's engagement rate from features available at upload time."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.text import words
from trackpulse.ml.features import (
    is_held_out,
    feature_token,
    feature_tokens,
    video_tokens,
    with_features,
)
from trackpulse.sources.scratch import materialize

# Added before the log transform to avoid log(0) for videos with no engagement.
_RATE_OFFSET = 0.01
# Ridge penalty as a pseudo-count of rows: the weight of a token seen on this many videos is shrunk by half.
_PRIOR_ROWS = 30.0
_MAX_ITERATIONS = 30


def predict_engagement(
    videos_with_genre: DataFrame, num_features: int = 1 << 16
) -> DataFrame:
    """Fit a ridge regression on the training split and return a ``predicted_rate`` for every video.

    Rates are long-tailed and effects are multiplicative, so the model fits the log rate. This also makes its
    predictions robust to a few extreme videos. Engagement counts are used only for the label, not as features.
    """
    context_tokens = F.array(
        feature_token("genre", F.col("genre")),
        feature_token("year", F.year("published_at")),
    )
    tokens = F.concat(
        *video_tokens().values(),
        feature_tokens("channel_word", words("channel_title")),
        context_tokens,
    )
    examples = videos_with_genre.select(
        "video_id",
        is_held_out("video_id").alias("held_out"),
        "engagement_rate",
        F.log(F.greatest("engagement_rate", F.lit(0.0)) + _RATE_OFFSET).alias("label"),
        F.array_distinct(tokens).alias("tokens"),
    )
    videos = with_features(materialize(examples, "examples"), num_features)
    training = videos.filter("not held_out")
    row_count, min_label, max_label = training.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if row_count == 0:
        rate = F.lit(0.0)
    elif min_label == max_label:
        rate = F.exp(F.lit(max_label)) - _RATE_OFFSET
    else:
        estimator = LinearRegression(
            regParam=_PRIOR_ROWS / row_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        videos = estimator.fit(training).transform(videos)
        rate = F.exp(F.least("prediction", F.lit(max_label))) - _RATE_OFFSET
    predicted_rate = F.greatest(rate, F.lit(0.0)).alias("predicted_rate")
    return videos.select("video_id", "held_out", "engagement_rate", predicted_rate)
