"""Predict genres for videos that have no genre label from a search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.genres import SEARCH_GENRES
from trackpulse.ml.features import is_held_out, video_tokens, with_features
from trackpulse.sources.scratch import materialize


def predict_video_genres(
    videos_with_genre: DataFrame,
    genres: Sequence[str] = SEARCH_GENRES,
    num_features: int = 1 << 16,
) -> DataFrame:
    """Train on non-holdout videos labelled with one of ``genres`` and return a ``predicted_genre`` for every video.

    The model is complement naive Bayes, which trains in one pass and is robust to class imbalance.
    """
    examples = videos_with_genre.select(
        "video_id",
        F.when(F.col("genre").isin(*genres), F.col("genre")).alias("known_genre"),
        is_held_out("video_id").alias("held_out"),
        F.array_distinct(F.concat(*video_tokens().values())).alias("tokens"),
    )
    videos = with_features(materialize(examples, "examples"), num_features)
    training = videos.filter("known_genre is not null and not held_out")
    # Safe to collect: at most one row for each of ``genres``.
    classes = sorted(
        row.known_genre for row in training.select("known_genre").distinct().collect()
    )
    if len(classes) < 2:
        predicted_genre = F.lit(classes[0] if classes else None).cast("string")
    else:
        labelled = training.withColumn(
            "label", F.array_position(F.lit(classes), F.col("known_genre")) - 1
        )
        videos = NaiveBayes(modelType="complement").fit(labelled).transform(videos)
        predicted_genre = F.get(F.lit(classes), F.col("prediction").cast("int"))
    return videos.select(
        "video_id", "known_genre", "held_out", predicted_genre.alias("predicted_genre")
    )
