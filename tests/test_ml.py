"""Tests for the ML models: held-out accuracy, data leakage and degenerate training sets."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    make_track,
    make_video,
    write_tables,
)
from trackpulse.ml import engagement, genres, hits, segments
from trackpulse.ml.features import is_held_out
from trackpulse.queries import forecasts
from trackpulse.queries.inputs import bronze_view


def _is_held_out(key):
    return hashlib.md5(key.encode()).hexdigest()[0] in "012"


TRAINING_KEY = next(f"k{n}" for n in range(99) if not _is_held_out(f"k{n}"))
HELD_OUT_KEY = next(f"k{n}" for n in range(99) if _is_held_out(f"k{n}"))


def test_hit_forecast_meets_held_out_auc_threshold(spark, sample_dir):
    songs = forecasts.hit_forecast(spark, sample_dir).toArrow().to_pandas()
    key_columns = ["track_title", "artist_name"]
    catalogue = set(
        collect_rows(
            run_reference_sql(sample_dir, "spotify_tracks_bronze"), *key_columns
        )
    )
    charted = set(
        collect_rows(
            run_reference_sql(sample_dir, "deezer_charts_bronze"), *key_columns
        )
    )
    assert_same_rows(
        songs[[*key_columns, "charted", "held_out"]].itertuples(index=False),
        [(*song, int(song in charted), _is_held_out(song[0])) for song in catalogue],
    )
    assert songs.hit_probability.between(0, 1).all()
    held_out = songs[songs.held_out]
    positive_scores, negative_scores = (
        held_out.hit_probability[held_out.charted == label].to_numpy()
        for label in (1, 0)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.65


def test_engagement_forecast_beats_median_baseline(spark, sample_dir):
    videos = forecasts.engagement_forecast(spark, sample_dir).toArrow().to_pandas()
    assert len(videos) == run_reference_sql(sample_dir, "youtube_clean_bronze").num_rows
    assert (np.isfinite(videos.predicted_rate) & (videos.predicted_rate >= 0)).all()
    held_out = videos[videos.held_out]
    training_median = videos.engagement_rate[~videos.held_out].median()
    mae = (held_out.engagement_rate - held_out.predicted_rate).abs().mean()
    assert mae <= 0.95 * (held_out.engagement_rate - training_median).abs().mean()


def test_genre_classifier_beats_majority_class_baseline(spark, sample_dir):
    videos = forecasts.video_genre_classifier(spark, sample_dir).toArrow().to_pandas()
    labelled = videos.dropna(subset="known_genre")
    training = labelled[~labelled.held_out]
    held_out = labelled[labelled.held_out]
    assert set(videos.predicted_genre) <= set(training.known_genre)
    baseline_accuracy = (held_out.known_genre == training.known_genre.mode()[0]).mean()
    assert (
        held_out.known_genre == held_out.predicted_genre
    ).mean() >= baseline_accuracy + 0.25


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    artists = forecasts.artist_segments(spark, sample_dir).toArrow().to_pandas()
    features = np.log1p(artists[["track_count", "avg_trend_score"]])
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(artists.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(artists.segment) == set(range(5))
    assert within_cluster_sse <= 0.35 * (features**2).to_numpy().sum()


def test_held_out_labels_do_not_leak_into_predictions(spark, messy_dir):
    bronze = bronze_view(spark, messy_dir)
    videos_df = bronze.videos_with_genre
    held_out = is_held_out("video_id")

    def override_held_out(**overrides):
        return videos_df.withColumns(
            {
                name: F.when(held_out, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )

    assert_same_rows(
        engagement.predict_engagement(videos_df).drop("engagement_rate"),
        engagement.predict_engagement(
            override_held_out(engagement_rate=9.0, likes=9, views=1)
        ).drop("engagement_rate"),
    )
    assert_same_rows(
        genres.predict_video_genres(videos_df).drop("known_genre"),
        genres.predict_video_genres(override_held_out(genre="folk")).drop(
            "known_genre"
        ),
    )
    catalogue_df = bronze.catalogue.withColumn("popularity", F.lit(50))
    training_charts_df = bronze.charts.where(~is_held_out("track_title"))
    assert (
        training_charts_df.count() < bronze.charts.dropna(subset="track_title").count()
    )
    assert_same_rows(
        hits.predict_hits(catalogue_df, bronze.charts, bronze.videos).drop("charted"),
        hits.predict_hits(catalogue_df, training_charts_df, bronze.videos).drop(
            "charted"
        ),
    )


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        pytest.param([HELD_OUT_KEY], (0.0, 0.0, None), id="no training rows"),
        pytest.param([HELD_OUT_KEY, TRAINING_KEY], (1.0, 0.07, "jazz"), id="one label"),
    ],
)
def test_degenerate_training_sets_yield_constant_predictions(
    spark, tmp_path, keys, expected
):
    data_dir = write_tables(
        tmp_path,
        spotify_tracks=[make_track(key, key, "a") for key in keys],
        deezer_charts=[{"title": key, "artist": "a"} for key in keys],
        youtube_videos=[make_video(key, None, None, likes=7) for key in keys],
        youtube_search_cache=[{"video_id": key, "genre": "jazz"} for key in keys],
    )
    queries = (
        forecasts.hit_forecast,
        forecasts.engagement_forecast,
        forecasts.video_genre_classifier,
    )
    for query, prediction in zip(queries, expected, strict=True):
        assert_same_rows(
            [row[-1:] for row in collect_rows(query(spark, data_dir))],
            [(prediction,)] * len(keys),
        )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_segments_group_identical_features_and_avoid_empty_clusters(
    spark, distinct_points
):
    rows = [(f"a{n}", 3, float(n if n < distinct_points else -1)) for n in range(400)]
    artists_df = spark.createDataFrame(
        rows, "artist_name string, track_count bigint, avg_trend_score double"
    )
    result = collect_rows(segments.segment_artists(artists_df))
    assignments = {(max(score, 0), segment) for _, _, score, segment in result}
    assert len(result) == 400 and len(assignments) == distinct_points
    assert {segment for _, segment in assignments} == set(
        range(min(distinct_points, 5))
    )
