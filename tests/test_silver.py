"""Tests for the models against a hand-computed example, and for video matching against a reference join."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_rows,
    make_track,
    utc,
    make_video,
    write_tables,
)
from trackpulse.functions.metrics import ViralityRule
from trackpulse.plans import silver
from trackpulse.queries import layers
from trackpulse.queries.inputs import bronze_view


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        spotify_tracks=[
            make_track(
                "s1",
                "Blue (Live)",
                "Ana",
                album="First",
                release_date="2024-06-01",
                duration_ms=201_999,
            ),
            make_track(
                "s2",
                "Red",
                "Ana",
                album="Old",
                release_date="2020",
                duration_ms=180_000,
            ),
            make_track(
                "s3",
                "Drop The Bass",
                "Bo",
                album="X",
                release_date="2024-06-01",
                duration_ms=100_000,
            ),
            make_track(
                "s4",
                "Grey",
                "Cy",
                album="Y",
                release_date="1999-07",
                duration_ms=90_500,
            ),
        ],
        deezer_charts=[
            {
                "id": 10,
                "title": "Blue Live",
                "artist": "Ana",
                "album": "First",
                "duration": 202,
            }
        ],
        deezer_genres=[
            {
                "id": 20,
                "title": "Green",
                "artist": "Cy",
                "album": "Jazz",
                "duration": 150,
            }
        ],
        spotify_search=[
            {"album_id": "a1", "artist": "Cy", "release_date": "2010", "query": "jazz"}
        ],
        youtube_videos=[
            make_video(
                "v1",
                "Blue (Live) 🔥",
                "Ana",
                published_at=utc("2024-06-08"),
                likes=7,
                comment_count=1,
            ),
            make_video("v2", "Vlog", "Ana", published_at=utc("2019-01-01"), likes=5),
            make_video(
                "v3",
                "One second late",
                "Ana",
                published_at=utc("2024-06-08 00:00:01"),
                views=0,
                likes=2,
            ),
            make_video("v4", "Green", "Label", published_at=utc("2024-01-01"), likes=2),
        ],
        youtube_search_cache=[
            {"video_id": video_id, "genre": genre}
            for video_id, genre in (
                ("v1", "rock"),
                ("v1", "pop"),
                ("v2", "rock"),
                ("v3", "pop"),
            )
        ],
    )


def test_silver_table_matches_expected_rows(spark, worked_dir):
    assert_same_rows(
        layers.tracks_silver(spark, worked_dir).drop("album_name", "analysis_date"),
        [
            ("s1", "blue live", "ana", date(2024, 6, 1), 201, 0.08, "pop", 8.0, "High"),
            (
                "s1",
                "blue live",
                "ana",
                date(2024, 6, 1),
                201,
                0.05,
                "rock",
                5.0,
                "Medium",
            ),
            ("s2", "red", "ana", date(2020, 1, 1), 180, 0.05, "rock", 5.0, "Medium"),
            ("20", "green", "cy", date(2010, 1, 1), 150, 0.02, None, 2.0, "Low"),
            ("s4", "grey", "cy", None, 90, None, None, 0.0, "Low"),
        ],
    )


def test_gold_tables_match_expected_rows_in_order(spark, worked_dir):
    artists_df = layers.artist_performance_gold(spark, worked_dir)
    assert collect_rows(artists_df) == [
        ("ana", 2, pytest.approx(0.06), 6.0),
        ("cy", 2, 0.02, 1.0),
    ]
    june = date(2024, 6, 1)
    genres_df = layers.genre_trends_gold(spark, worked_dir)
    assert collect_rows(genres_df) == [
        ("pop", june, 0.08, 8.0),
        ("rock", june, 0.05, 5.0),
        (None, june, 0.02, 1.0),
    ]


def test_run_date_and_rules_are_configurable(spark, worked_dir):
    rules = silver.JunkRule((), ("g",), ()), ViralityRule(
        high_rate=0.04, recent_days=400
    )
    silver_df = silver.tracks_silver(
        bronze_view(spark, worked_dir), date(2025, 6, 1), *rules
    )
    assert_same_rows(
        silver_df.select("track_id", "virality_potential"),
        [("s1", "High"), ("s1", "High"), ("s2", "Medium"), ("s3", "Low")],
    )


@pytest.mark.parametrize("slack_days", [0, 7])
def test_match_videos_equals_join_on_title_or_channel(spark, messy_dir, slack_days):
    bronze = bronze_view(spark, messy_dir)
    tracks_df = silver.unified_tracks(bronze)
    publish_cutoff = F.date_add("release_date", slack_days).cast("timestamp_ntz")
    channel_condition = (F.col("artist_name") == F.col("channel_title")) & (
        F.col("published_at") <= publish_cutoff
    )
    videos_df = bronze.videos_with_genre.drop("duration_seconds")
    expected_df = tracks_df.join(
        videos_df,
        (F.col("track_title") == F.col("video_title")) | channel_condition,
        "left",
    )
    assert_same_rows(
        silver.match_videos(tracks_df, bronze, slack_days=slack_days),
        expected_df.select(*tracks_df.columns, "video_id", "engagement_rate", "genre"),
    )
