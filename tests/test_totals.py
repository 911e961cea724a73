"""Tests that cumulative totals give the same reports as silver rows, and skewed joins are balanced or avoided."""

from datetime import date, timedelta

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
from trackpulse.plans import dashboard
from trackpulse.queries import insights, layers, reports
from trackpulse.session import session_settings


def write_skewed_tables(folder, n, skewed_key):
    """Write ``n`` tracks and ``n`` pop videos that all match on a single artist or title."""

    def make_title_and_artist(prefix, index):
        return (
            (f"{prefix} {index}", "Busy")
            if skewed_key == "artist"
            else ("Intro", f"{prefix} {index}")
        )

    release_dates = [str(date(2015, 1, 1) + timedelta(days=i % 3000)) for i in range(n)]
    publish_times = [utc("2005-01-01") + timedelta(days=i % 3000) for i in range(n)]
    return write_tables(
        folder,
        spotify_tracks=[
            make_track(
                f"s{i}",
                *make_title_and_artist("song", i),
                release_date=release_dates[i],
            )
            for i in range(n)
        ],
        youtube_videos=[
            make_video(
                f"v{i}",
                *make_title_and_artist("clip", i),
                likes=3,
                published_at=publish_times[i],
            )
            for i in range(n)
        ],
        youtube_search_cache=[{"video_id": f"v{i}", "genre": "pop"} for i in range(n)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("hot", ["artist", "title"])
def test_hot_key_partitions_stay_balanced_under_adaptive_execution(
    spark, tmp_path, hot, broadcast_limit
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        matches_df = layers.track_video_matches(
            spark, write_skewed_tables(tmp_path, 3000, hot)
        )
        partition_sizes = [
            size
            for (size,) in collect_rows(
                matches_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 3000**2
    assert max(partition_sizes) <= 0.25 * sum(partition_sizes)


def test_reports_scale_to_ten_billion_pairs(spark, tmp_path):
    n = 100_000
    data_dir = write_skewed_tables(tmp_path, n, "artist")
    assert_same_rows(
        layers.artist_performance_gold(spark, data_dir), [("busy", n, 0.03, 3.0)]
    )
    assert_same_rows(
        reports.virality_by_genre(spark, data_dir), [("Medium", "pop", n * n)]
    )
    assert_same_rows(
        insights.top_artists_by_virality(spark, data_dir), [(1, "busy", 0, n, 0)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "trend_by_genre",
        "trend_by_release_year",
        "virality_by_genre",
        "top_artists_by_engagement",
    ],
)
def test_genre_filtered_report_matches_report_from_silver_rows(spark, messy_dir, name):
    genres = ["pop", "hip hop"]
    expected_df = getattr(dashboard, name)(
        reports.filter_genres(spark, messy_dir, genres)
    )
    assert_same_rows(getattr(reports, name)(spark, messy_dir, genres), expected_df)
