"""Tests for song identity resolution with edge-case ids and names."""

import pytest

from tests.support import (
    FORCED_SALTING_CONF,
    assert_matches_sql,
    make_track,
    make_video,
    write_tables,
)
from trackpulse.queries import insights
from trackpulse.session import session_settings


def write_edge_case_songs(folder, extra_tracks=()):
    """Write synthetic tracks with chained renames, duplicate rows, and null or empty ids and names."""
    tracks = [
        make_track("a", "one", "x"),
        make_track("a", "two", "x"),
        make_track("a", "three", "x"),
        make_track("b", "three", "x"),
        make_track("b", "three", "x"),
        make_track("c", "", "x"),
        make_track("d", "", "x"),
        make_track("e", "one", "y"),
        make_track(None, "one", "x"),
    ]
    chart_rows = [
        (1, " one ", "x"),
        (2, None, "x"),
        (3, "four", None),
        (None, "two", "x"),
    ]
    genre_rows = [(1, "one", "y"), (2, "five", "x"), (4, " ", "spotify:c")]

    def make_deezer_records(rows):
        return [dict(zip(("id", "title", "artist"), row, strict=True)) for row in rows]

    return write_tables(
        folder,
        spotify_tracks=[*tracks, *extra_tracks],
        deezer_charts=make_deezer_records(chart_rows),
        deezer_genres=make_deezer_records(genre_rows),
        youtube_videos=[
            make_video(f"v{n}", title, "c", likes=n)
            for n, title in enumerate(["one", "x y one", "", None])
        ],
    )


@pytest.mark.parametrize("settings", [{}, FORCED_SALTING_CONF], ids=["plain", "salted"])
def test_clustering_links_records_by_intermediate_names(spark, tmp_path, settings):
    data_dir = write_edge_case_songs(tmp_path)
    with session_settings(spark, settings):
        assert_matches_sql(
            insights.song_identity_clusters(spark, data_dir),
            data_dir,
            "song_identity_clusters",
        )
