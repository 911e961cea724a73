"""Tests that large-input code paths avoid redundant scans and recomputation, and match small-input results on messy data."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sum_stage_metric,
    make_track,
    utc,
    make_video,
    write_tables,
)
from tests.test_shuffle_volume import LARGE_INPUT_CONF, QUERIES, PARTIAL_SALTING_CONF
from trackpulse.operators import sieve
from trackpulse.operators.merge import keep_last
from trackpulse.operators.skew import ROWS_PER_TASK_CONF, HotKeys
from trackpulse.session import session_settings

ROW_COUNT = 20_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="module")
def catalogue_dir(tmp_path_factory):
    """Write a skewed synthetic catalogue in which one artist has 10% of the tracks and most of the videos."""
    artists = ["busy" if n % 10 == 0 else f"artist {n % 200}" for n in range(ROW_COUNT)]
    tracks = [
        make_track(f"t{n}", f"song {n}", artist, release_date="2021-01-01")
        for n, artist in enumerate(artists)
    ]
    before_release = utc("2020-01-01")
    after_release = utc("2022-01-01")
    videos = [
        make_video(
            f"v{n}",
            f"song {n}",
            f"artist {n + n % 2 * 2}",
            likes=n,
            published_at=before_release,
        )
        for n in range(20)
    ]
    clips = [
        make_video(
            f"c{n}",
            f"clip {n}",
            "busy",
            likes=n,
            published_at=after_release if n else before_release,
        )
        for n in range(600)
    ]
    return write_tables(
        tmp_path_factory.mktemp("catalogue"),
        spotify_tracks=tracks,
        youtube_videos=videos + clips,
    )


def measure_query_metric(spark, metric, query_name, data_dir):
    """Run a query, assert that it matches its reference SQL, and return the metric summed over all stages."""
    return sum_stage_metric(
        spark,
        metric,
        lambda: assert_matches_sql(
            QUERIES[query_name](spark, data_dir), data_dir, query_name
        ),
    )


def test_initial_merge_scans_input_four_times(spark):
    version_expr = f"id % {ROW_COUNT - 50}"
    df = spark.range(ROW_COUNT).selectExpr(
        f"nullif({version_expr} % 15000, 7) as key", f"array({version_expr}) as origin"
    )
    expected = collect_rows(keep_last(df, ["key"]))
    merged_df = sieve.merge_duplicates(
        df, ["key"], lambda candidates_df: keep_last(candidates_df, ["key"])
    )
    assert (
        sum_stage_metric(
            spark, "inputRecords", lambda: assert_same_rows(merged_df, expected)
        )
        == 4 * ROW_COUNT
    )


def test_multiple_hot_key_searches_scan_source_once(spark):
    df = spark.range(500).selectExpr(
        "if(id < 200, null, id) as a", "least(id, 300) as b"
    )
    searches = [(["a"], [df], []), (["b"], [df], [df]), (["a", "b"], [df], [df])]
    hot_keys = []
    with session_settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        records_read = sum_stage_metric(
            spark,
            "inputRecords",
            lambda: hot_keys.extend(HotKeys.find_all(searches, however_small=True)),
        )
    assert records_read == 500
    assert (
        collect_rows(hot_keys[0].grid, "a"),
        collect_rows(hot_keys[1].grid, "b"),
        hot_keys[2].grid,
    ) == ([(None,)], [(300,)], None)


def test_silver_shuffle_reads_stay_bounded_with_skewed_artist(spark, catalogue_dir):
    assert (
        measure_query_metric(
            spark, "shuffleReadRecords", "tracks_silver", catalogue_dir
        )
        < 3 * ROW_COUNT
    )


@pytest.mark.parametrize("settings", [{}, PARTIAL_SALTING_CONF], ids=["even", "skewed"])
def test_silver_matches_reference_sql_with_saturated_bloom_filter(
    spark, messy_dir, monkeypatch, settings
):
    monkeypatch.setattr(sieve, "_WORD_NUMBER_BITS", 1)
    with session_settings(spark, settings):
        assert_matches_sql(
            QUERIES["tracks_silver"](spark, messy_dir), messy_dir, "tracks_silver"
        )


@pytest.mark.parametrize("name", ["video_match_coverage", "chart_engagement_lift"])
def test_grouped_track_counts_match_reference_sql_on_messy_data(spark, messy_dir, name):
    with session_settings(spark, PARTIAL_SALTING_CONF):
        assert_matches_sql(QUERIES[name](spark, messy_dir), messy_dir, name)
