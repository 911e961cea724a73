"""Tests that large-input optimisations reduce shuffle volume without changing results."""

import pytest

from tests.support import (
    FORCED_SALTING_CONF,
    assert_matches_sql,
    assert_same_rows,
    make_response,
    collect_rows,
    sum_stage_metric,
    make_track,
    make_video,
    make_video_item,
    write_tables,
)
from trackpulse.operators import sieve
from trackpulse.operators.merge import keep_first, keep_last
from trackpulse.operators.skew import ROWS_PER_TASK_CONF
from trackpulse.queries.registry import all_queries
from trackpulse.session import session_settings
from trackpulse.sources.responses import read_responses
from trackpulse.sources.tables import TableFolder
from trackpulse.streaming.aggregates import ArtistPerformanceStream

QUERIES = all_queries()
LARGE_INPUT_CONF = {
    sieve.MIN_COSTLY_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
PARTIAL_SALTING_CONF = FORCED_SALTING_CONF | {ROWS_PER_TASK_CONF: "60"}
TRACK_COUNT = 20_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


def write_catalogue(folder, **extra_tables):
    """Write many tracks by a few artists, plus a few videos that match by title or channel."""
    tracks = [
        make_track(f"t{n}", f"song {n}", f"artist {n % 200}", release_date="2021-01-01")
        for n in range(TRACK_COUNT)
    ]
    videos = [
        make_video(f"v{n}", f"song {n}", f"artist {n + 1}", likes=n) for n in range(20)
    ]
    return write_tables(
        folder, spotify_tracks=tracks, youtube_videos=videos, **extra_tables
    )


def count_query_shuffle_rows(spark, query_name, data_dir):
    """Assert that a query matches its reference SQL and return the number of shuffle records written."""
    return count_shuffle_rows(
        spark,
        lambda: assert_matches_sql(
            QUERIES[query_name](spark, data_dir), data_dir, query_name
        ),
    )


def count_shuffle_rows(spark, action):
    return sum_stage_metric(spark, "shuffleWriteRecords", action)


@pytest.mark.parametrize(
    ("word_number_bits", "most_passing"), [(20, 510), (1, 5001)], ids=["roomy", "full"]
)
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, word_number_bits, most_passing
):
    monkeypatch.setattr(sieve, "_WORD_NUMBER_BITS", word_number_bits)
    df = spark.range(5001).selectExpr("nullif(id, 5000) as id")
    keys_df = df.filter("id is null or id % 10 = 0")
    candidates_df, unmatched_df = sieve.BloomFilter.of(keys_df, ["id"]).split(
        df, ["id"]
    )
    assert (
        set(collect_rows(keys_df)) <= set(collect_rows(candidates_df))
        and candidates_df.count() <= most_passing
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)


@pytest.mark.parametrize("settings", [{}, PARTIAL_SALTING_CONF], ids=["even", "skewed"])
@pytest.mark.parametrize("name", ["unified_tracks", "track_video_matches"])
def test_track_queries_match_sql_on_messy_data(spark, messy_dir, name, settings):
    with session_settings(spark, settings):
        assert_matches_sql(QUERIES[name](spark, messy_dir), messy_dir, name)


def test_silver_shuffles_most_tracks_only_once(spark, tmp_path):
    assert (
        TRACK_COUNT
        <= count_query_shuffle_rows(spark, "tracks_silver", write_catalogue(tmp_path))
        < 1.2 * TRACK_COUNT
    )


@pytest.mark.parametrize(
    ("word_number_bits", "keep"),
    [(20, keep_first), (4, keep_last)],
    ids=["roomy", "crowded"],
)
def test_bloom_filter_deduplication_matches_plain_deduplication(
    spark, monkeypatch, word_number_bits, keep
):
    monkeypatch.setattr(sieve, "_WORD_NUMBER_BITS", word_number_bits)
    versions_df = spark.range(3000).selectExpr(
        "nullif(id % 2500, 7) as key", "array(id % 7, id) as origin", "id as value"
    )
    df = versions_df.union(versions_df.filter("value % 100 = 7"))
    full_row_inputs = []

    def merge_spy(subset_df):
        full_row_inputs.extend([subset_df] if "value" in subset_df.columns else [])
        return keep(subset_df, ["key"])

    assert_same_rows(sieve.merge_duplicates(df, ["key"], merge_spy), keep(df, ["key"]))
    assert (full_row_inputs[0].count() < 100) == (word_number_bits == 20)


def test_initial_merge_of_messy_responses_matches_sql(spark, messy_dir):
    assert_matches_sql(
        QUERIES["spotify_tracks_ingest"](spark, messy_dir),
        messy_dir,
        "spotify_tracks_ingest",
    )


def test_video_batch_shuffles_only_affected_tracks(spark, tmp_path, output):
    response = make_response(
        1,
        1,
        "videos",
        None,
        {"items": [make_video_item("v3", "song 77", "artist 9", likes=50)]},
    )
    data_dir = write_catalogue(tmp_path / "input", youtube_responses=[response])
    data = TableFolder(spark, data_dir)
    stream = ArtistPerformanceStream(data, output)
    stream.prepare()
    assert (
        0
        < count_shuffle_rows(
            spark, lambda: stream.apply(read_responses(data, "youtube"))
        )
        < TRACK_COUNT / 5
    )
    assert_matches_sql(stream.table(), data_dir, "stream_artist_performance")
