"""Tests that streams match their batch jobs despite out-of-order data, duplicate deliveries and restarts."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_response,
    collect_rows,
    make_track,
    make_video,
    make_video_item,
    write_rows,
    write_tables,
)
from trackpulse.operators.merge import keep_last
from trackpulse.queries.streams import stream_chart_upsert
from trackpulse.sources.search_cache import read_genre
from trackpulse.sources.tables import TableFolder
from trackpulse.streaming import aggregates, live_table, raw_tables

INGEST_QUERY_NAMES = {
    raw_tables.ChartStream: "deezer_charts_ingest",
    raw_tables.GenreTrackStream: "deezer_genres_ingest",
    raw_tables.AlbumStream: "spotify_albums_ingest",
    raw_tables.AlbumTrackStream: "spotify_tracks_ingest",
    raw_tables.VideoStream: "youtube_videos_ingest",
    raw_tables.VideoGenreStream: "youtube_search_ingest",
    aggregates.DailyEngagementStream: "stream_daily_engagement",
    aggregates.ArtistPerformanceStream: "stream_artist_performance",
}


class StreamHarness:
    """Manage a stream's test folders. By default, each run creates a new stream instance to simulate a restart."""

    def __init__(self, spark, folder, stream_type, **stored):
        self.landing = folder / "landing"
        self.files = 0
        stored_folder = TableFolder(spark, write_tables(folder / "stored", **stored))
        self.open = lambda: stream_type(
            stored_folder, TableFolder(spark, str(folder / "output"))
        )

    def land(self, *responses):
        self.files += 1
        write_rows(
            self.landing / f"{self.files}.parquet", "deezer_responses", responses
        )

    def run(self, stream=None):
        query = (stream or self.open()).start(str(self.landing), files_per_batch=1)
        query.awaitTermination()
        return [
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    def after(self, *responses):
        self.land(*responses)
        self.run()
        return self.open().table().drop("origin")


def test_late_page_retracts_tracks_and_restores_superseded_duplicates(spark, tmp_path):
    def make_page(request_no, album_id, page_no, track_ids):
        return make_response(
            1,
            request_no,
            "album_tracks",
            album_id,
            {"items": [{"id": i} for i in track_ids]},
            page=page_no,
        )

    def select_tracks(df):
        return df.select("track_id", "album")

    albums = [{"id": "a", "name": "A"}, {"id": "b", "name": "B"}]
    search_response = make_response(
        1, 0, "album_search", "pop", {"albums": {"items": albums}}
    )
    harness = StreamHarness(spark, tmp_path, raw_tables.AlbumTrackStream)

    pages = (
        make_page(5, "a", 0, ["x"] * 50),
        make_page(6, "a", 1, ["shared"]),
        make_page(7, "b", 0, ["shared"]),
    )
    assert_same_rows(select_tracks(harness.after(*pages)), [])
    assert_same_rows(
        select_tracks(harness.after(search_response)), [("x", "A"), ("shared", "A")]
    )
    assert_same_rows(
        select_tracks(harness.after(make_page(2, "a", 0, ["y"]))),
        [("y", "A"), ("shared", "B")],
    )


def test_reads_file_with_old_modification_time(spark, tmp_path):
    def make_chart_response(track_id):
        return make_response(
            track_id, 0, "chart", None, {"tracks": {"data": [{"id": track_id}]}}
        )

    harness = StreamHarness(spark, tmp_path, raw_tables.ChartStream)
    harness.after(make_chart_response(2))
    harness.land(make_chart_response(1))
    os.utime(harness.landing / "2.parquet", (1e9, 1e9))
    harness.run()
    assert_same_rows(harness.open().table().select("id"), [(1,), (2,)])


def test_restarted_query_reads_only_uncommitted_and_new_files(
    spark, tmp_path, output, monkeypatch
):
    charts = [
        make_response(1, i, "chart", None, {"tracks": {"data": [{"id": i}]}})
        for i in range(9)
    ]
    data_dir = write_tables(tmp_path / "data", deezer_responses=charts[:6])
    batches = []
    original_apply = raw_tables.ChartStream.apply

    def fail_on_third_batch(stream, batch_df):
        batches.append(collect_rows(batch_df, "request_no"))
        if len(batches) == 3:
            raise OSError("stopped")
        original_apply(stream, batch_df)

    monkeypatch.setattr(raw_tables.ChartStream, "apply", fail_on_third_batch)
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream_chart_upsert(spark, data_dir, output.root)
    assert stream_chart_upsert(spark, data_dir, output.root).count() == 6
    assert batches[3:] == [batches[2]]

    write_tables(tmp_path / "data", deezer_responses=charts[6:])
    assert stream_chart_upsert(spark, data_dir, output.root).count() == 9
    assert sorted(row for batch in batches[4:] for row in batch) == [(6,), (7,), (8,)]


def test_batch_without_relevant_responses_is_noop(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, raw_tables.GenreTrackStream, deezer_genres=[{"id": 1}]
    )
    assert_same_rows(
        harness.after(make_response(1, 1, "chart", None, None)).select("id"), [(1,)]
    )


def test_renamed_video_is_retracted_from_previous_artist(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        aggregates.ArtistPerformanceStream,
        spotify_tracks=[
            make_track("1", "Old", "Ana"),
            make_track("2", "New", "Bo"),
            make_track("3", "Other", "Cy"),
        ],
        youtube_videos=[
            make_video("v", "Old", "label", likes=10),
            make_video("w", "Other", "label", likes=1),
        ],
    )
    rename_response = make_response(
        2, 1, "videos", "v", {"items": [make_video_item("v", "New", likes=20)]}
    )
    expected = [("ana", 1, None, 0.0), ("bo", 1, 0.2, 20.0), ("cy", 1, 0.01, 1.0)]
    assert_same_rows(harness.after(rename_response), expected)
    assert harness.open().artists.unmerged().filter("artist_name = 'cy'").count() == 1

    stale_response = make_response(
        1, 1, "videos", "v", {"items": [make_video_item("v", "Old", likes=15)]}
    )
    assert_same_rows(harness.after(stale_response), expected)


def test_search_cache_adds_new_results_without_duplicates(spark, tmp_path):
    cache_rows = [{"video_id": "x", "genre": "pop"}, {"video_id": "y", "genre": "rock"}]
    harness = StreamHarness(
        spark, tmp_path, raw_tables.VideoGenreStream, youtube_search_cache=cache_rows
    )
    search_results = {
        "items": [{"id": {"videoId": video_id}} for video_id in ("x", "y", "z")]
    }
    expected = [("x", "pop"), ("y", "pop"), ("z", "pop")]
    assert_same_rows(
        harness.after(make_response(1, 1, "search", "pop", search_results)), expected
    )
    stream = harness.open()
    assert_same_rows(stream.cache.read(), [*expected, ("y", "rock")])
    assert_same_rows(
        read_genre(stream.state, "rock", stream.cache.name), [("y", "rock")]
    )


@pytest.mark.parametrize(
    "stream_type", [raw_tables.AlbumTrackStream, raw_tables.VideoGenreStream]
)
def test_compaction_between_batches_preserves_results(
    spark, messy_dir, output, monkeypatch, stream_type
):
    monkeypatch.setattr(live_table, "MAX_APPENDED_PARTS", 2)
    monkeypatch.setattr(live_table, "VERSIONS_KEPT", 2)
    data = TableFolder(spark, messy_dir)
    stream = stream_type(data, output)
    stream.backfill(data, batches=5)
    assert_matches_sql(
        stream.table().drop("origin"), messy_dir, INGEST_QUERY_NAMES[stream_type]
    )


def test_compaction_rewrites_base_only_when_deltas_reach_its_size(
    spark, output, monkeypatch
):
    monkeypatch.setattr(live_table, "MAX_APPENDED_PARTS", 2)
    monkeypatch.setattr(live_table, "VERSIONS_KEPT", 2)
    table = live_table.MergeOnReadTable(
        output, "t", ("id",), partial(keep_last, keys=["id"], order=["revision"])
    )

    def make_df(row_count, revision):
        return spark.range(row_count).selectExpr("id", f"{revision} AS revision")

    table.create(lambda: make_df(6, 0))
    base_part = output.current("t").parts[0]
    table.add(make_df(2, 1))
    assert_same_rows(table.add(make_df(1, 3)), [(0, 3)])
    assert [part.rows for part in output.current("t").parts] == [6, 2]
    assert output.current("t").parts[0] == base_part

    table.add(make_df(4, 2))
    assert len(output.current("t").parts) == 1
    assert output.superseded("t") == []
    assert_same_rows(table.read(), [(0, 3), (1, 2), (2, 2), (3, 2), (4, 0), (5, 0)])
