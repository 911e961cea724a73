"""Tests for the operational behaviour of batch jobs: reruns, failure handling and persisted output."""

import json
from datetime import date
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_response,
    collect_rows,
    run_reference_sql,
    make_track,
    utc,
    make_video,
    write_tables,
)
from trackpulse.jobs import audit, extracts, layers
from trackpulse.jobs.history import SilverHistory
from trackpulse.jobs.ingest import MERGED_TABLES, IngestJob
from trackpulse.jobs.migration import import_pandas_files
from trackpulse.jobs.steps import StepFailedError
from trackpulse.plans.dashboard import build_table_previews
from trackpulse.plans.youtube import resolve_video_genre
from trackpulse.queries import ingestion
from trackpulse.queries.inputs import RUN_TIME
from trackpulse.queries.layers import model_catalog
from trackpulse.sources.raw import read_raw, read_raw_whole
from trackpulse.sources.tables import MissingTableError, TableFolder


@pytest.fixture
def messy(spark, messy_dir):
    return TableFolder(spark, messy_dir)


@pytest.fixture(scope="module")
def models(spark, messy_dir, tmp_path_factory):
    """Build the nine model tables one layer at a time and return their folder."""
    folder = TableFolder(spark, str(tmp_path_factory.mktemp("models")))
    for layer in layers.LAYERS:
        layers.refresh_layers(
            layers.raw_sources(TableFolder(spark, messy_dir)), folder, RUN_TIME, [layer]
        )
    return folder


def test_pending_responses_carry_over_until_dependencies_arrive(spark, tmp_path):
    chart = {"tracks": {"data": [{"id": 1, "album": {"title": "A"}}]}}
    daily_batches = [
        [
            make_response(1, 1, "album_tracks", "A", {"data": [{"id": 7}]}),
            make_response(1, 2, "artist_top", "5", {"data": [{}]}),
        ],
        [],
        [
            make_response(2, 1, "chart", None, chart),
            make_response(1, 0, "genre_artists", "132", {"data": [{"id": 5}]}),
        ],
    ]
    stored = TableFolder(spark, str(tmp_path / "nothing"))
    for day, responses in enumerate(daily_batches):
        landing = TableFolder(
            spark, write_tables(tmp_path / f"landing{day}", deezer_responses=responses)
        )
        merged = TableFolder(spark, str(tmp_path / f"raw{day}"))
        IngestJob(stored, landing, merged).run(["deezer_albums", "deezer_genres"])
        stored = merged
    assert collect_rows(stored.read("deezer_albums"), "id") == [(7,)]
    assert collect_rows(stored.read("deezer_genres"), "genre_id") == [(132,)]


def test_late_responses_preserve_rows_without_retained_source_responses(
    spark, tmp_path, output
):
    def make_genre_response(run_id):
        return make_response(run_id, 0, "genre_artists", "132", {"data": [{"id": 5}]})

    change_feed_responses = [
        make_genre_response(2),
        make_response(2, 1, "artist_top", "5", {"data": [{"id": 70}]}),
    ]
    ingestion.raw_change_feed(
        spark,
        write_tables(tmp_path / "first", deezer_responses=change_feed_responses),
        output.root,
    )
    late_landing = TableFolder(
        spark,
        write_tables(
            tmp_path / "late",
            deezer_responses=[make_genre_response(1), make_genre_response(3)],
        ),
    )
    for _ in range(2):
        IngestJob(output, late_landing, output).deezer_genres()
    assert collect_rows(output.read("deezer_genres"), "id") == [(70,)]


def test_multi_genre_artist_tracks_are_flattened_once_per_genre(spark, tmp_path):
    genre_responses = [
        make_response(1, i, "genre_artists", genre, {"data": [{"id": 5}]})
        for i, genre in enumerate(["132", "116"])
    ]
    top_tracks_response = make_response(
        1, 9, "artist_top", "5", {"data": [{"id": 70}, {"id": 71}]}
    )
    data_dir = write_tables(
        tmp_path,
        deezer_responses=[*genre_responses, top_tracks_response, top_tracks_response],
    )
    flattened = collect_rows(
        ingestion.flatten_genre_tracks(spark, data_dir),
        "genre_request_no",
        "pos",
        "id",
        "genre_id",
    )
    assert_same_rows(
        flattened, [(0, 0, 70, 132), (0, 1, 71, 132), (1, 0, 70, 116), (1, 1, 71, 116)]
    )
    assert_same_rows(
        collect_rows(ingestion.deezer_genres_ingest(spark, data_dir), "id", "genre_id"),
        [(70, 116), (71, 116)],
    )


def test_json_body_with_trailing_content_is_treated_as_failed(spark, tmp_path):
    # Every suffix except the first deliberately makes the JSON malformed.
    suffixes = [
        " \n",
        ',"x":1',
        ',"well_formed":true}',
        ",{}",
        ',{"seal":0}]}',
        "]}",
        " {}",
        ",",
    ]
    bodies = [
        json.dumps({"tracks": {"data": [{"id": i}]}}) + suffix
        for i, suffix in enumerate(suffixes)
    ]
    responses = [
        make_response(1, i, "chart", None, body) for i, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, deezer_responses=responses)
    assert collect_rows(ingestion.flatten_chart_tracks(spark, data_dir), "id") == [(0,)]


def test_initial_ingest_writes_only_when_input_has_rows(
    spark, messy, empty_dir, tmp_path, output
):
    missing_folder = TableFolder(spark, str(tmp_path / "nowhere"))
    assert set(
        IngestJob(missing_folder, TableFolder(spark, empty_dir), output).run().values()
    ) == {0}
    assert output.names() == []
    assert IngestJob(missing_folder, messy, output).deezer_charts()["deezer_charts"] > 0


def test_ingest_fails_on_missing_landing_table(spark, messy, tmp_path, output):
    with pytest.raises(StepFailedError) as exc_info:
        IngestJob(messy, TableFolder(spark, str(tmp_path)), output).deezer_charts()
    assert "deezer_responses" in str(exc_info.value.__cause__)
    assert output.names() == []


def test_ingest_fails_on_corrupt_stored_table(spark, messy, tmp_path, output):
    # Deliberately corrupted for the test.
    (tmp_path / "deezer_charts.parquet").write_text("not a Parquet file")
    with pytest.raises(StepFailedError, match="deezer_charts"):
        IngestJob(TableFolder(spark, str(tmp_path)), messy, output).deezer_albums()
    assert output.names() == []


def test_genre_priority_and_labels_are_configurable(spark):
    search_results = [
        ("a", "pop"),
        ("a", "rock"),
        ("b", "zouk"),
        ("b", "pop"),
        ("b", None),
        ("c", None),
        (None, "pop"),
    ]
    search_cache_df = spark.createDataFrame(
        search_results, "video_id string, genre string"
    )
    assert_same_rows(
        resolve_video_genre(search_cache_df, ["rock"], {"rock": "rock music"}),
        [("a", "rock", "rock music"), ("b", "pop", None), ("c", None, None)],
    )


def test_clean_videos_requires_input_table_and_cleans_description(
    spark, tmp_path, output
):
    with pytest.raises(MissingTableError):
        ingestion.clean_videos(spark, output.root)
    raw = TableFolder(
        spark,
        write_tables(tmp_path / "raw", youtube_videos=[make_video("v", "A 🔥", "c")]),
    )
    raw.replace(
        "youtube_videos",
        raw.read("youtube_videos").withColumn("description", F.lit("#new  mix!")),
    )
    assert collect_rows(
        ingestion.clean_videos(spark, raw.root), "title", "description"
    ) == [("A", "new mix!")]


@pytest.mark.parametrize(
    "name", [name for tables in layers.LAYERS.values() for name in tables]
)
def test_layers_built_separately_match_reference_sql(models, messy_dir, name):
    assert_matches_sql(models.read(name), messy_dir, name)


def test_catalog_describes_models_and_reflects_rebuild(
    spark, messy_dir, empty_dir, monkeypatch
):
    initial_rows = collect_rows(model_catalog(spark, empty_dir, database="named"))
    assert {row[-2:] for row in initial_rows} == {(0, 0)}

    # The rebuild must not drop and recreate a catalog table, which would make it briefly unreadable.
    monkeypatch.delattr(type(spark.catalog), "createTable")
    catalog_df = model_catalog(spark, messy_dir, database="named")
    expected = [
        (name, layer, column, position, len(table), table[column].null_count)
        for layer, names in layers.LAYERS.items()
        for name in names
        for table in [run_reference_sql(messy_dir, name)]
        for position, column in enumerate(table.column_names, start=1)
    ]
    assert_same_rows(catalog_df.drop("data_type"), expected)
    assert_same_rows(
        catalog_df.drop("row_count", "null_count"), [row[:-2] for row in initial_rows]
    )
    assert {("published_at", "timestamp_ntz"), ("month", "date")} < {
        (row[2], row[4]) for row in initial_rows
    }
    assert_matches_sql(
        spark.sql("SELECT * FROM named.tracks_silver"), messy_dir, "tracks_silver"
    )


def test_previews_without_genre_filter_count_all_silver_rows(models):
    previews_df = build_table_previews(models.read, genres=(), rows=3).where(
        "table_name = 'tracks_silver'"
    )
    total = models.read("tracks_silver").count()
    assert collect_rows(previews_df, "position", "total_rows") == [
        (1, total),
        (2, total),
        (3, total),
    ]


def test_failed_table_skips_downstream_layers(messy, output):
    def read_with_missing_charts(name):
        return (
            messy.read("absent")
            if name == "deezer_charts"
            else layers.raw_sources(messy)(name)
        )

    with pytest.raises(StepFailedError, match="deezer_charts_bronze"):
        layers.refresh_layers(read_with_missing_charts, output, RUN_TIME)
    assert set(output.names()) == set(layers.LAYERS["bronze"]) - {
        "deezer_charts_bronze"
    }
    with pytest.raises(ValueError, match="platinum"):
        layers.refresh_layers(read_with_missing_charts, output, RUN_TIME, ["platinum"])


def test_snapshot_overwrites_only_its_own_date(spark, output):
    def make_snapshot(row_count, day):
        return spark.range(row_count).withColumn("analysis_date", F.lit(day))

    history = SilverHistory(output)
    june = date(2024, 6, 15)
    july = date(2024, 7, 15)
    for row_count, day in ((2, june), (5, july), (3, july)):
        history.store(make_snapshot(row_count, day), day)
    with pytest.raises(Exception, match="another date"):
        history.store(make_snapshot(1, july), june)
    assert_same_rows(
        history.read().groupBy("analysis_date").count(), [(june, 2), (july, 3)]
    )
    assert history.read(last=june).count() == 2


def test_extracts_without_genre_filter_contain_full_reports(models, messy_dir, output):
    filtered_counts = extracts.write_dashboard_extracts(
        models.read, output, ["no such genre"]
    )
    assert (
        filtered_counts["duration_vs_engagement"]
        == 0
        < filtered_counts["available_genres"]
    )
    for name in extracts.write_dashboard_extracts(models.read, output):
        assert_matches_sql(output.read(name), messy_dir, name)


def test_audit_quarantines_incomplete_rows_and_validates_schema(
    spark, tmp_path, output
):
    tracks = [make_track("s1", "", ""), make_track(None, "x", None)]
    raw = TableFolder(spark, write_tables(tmp_path / "raw", spotify_tracks=tracks))
    audit.audit_sources(raw, output)
    ((table, null_columns, record),) = collect_rows(output.read(audit.QUARANTINE))
    assert (table, null_columns, json.loads(record)["name"]) == (
        "spotify_tracks",
        ["track_id", "artist"],
        "x",
    )

    raw.replace(
        "deezer_charts",
        raw.read("deezer_charts").withColumn("id", F.lit("x")).drop("link"),
    )
    with pytest.raises(StepFailedError, match="deezer_charts") as exc_info:
        audit.audit_sources(raw, output)
    assert (
        "id should be bigint but is string; link should be string but is missing"
        in str(exc_info.value.__cause__)
    )


def test_imports_pandas_files_as_raw_tables(spark, tmp_path, output):
    tracks = [
        make_track("s1", "first", "a", duration_ms=1999),
        make_track("s1", "second", "a", popularity=None),
    ]
    pd.DataFrame(tracks).to_parquet(tmp_path / "spotify_tracks.parquet")
    published = pd.Timestamp("2024-06-08 00:00:00.123456789", tz="UTC")
    pd.DataFrame([make_video("v", "t", "c", published_at=published)]).to_parquet(
        tmp_path / "youtube_videos.parquet"
    )
    pd.DataFrame({"video_id": ["x", "y"]}).to_parquet(
        tmp_path / "youtube_search_r&b.parquet"
    )
    pd.DataFrame({"video_id": ["x"]}).to_parquet(
        tmp_path / "youtube_search_hip hop.parquet"
    )

    import_pandas_files(TableFolder(spark, str(tmp_path)), output)
    read_imported = partial(read_raw_whole, output)
    assert_same_rows(
        read_imported("spotify_tracks").select(
            "name", "duration_ms", "popularity", "seq"
        ),
        [("first", 1999, None, 0), ("second", None, None, 1)],
    )
    assert collect_rows(read_imported("youtube_videos"), "published_at") == [
        (utc("2024-06-08 00:00:00.123456"),)
    ]
    assert_same_rows(
        read_raw(output, "youtube_search_cache"),
        [("x", "r&b"), ("y", "r&b"), ("x", "hip hop")],
    )
