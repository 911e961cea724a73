"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from tests.support import executed_plan
from trackpulse.queries import ingestion, insights, layers, reports
from trackpulse.queries.inputs import silver_view
from trackpulse.session import session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "query",
    [
        layers.track_video_matches,
        insights.video_match_coverage,
        insights.unmatched_engaging_videos,
        insights.release_timing_engagement,
        insights.genre_overlap,
        insights.scatter_sample,
        ingestion.flatten_album_tracks,
        reports.duration_histogram,
        reports.preview_videos,
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(spark, sample_dir, query):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "NestedLoop|Cartesian|Python", executed_plan(query(spark, sample_dir))
        )


@pytest.mark.parametrize("salted", [False, True])
def test_silver_scans_catalogue_once_and_shuffles_once_per_join_key(
    spark, sample_dir, request, salted
):
    if salted:
        request.getfixturevalue("salting")
    with session_settings(spark, NO_BROADCAST_CONF):
        silver_df = silver_view(spark, sample_dir)
        silver_df.toArrow()
        plan = executed_plan(silver_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[track_id", plan)) == 1
    assert len(re.findall(r"(SortMerge|ShuffledHash)Join \[album_name", plan)) == 1


def test_title_cleaning_is_not_recomputed_in_filters(spark, sample_dir):
    plan = executed_plan(silver_view(spark, sample_dir))
    assert not re.search(r"Filter .*regexp_replace", plan)


@pytest.mark.parametrize("query", [ingestion.flatten_videos, insights.chart_history])
def test_json_is_parsed_once_and_endpoint_filter_is_pushed_down(
    spark, sample_dir, query
):
    plan = executed_plan(query(spark, sample_dir))
    assert plan.count("from_json") == 1
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(endpoint", plan)


def test_top_channels_prunes_unused_columns(spark, sample_dir):
    plan = executed_plan(reports.top_channels(spark, sample_dir))
    assert (
        "ReadSchema: struct<video_id:string,channel_id:string,channel_title:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan
