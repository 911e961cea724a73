"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from trackpulse.operators.skew import MIN_INPUT_BYTES_CONF, ROWS_PER_TASK_CONF
from trackpulse.queries.sql import load_equivalent_sql
from trackpulse.sources.responses import PLATFORMS
from trackpulse.sources.schemas import (
    ORDERED_TABLES,
    RAW_TABLES,
    RESPONSES_SCHEMA,
    SEQ,
    extend_schema,
)

# Lower the hot key thresholds and disable auto-broadcast joins so small tables exercise the salting code path.
FORCED_SALTING_CONF = {
    ROWS_PER_TASK_CONF: "4",
    MIN_INPUT_BYTES_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

INPUT_SCHEMAS = {
    **{name: extend_schema(RAW_TABLES[name], SEQ) for name in ORDERED_TABLES},
    **{name: RAW_TABLES[name] for name in ("youtube_search_cache", "youtube_videos")},
    **{f"{platform}_responses": RESPONSES_SCHEMA for platform in PLATFORMS},
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows to a Parquet file. Omitted columns are null, and ``seq`` defaults to the row index."""
    path.parent.mkdir(parents=True, exist_ok=True)
    indexed_rows = [{"seq": index, **row} for index, row in enumerate(rows)]
    pq.write_table(
        pa.Table.from_pylist(indexed_rows, to_arrow_schema(INPUT_SCHEMAS[table_name])),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written with no rows."""
    assert set(tables) <= set(INPUT_SCHEMAS)
    for name in INPUT_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def make_response(
    run_id: int,
    request_no: int,
    endpoint: str,
    key: str | None,
    body: object,
    **columns: object,
) -> dict:
    """Build a landed API response row. ``body`` is serialized to JSON unless it is a string or None."""
    return {
        "run_id": run_id,
        "request_no": request_no,
        "endpoint": endpoint,
        "request_key": key,
        "page": 0,
        "fetched_at": utc("2024-06-16 03:00"),
        "landed_at": utc("2024-06-16 03:01"),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_track(
    track_id: str | None, name: str | None, artist: str | None, **columns: object
) -> dict:
    """Build a raw catalogue track row."""
    return {"track_id": track_id, "name": name, "artist": artist, **columns}


def make_video(
    video_id: str, title: str | None, channel_title: str | None, **columns: object
) -> dict:
    """Build a raw video row, defaulting to 100 views, no engagement and the channel title as the channel ID."""
    stats = {"views": 100, "likes": 0, "favorite_count": 0, "comment_count": 0}
    metadata = {
        "title": title,
        "channel_id": str(channel_title),
        "channel_title": channel_title,
    }
    return {"video_id": video_id, **metadata, **stats, "tags": "", **columns}


def make_video_item(
    video_id: str,
    title: str = "t",
    channel: str = "c",
    views: int = 100,
    likes: int = 0,
) -> dict:
    """Build a complete item for a video details API response."""
    snippet = {
        "title": title,
        "channelId": channel,
        "channelTitle": channel,
        "thumbnails": {},
    }
    return {
        "id": video_id,
        "snippet": {**snippet, "publishedAt": "2020-01-01T00:00:00Z"},
        "contentDetails": {"duration": "PT1M"},
        "statistics": {"viewCount": str(views), "likeCount": str(likes)},
    }


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *[table[name].to_pylist() for name in columns or table.column_names],
            strict=True,
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""

    def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            exact_values = [
                repr(value) for value in row if not isinstance(value, (float, datetime))
            ]
            return exact_values, [
                f"{value:.6e}" for value in row if isinstance(value, float)
            ]

        return sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )

    def values_match(a: object, b: object) -> bool:
        return a == b or (
            isinstance(a, float) and b is not None and math.isclose(a, b, rel_tol=1e-9)
        )

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(load_equivalent_sql(query_name)))


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    expected = run_reference_sql(data_dir, query_name)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Sum a Spark stage metric, such as ``inputRecords``, over the jobs triggered by ``action``."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return sum(
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
