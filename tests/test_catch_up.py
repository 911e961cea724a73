"""Test the change feed against diffs of daily snapshots, each fully recomputed from all responses to date."""

import random
from datetime import timedelta

import pytest

from tests.messy_data import messy_tables
from tests.support import (
    assert_same_rows,
    make_response,
    run_reference_sql,
    utc,
    write_tables,
)
from trackpulse.jobs.catch_up import CatchUpJob
from trackpulse.queries.ingestion import raw_change_feed

INGEST_QUERY_NAMES = {
    **{
        name: f"{name}_ingest"
        for name in (
            "deezer_charts",
            "deezer_genres",
            "deezer_albums",
            "spotify_tracks",
        )
    },
    **{name: f"{name}_ingest" for name in ("youtube_search", "youtube_videos")},
    "spotify_search": "spotify_albums_ingest",
}
DAYS = [utc("2024-06-16 23:30") + timedelta(days=offset) for offset in (0, 1, 2, 5)]


def filter_by_landing_days(tables, days):
    return {
        name: [row for row in rows if row["landed_at"] in days]
        for name, rows in tables.items()
    }


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Return stored tables, out-of-order responses, a directory containing both, and the brute-force change feed."""
    stored_tables = messy_tables(seed=3)
    responses = {
        name: stored_tables.pop(name)
        for name in list(stored_tables)
        if name.endswith("_responses")
    }
    for row in (row for rows in responses.values() for row in rows):
        row["landed_at"] = random.Random(row["request_no"]).choice(DAYS)

    changes, snapshots = [], {}
    for num_days in range(len(DAYS) + 1):
        data_dir = write_tables(
            tmp_path_factory.mktemp("so-far"),
            **stored_tables,
            **filter_by_landing_days(responses, DAYS[:num_days]),
        )
        for table, query_name in INGEST_QUERY_NAMES.items():
            current = {
                next(iter(row.values())): row
                for row in run_reference_sql(data_dir, query_name).to_pylist()
            }
            previous, snapshots[table] = snapshots.get(table, current), current
            for key in (
                key
                for key in previous.keys() | current.keys()
                if previous.get(key) != current.get(key)
            ):
                change_type = (
                    "insert"
                    if key not in previous
                    else "delete" if key not in current else "update"
                )
                changed_columns = (
                    sorted(
                        c for c in current[key] if current[key][c] != previous[key][c]
                    )
                    if change_type == "update"
                    else []
                )
                row_key = None if key is None else str(key)
                changes.append(
                    (
                        table,
                        DAYS[num_days - 1].date(),
                        row_key,
                        change_type,
                        ",".join(changed_columns) or None,
                    )
                )
    return stored_tables, responses, data_dir, changes


def test_emits_track_changes_when_album_enters_and_leaves_chart(spark, tmp_path):
    def make_chart(day, album):
        body = {"tracks": {"data": [{"id": 1, "album": {"title": album}}]}}
        return make_response(day, 1, "chart", None, body, landed_at=DAYS[day])

    tracks = make_response(
        0,
        0,
        "album_tracks",
        "A",
        {"data": [{"id": 7}, {"id": 8, "title": "new"}]},
        landed_at=DAYS[0],
    )
    data_dir = write_tables(
        tmp_path,
        deezer_albums=[{"id": 8, "title": "old"}],
        deezer_responses=[tracks, make_chart(1, "A"), make_chart(2, "B")],
    )
    entry_date = DAYS[1].date()
    exit_date = DAYS[2].date()
    assert_same_rows(
        raw_change_feed(spark, data_dir),
        [
            ("deezer_charts", entry_date, "1", "insert", None),
            ("deezer_albums", entry_date, "7", "insert", None),
            ("deezer_albums", entry_date, "8", "update", "title"),
            ("deezer_charts", exit_date, "1", "update", "album"),
            ("deezer_albums", exit_date, "7", "delete", None),
            ("deezer_albums", exit_date, "8", "update", "title"),
        ],
    )
