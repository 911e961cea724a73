"""Tests for page selection when flattening paginated API responses."""

import pytest

from tests.support import assert_same_rows, make_response, write_tables
from trackpulse.queries import ingestion


def _make_page_responses(endpoint, key, items_field, pages):
    """Build responses from (page number, size) pairs in request order. A size of None marks a failed request."""
    bodies = [
        None if size is None else {items_field: [{"id": "t"}] * size}
        for _, size in pages
    ]
    return [
        make_response(1, request_no, endpoint, key, body, page=page)
        for request_no, ((page, _), body) in enumerate(
            zip(pages, bodies, strict=True), start=1
        )
    ]


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        pytest.param(
            [(0, 50), (1, 49), (2, 50)],
            [(0, 50), (1, 49)],
            id="a short page is the last",
        ),
        pytest.param([(0, 50), (2, 50)], [(0, 50)], id="a gap stops the reading"),
        pytest.param([(0, None), (1, 50)], [], id="a failed page stops the reading"),
        pytest.param(
            [(0, None), (1, 3), (0, 50)], [(0, 50), (1, 3)], id="a retry fills in"
        ),
        pytest.param(
            [(0, 2), (0, 50), (1, 3)], [(0, 2)], id="the earliest success counts"
        ),
    ],
)
def test_album_tracks_pagination(spark, tmp_path, pages, expected):
    search = make_response(
        1, 0, "album_search", "pop", {"albums": {"items": [{"id": "a"}, {"id": None}]}}
    )
    other_run_search = {**search, "run_id": 2}
    responses = [
        search,
        search,
        other_run_search,
        *_make_page_responses("album_tracks", "a", "items", pages),
    ]
    tracks_df = ingestion.flatten_album_tracks(
        spark, write_tables(tmp_path, spotify_responses=responses)
    )
    assert_same_rows(tracks_df.groupBy("page").count(), expected)


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        pytest.param(
            [(0, 29), (1, 9), (2, 1)],
            [(0, 29), (1, 9)],
            id="the page that passes the cap is whole",
        ),
        pytest.param(
            [(0, 30), (1, 9)], [(0, 30)], id="reaching the cap stops the reading"
        ),
        pytest.param(
            [(0, 1), (1, 0), (2, 1), (3, 1)],
            [(0, 1), (2, 1)],
            id="short pages go on to the limit",
        ),
        pytest.param(
            [(0, 1), (1, None), (2, 1)], [(0, 1)], id="a failed page stops the reading"
        ),
    ],
)
def test_recommendations_pagination(spark, tmp_path, pages, expected):
    data_dir = write_tables(
        tmp_path,
        spotify_responses=_make_page_responses(
            "recommendations", None, "tracks", pages
        ),
    )
    tracks_df = ingestion.flatten_recommendations(
        spark, data_dir, per_page=10, max_results=30
    )
    assert_same_rows(tracks_df.groupBy("page").count(), expected)
