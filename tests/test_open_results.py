"""Tests for the guarantees of queries that allow several valid results or require a specific row order."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_response,
    collect_rows,
    run_reference_sql,
    make_track,
    utc,
    make_video,
    write_tables,
)
from trackpulse.jobs.extracts import FETCH_REQUESTS
from trackpulse.plans.estimates import approx_frequent_tags
from trackpulse.queries import ingestion, insights, reports


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _group_rows(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def test_all_fetch_batches_except_last_are_full(spark, data_dir, output):
    assignments = collect_rows(
        ingestion.video_fetch_batches(spark, data_dir, output.root)
    )
    missing_ids = collect_rows(run_reference_sql(data_dir, "missing_video_ids"))
    assert_same_rows([(video_id,) for video_id, _ in assignments], missing_ids)
    assert sorted(batch for _, batch in assignments) == [
        index // 50 for index in range(len(missing_ids))
    ]
    requests = collect_rows(output.read(FETCH_REQUESTS))
    assert_same_rows(
        [(video_id, batch) for batch, ids in requests for video_id in ids.split(",")],
        assignments,
    )


def test_exported_json_matches_top_silver_rows(spark, data_dir):
    def sort_key(row):
        return -row["trend_score"], [(value is None, value) for value in row.values()]

    top_rows = sorted(
        run_reference_sql(data_dir, "tracks_silver").to_pylist(), key=sort_key
    )[:200]
    records = collect_rows(reports.export_records(spark, data_dir, limit=200))
    for position, (exported, row) in enumerate(
        zip(records, top_rows, strict=True), start=1
    ):
        assert exported[:3] == (position, row["track_id"], row["trend_score"])
        assert json.loads(exported[3]) == json.loads(
            json.dumps(row, default=date.isoformat)
        )


def test_rank_tracks_sorts_by_trend_score_descending(spark, sample_dir):
    scores = collect_rows(reports.rank_tracks(spark, sample_dir), "trend_score")
    assert scores == sorted(scores, reverse=True)


def test_genre_reach_is_within_five_percent(spark, data_dir):
    columns = "youtube_genre", "track_id", "artist_name", "video_id"
    matches = _group_rows(
        collect_rows(run_reference_sql(data_dir, "track_video_matches"), *columns)
    )
    estimates = collect_rows(insights.approx_genre_reach(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(genre, len(rows)) for genre, rows in matches.items()],
    )
    for genre, _, *counts in estimates:
        for estimate, values in zip(
            counts, zip(*matches[genre], strict=True), strict=True
        ):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_observed_rates_within_rank_tolerance(spark, data_dir):
    silver_rows = collect_rows(
        run_reference_sql(data_dir, "tracks_silver"),
        "youtube_genre",
        "youtube_engagement_rate",
    )
    rates = _group_rows(row for row in silver_rows if row[1] is not None)
    estimates = collect_rows(insights.approx_engagement_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(genre, len(rows)) for genre, rows in rates.items()],
    )
    for genre, count, *quantiles in estimates:
        sorted_rates = sorted(rates[genre])
        tolerance = 0.002 * count + 1
        for probability, rate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_rates, (rate,)) + 1
            max_rank = bisect_right(sorted_rates, (rate,))
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def _assert_frequent_tags(result_df, exact_counts, min_support):
    total = sum(exact_counts.values())
    estimates = {
        tag: estimate
        for tag, estimate, total_pairs in collect_rows(result_df)
        if total_pairs == total
    }
    assert {
        tag for tag, count in exact_counts.items() if count >= min_support * total
    } <= estimates.keys()
    for tag, estimate in estimates.items():
        assert (
            exact_counts[tag] >= min_support / 2 * total
            and abs(estimate - exact_counts[tag]) <= min_support / 2 * total
        )


def test_frequent_tags(spark, data_dir):
    exact_counts = dict(
        collect_rows(
            run_reference_sql(data_dir, "tag_engagement"), "tag", "video_count"
        )
    )
    _assert_frequent_tags(
        insights.approx_frequent_tags(spark, data_dir), exact_counts, 0.002
    )


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tags = [
        f"once{n},band{n % 20},{'music' if n % 3 else ''},niche{n % 90}"
        for n in range(30_000)
    ]
    exact_counts = Counter(tag for line in tags for tag in line.split(",") if tag)
    videos_df = spark.createDataFrame(
        [(line,) for line in tags], "tags string"
    ).coalesce(2)
    _assert_frequent_tags(approx_frequent_tags(videos_df, 0.01), exact_counts, 0.01)


def test_scatter_sample_preserves_distribution_per_genre(spark, data_dir):
    sample_df = insights.scatter_sample(spark, data_dir)
    silver_rows = collect_rows(
        run_reference_sql(data_dir, "tracks_silver"), *sample_df.columns[:-1]
    )
    eligible = _group_rows(row for row in silver_rows if None not in row)
    sampled = _group_rows(collect_rows(sample_df))
    assert sampled.keys() == eligible.keys()
    for genre, rows in sampled.items():
        population = eligible[genre]
        assert len(rows) == min(500, len(population))
        assert {row[-1] for row in rows} == {len(population) / len(rows)}
        assert Counter(row[:-1] for row in rows) <= Counter(population)
        for metric_index in (2, 3):
            sample_values, all_values = (
                sorted(row[metric_index] for row in group)
                for group in (rows, population)
            )
            cdf_diffs = (
                bisect_right(sample_values, x) / len(sample_values)
                - bisect_right(all_values, x) / len(all_values)
                for x in all_values
            )
            assert max(map(abs, cdf_diffs)) <= 0.12


def test_channel_resolution_handles_suffixes_renames_and_misspellings(spark, tmp_path):
    songs = [
        ("Harbour", "Zoé Marlowe"),
        ("Lantern", "Quiet Music"),
        ("Intro", "Bo-Bo"),
        ("Intro", "Cy"),
    ]
    uploads = [
        ("topic", "Zoe Marlowe - Topic", "Harbour", "2020-01-01"),
        ("vevo", "QuietMusicVEVO", "vlog", "2020-01-01"),
        ("renamed", "BO-BO Official", "Intro", "2020-01-01"),
        ("renamed", "A New Era", "vlog", "2021-01-01"),
        ("renamed", None, "vlog", "2022-01-01"),
        ("typo", "Zoe Marlow", "Zoé Marlowe - Harbour (Live)", "2020-01-01"),
        ("namesake", "Joe Marlowe", "vlog", "2020-01-01"),
        ("label", "Big Records", "Harbour", "2020-01-01"),
        ("label", "Big Records", "Lantern", "2020-01-01"),
        ("fan", "zoe marlowe fans", "vlog", "2020-01-01"),
        ("reuploader", "user_12", "Lantern", "2020-01-01"),
        ("nameless", None, None, "2020-01-01"),
        ("suffix only", " - Topic", "vlog", "2020-01-01"),
    ]
    data_dir = write_tables(
        tmp_path,
        spotify_tracks=[
            make_track("s", title, artist)
            for title, artist in [*songs, ("Noise", "?!")]
        ],
        youtube_videos=[
            make_video(
                f"v{n}", title, channel_title, channel_id=channel, published_at=utc(day)
            )
            for n, (channel, channel_title, title, day) in enumerate(uploads)
        ],
    )
    assert_same_rows(
        insights.artist_channel_resolution(spark, data_dir),
        [
            ("topic", "zoe marlowe - topic", "artist", "zoé marlowe", "name", 1, 1, 1),
            ("vevo", "quietmusicvevo", "artist", "quiet music", "name", 1, 0, 0),
            ("renamed", "a new era", "artist", "bobo", "name", 3, 0, 0),
            ("typo", "zoe marlow", "artist", "zoé marlowe", "spelling", 1, 1, 1),
            ("namesake", "joe marlowe", "other", None, None, 1, 0, 0),
            ("label", "big records", "label", None, None, 2, 0, 2),
            ("fan", "zoe marlowe fans", "fan", None, None, 1, 0, 0),
            ("reuploader", "user_12", "fan", None, None, 1, 0, 1),
            ("nameless", None, "other", None, None, 1, 0, 0),
            ("suffix only", " - topic", "other", None, None, 1, 0, 0),
        ],
    )


def test_similar_artists_rank_by_tag_overlap_and_use_album_genres(spark, tmp_path):
    ten_tags = ",".join(f"t{number}" for number in range(10))
    three_tags = "a,b,c"
    tags_by_artist = {
        "Ana": f"{three_tags},{ten_tags}",
        "Bo": ten_tags,
        "Cy": three_tags,
    }
    data_dir = write_tables(
        tmp_path,
        spotify_tracks=[
            make_track("s", f"Song of {name}", name, query="pop")
            for name in tags_by_artist
        ],
        spotify_search=[{"album_id": "a", "artist": "Albumist", "query": "pop"}],
        youtube_videos=[
            make_video(name, "vlog", name, tags=tags)
            for name, tags in tags_by_artist.items()
        ],
    )
    suggestions = collect_rows(
        insights.similar_artists(spark, data_dir),
        "artist_name",
        "position",
        "similar_artist",
    )
    assert _group_rows(sorted(suggestions))["ana"] == [
        (1, "bo"),
        (2, "cy"),
        (3, "albumist"),
    ]


def test_similar_artists_rank_collaborations_and_rare_tags_above_shared_genre(
    spark, tmp_path
):
    genres = {
        "Ana": "pop",
        "Bo": "pop",
        "Cy": "pop",
        "Di": "jazz",
        "Ed": "folk",
        "Flo": None,
    }
    collaboration = {
        "tracks": [
            {
                "artists": [
                    {"name": name}
                    for name in ("Ana", "DI", "Not in the catalogue", None)
                ]
            }
        ]
    }
    data_dir = write_tables(
        tmp_path,
        spotify_tracks=[
            make_track("s", f"Song of {name}", name, query=genre)
            for name, genre in genres.items()
        ],
        youtube_videos=[
            make_video("v1", "vlog", "Ana - Topic", tags="Surf,own"),
            make_video("v2", "vlog", "Cy", tags="surf"),
        ],
        spotify_responses=[make_response(1, 1, "recommendations", "pop", collaboration)]
        * 2,
    )
    columns = (
        "artist_name",
        "position",
        "similar_artist",
        "credited_together",
        "shared_traits",
    )
    suggestions = _group_rows(
        sorted(collect_rows(insights.similar_artists(spark, data_dir), *columns))
    )
    assert suggestions["ana"] == [
        (1, "di", True, ""),
        (2, "not in the catalogue", True, ""),
        (3, "cy", False, "genre: pop, tag: surf"),
        (4, "bo", False, "genre: pop"),
    ]
    assert suggestions.keys() == {"ana", "bo", "cy", "di", "not in the catalogue"}


def test_similar_artists_mostly_share_a_genre_on_sample_data(spark, sample_dir):
    suggestions = insights.similar_artists(spark, sample_dir).toArrow().to_pandas()
    assert not suggestions.duplicated(["artist_name", "similar_artist"]).any()
    assert (suggestions.artist_name != suggestions.similar_artist).all()
    assert suggestions.groupby("artist_name").size().max() == 10
    assert suggestions.shared_traits.str.contains("genre: ").mean() > 0.5
