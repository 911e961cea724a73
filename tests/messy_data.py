"""Small random input tables with low-cardinality values, so key collisions, duplicates and missing keys are common.

All data is synthetic, including the deliberately corrupted response bodies.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from datetime import timedelta

from tests.support import make_response, utc

TITLES = [
    *["Intro"] * 6,
    *[
        "Blue (Live)",
        "blue live",
        "Song -",
        "song",
        " Song",
        "Drop The Bass",
        "$ong",
        "",
        "()",
        "Don't Stop",
    ],
    *[
        "Midnight Rain",
        "Midnight Rein",
        "Midnight Rains",
        "Полночный дождь",
        "Полночный дожд",
        "Café Noir",
    ],
    *[
        'a,"b"\\',
        "two\nlines",
        "carriage\r\nreturn\r",
        "tab\tbed ",
        "#tag",
        "long " * 250,
        None,
    ],
]
ARTISTS = [
    *["Ana"] * 4,
    "ANA ",
    "Bo-Bo",
    "bobo",
    "Cy (Trio)",
    "Electronic Di",
    "Эля",
    "",
    "?!",
    None,
]
ALBUMS = ["Jazz", "jazz", "Pop", "First", "First ", "", None]
GENRES = [
    "pop",
    "pop",
    "rock",
    "jazz",
    "hip hop",
    "Hip-Hop",
    " Pop ",
    "r&b",
    "lo-fi (beats)",
    "音楽/%",
    "-",
    "",
    None,
]
RELEASE_DATES = [
    *[
        "2024-06-01",
        "2024-05-16",
        "2024-05-15",
        "2024-06-20",
        "2020",
        "2031-01-01",
        "0001",
        "9999-12-31",
    ],
    *["1999-07", "0000", "2021-02-30", "2020\n", " 2020", "", "٢٠٢٠", None],
]
VIDEO_TITLES = [
    *TITLES,
    "Blue (Live) 🔥",
    "Ana - Intro (Official)",
    "intro | cy trio",
    "Эля: Полночный дождь!",
]
PUBLISHED = [
    "2024-06-08 00:00",
    "2024-06-08 00:00:00.000001",
    "2019-01-01 02:00",
    "2023-11-05 06:30",
    "2024-05-24",
]
TAGS = ["", "music", "Music, rock ,,music", "a,b", " , "]
LARGE_INT = 1 << 40


def messy_tables(seed: int) -> dict[str, list[dict]]:
    gen = _RandomDataGenerator(seed)
    return {
        "spotify_tracks": gen.stored(150, gen.catalogue_row),
        "spotify_search": gen.stored(40, gen.album_row),
        "deezer_charts": gen.stored(50, gen.deezer_row),
        "deezer_genres": gen.stored(
            60, lambda: {**gen.deezer_row(), "genre_id": gen.choice([132, 116, None])}
        ),
        "deezer_albums": gen.stored(30, gen.deezer_row),
        "youtube_search_cache": [
            {"video_id": gen.id("v", 130), "genre": gen.choice(GENRES)}
            for _ in range(220)
        ],
        "youtube_videos": [gen.video_row(f"v{index}") for index in range(60)],
        "deezer_responses": gen.landed(120, gen.deezer_request),
        "spotify_responses": gen.landed(160, gen.spotify_request),
        "youtube_responses": gen.landed(60, gen.youtube_request),
    }


class _RandomDataGenerator(random.Random):
    def id(self, prefix: str, cardinality: int) -> str | None:
        return (
            None if self.random() < 0.05 else f"{prefix}{self.randrange(cardinality)}"
        )

    def some(
        self, make_item: Callable[[], object], sizes: tuple[int, ...] = (0, 1, 3, 6)
    ) -> list:
        return [make_item() for _ in range(self.choice(sizes))]

    def patchy(self, **fields: object) -> dict:
        """Build a JSON object with a few fields randomly omitted or set to null."""
        present_fields = {
            name: value for name, value in fields.items() if self.random() > 0.02
        }
        return {
            name: value if self.random() > 0.02 else None
            for name, value in present_fields.items()
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def stored(self, count: int, make_row: Callable[[], dict]) -> list[dict]:
        return self.with_copies(
            [{**make_row(), "seq": seq - 5} for seq in range(count)]
        )

    def catalogue_row(self) -> dict:
        return {
            "track_id": self.id("s", 160),
            "name": self.choice(TITLES),
            "artist": self.choice(ARTISTS),
            "album": self.choice(ALBUMS),
            "release_date": self.choice(RELEASE_DATES),
            "duration_ms": self.choice(
                [0, 201_999, -1_999, 90_500, LARGE_INT * 1000, None]
            ),
            "popularity": self.choice([None, 0, 100]),
            "query": self.choice(GENRES),
        }

    def album_row(self) -> dict:
        return {
            "album_id": self.id("a", 40),
            "name": self.choice(ALBUMS),
            "artist": self.choice(ARTISTS),
            "release_date": self.choice(RELEASE_DATES),
            "total_tracks": self.choice([0, 1, 12, 21, LARGE_INT, None]),
            "query": self.choice(GENRES),
        }

    def deezer_row(self) -> dict:
        return {
            "id": None if self.random() < 0.05 else LARGE_INT + self.randrange(150),
            "title": self.choice(TITLES),
            "artist": self.choice(ARTISTS),
            "album": self.choice(ALBUMS),
            "link": self.id("link", 2),
            "duration": self.choice([0, 202, LARGE_INT, None]),
        }

    def video_row(self, video_id: str) -> dict:
        return {
            "video_id": video_id,
            "title": self.choice(VIDEO_TITLES),
            "channel_id": self.id("c", 6),
            "channel_title": self.choice([*ARTISTS, "cy trio", "Big Records"]),
            "published_at": self.choice([*map(utc, PUBLISHED), None]),
            "duration_seconds": self.choice([0.0, 61.5, None]),
            "views": self.choice([0, 100, 100, 100, 977, LARGE_INT]),
            "likes": self.choice([0, 1, 2, 5, 9]),
            "favorite_count": self.choice([0, 0, 1]),
            "comment_count": self.choice([0, 0, 3]),
            "tags": self.choice(TAGS),
            "thumbnail_url": self.choice(["", "thumb", None]),
        }

    def landed(self, count: int, make_request: Callable[[], tuple]) -> list[dict]:
        rows = []
        for request_no in range(count):
            endpoint, key, page, payload = make_request()
            body = json.dumps(payload, ensure_ascii=self.random() < 0.5)
            if self.random() < 0.15:
                body = self.choice(
                    [
                        None,
                        "",
                        "<html>",
                        body[:-1],
                        body[:-9],
                        body + "}",
                        f"[{body}]",
                        '{"error":{}}',
                    ]
                )
            fetched_at = utc("2024-06-16") + timedelta(hours=self.randrange(24 * 7))
            delay = timedelta(seconds=self.choice([5, 3600, 3601]))
            timestamps = {"fetched_at": fetched_at, "landed_at": fetched_at + delay}
            endpoint = "retired" if self.random() < 0.02 else endpoint
            rows.append(
                make_response(
                    LARGE_INT + self.randrange(2),
                    request_no,
                    endpoint,
                    key,
                    body,
                    page=page,
                    **timestamps,
                )
            )
        return self.with_copies(rows)

    def deezer_request(self) -> tuple:
        def make_track() -> dict:
            row = self.deezer_row()
            return self.patchy(
                **{
                    **row,
                    "artist": {"name": row["artist"]},
                    "album": {"title": row["album"]},
                }
            )

        artists = self.some(lambda: self.patchy(id=self.randrange(12)))
        return self.choice(
            [
                (
                    "chart",
                    None,
                    0,
                    {"tracks": {"data": self.some(make_track, (0, 3, 12))}},
                ),
                (
                    "genre_artists",
                    self.choice(["132", "116", "jazz", None]),
                    0,
                    {"data": artists},
                ),
                ("artist_top", self.id("", 14), 0, {"data": self.some(make_track)}),
                (
                    "album_tracks",
                    self.choice([*ALBUMS, "FIRST", "Unwanted"]),
                    0,
                    {"data": self.some(make_track)},
                ),
            ]
        )

    def spotify_request(self) -> tuple:
        def make_artist() -> dict:
            return {"name": self.choice([self.choice(ARTISTS), self.id("Guest ", 400)])}

        def make_artists() -> list:
            return self.some(make_artist, (0, 1, 1, 3))

        def make_album() -> dict:
            row = self.album_row()
            return self.patchy(
                **row,
                id=self.choice([row["album_id"], self.id("n", 3)]),
                artists=make_artists(),
            )

        def make_track() -> dict:
            return self.patchy(
                **self.catalogue_row(), id=self.id("s", 900), artists=make_artists()
            )

        tracks_page = (
            "album_tracks",
            self.id("n", 4),
            self.randrange(3),
            {"items": self.some(make_track, (0, 49, 50, 50, 51))},
        )
        recommendations = {"tracks": self.some(make_track, (0, 2, 7))}
        return self.choice(
            [
                (
                    "album_search",
                    self.choice(GENRES),
                    0,
                    {"albums": {"items": self.some(make_album)}},
                ),
                tracks_page,
                tracks_page,
                (
                    "recommendations",
                    self.choice(["pop", None]),
                    self.choice([-1, 0, 0, 1, 2, 3, 40]),
                    recommendations,
                ),
            ]
        )

    def youtube_request(self) -> tuple:
        def make_search_result() -> dict:
            return self.patchy(id={"videoId": self.id("v", 200)})

        def make_video_details() -> dict:
            row = self.video_row(self.id("v", 80))
            snippet = self.patchy(
                title=row["title"],
                channelId=row["channel_id"],
                channelTitle=row["channel_title"],
                publishedAt=self.choice(
                    [
                        "2024-06-08T00:00:00Z",
                        "2024-06-08T05:30:01+05:30",
                        "2019-01-01T02:00:00.250",
                        "unknown",
                        "",
                    ]
                ),
                tags=self.choice([[], ["music", None, ""], ["a,b"]]),
                thumbnails=self.choice([{}, {"maxres": {"url": "thumb"}}]),
            )
            stats = self.patchy(
                viewCount=str(row["views"]),
                likeCount=self.choice(["3", "7", "many", "9" * 20]),
            )
            duration = self.choice(
                ["PT4M13S", "P1DT2H", "P0D", "P1W", "PT1.5S", "P1M", "PT", "4:13", ""]
            )
            return self.patchy(
                id=row["video_id"],
                snippet=snippet,
                contentDetails=self.patchy(duration=duration),
                statistics=self.choice([stats, stats, {}]),
            )

        return self.choice(
            [
                (
                    "search",
                    self.choice(GENRES),
                    0,
                    {"items": self.some(make_search_result)},
                ),
                (
                    "videos",
                    None,
                    0,
                    {"items": self.some(make_video_details, (0, 3, 9))},
                ),
            ]
        )
