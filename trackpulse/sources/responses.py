"""JSON body schemas, readers and parsers for landed API responses.

A response has *failed* if its body is null, is malformed JSON or lacks the expected item array. An empty array is
a success. The same response can be delivered more than once; such duplicates are identical in every column.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.sources.schemas import RESPONSES_SCHEMA
from trackpulse.sources.tables import TableFolder

PLATFORMS = ("deezer", "spotify", "youtube")
RESPONSE_ID = ["run_id", "request_no"]

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Schemas of the fields read from each item type. Video statistics arrive as JSON strings.
_DEEZER_TRACK = """struct<id: bigint, title: string, link: string, duration: bigint,
    artist: struct<name: string>, album: struct<title: string>>"""
_SPOTIFY_ALBUM = """struct<id: string, name: string, artists: array<struct<name: string>>,
    release_date: string, total_tracks: bigint>"""
_SPOTIFY_TRACK = """struct<id: string, name: string, artists: array<struct<name: string>>,
    duration_ms: bigint, popularity: bigint>"""
_VIDEO = """struct<id: string,
    snippet: struct<title: string, channelId: string, channelTitle: string, publishedAt: string,
        tags: array<string>, thumbnails: struct<maxres: struct<url: string>>>,
    contentDetails: struct<duration: string>,
    statistics: struct<viewCount: string, likeCount: string, favoriteCount: string, commentCount: string>>"""


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint, with the path to the item array in its response body and the item schema."""

    platform: str
    name: str
    list_path: tuple[str, ...]
    item_type: str

    def items(self, body: Column) -> Column:
        """Parse the item array from a response body, returning null for a failed response."""
        body_type = f"array<{self.item_type}>"
        for field in reversed(self.list_path[1:]):
            body_type = f"struct<{field}: {body_type}>"
        # ``from_json`` ignores trailing content, so wrap the body in an array and append its hash as a sentinel. A body
        # cannot contain its own hash, so the sentinel is at index 1 only if the body is exactly one well-formed value.
        body_hash = F.xxhash64(body)
        wrapped = F.concat(
            F.lit('{"values":['),
            body,
            F.lit(',{"seal":'),
            body_hash.cast("string"),
            F.lit("}]}"),
        )
        schema = f"values array<struct<{self.list_path[0]}: {body_type}, seal: bigint>>"
        parsed = F.from_json(wrapped, schema, _STRICT_JSON)["values"]
        validated = F.get(
            F.filter(
                F.array(parsed), lambda values: F.get(values, 1)["seal"] == body_hash
            ),
            0,
        )
        return reduce(getitem, self.list_path, F.get(validated, 0))

    def without_fields(self) -> Endpoint:
        """Return a copy of this endpoint with an empty item schema, for when only the item count is needed."""
        return replace(self, item_type="struct<>")


DEEZER_CHART = Endpoint("deezer", "chart", ("tracks", "data"), _DEEZER_TRACK)
DEEZER_GENRE_ARTISTS = Endpoint(
    "deezer", "genre_artists", ("data",), "struct<id: bigint>"
)
DEEZER_ARTIST_TOP = Endpoint("deezer", "artist_top", ("data",), _DEEZER_TRACK)
DEEZER_ALBUM_TRACKS = Endpoint("deezer", "album_tracks", ("data",), _DEEZER_TRACK)
SPOTIFY_ALBUM_SEARCH = Endpoint(
    "spotify", "album_search", ("albums", "items"), _SPOTIFY_ALBUM
)
SPOTIFY_ALBUM_TRACKS = Endpoint("spotify", "album_tracks", ("items",), _SPOTIFY_TRACK)
SPOTIFY_RECOMMENDATIONS = Endpoint(
    "spotify", "recommendations", ("tracks",), _SPOTIFY_TRACK
)
YOUTUBE_SEARCH = Endpoint(
    "youtube", "search", ("items",), "struct<id: struct<videoId: string>>"
)
YOUTUBE_VIDEOS = Endpoint("youtube", "videos", ("items",), _VIDEO)

ENDPOINTS = (
    DEEZER_CHART,
    DEEZER_GENRE_ARTISTS,
    DEEZER_ARTIST_TOP,
    DEEZER_ALBUM_TRACKS,
    SPOTIFY_ALBUM_SEARCH,
    SPOTIFY_ALBUM_TRACKS,
    SPOTIFY_RECOMMENDATIONS,
    YOUTUBE_SEARCH,
    YOUTUBE_VIDEOS,
)


def read_responses(landing_folder: TableFolder, platform: str) -> DataFrame:
    """Read a platform's landed responses. A missing table raises, so a wrong path is not mistaken for no new data."""
    return landing_folder.read(f"{platform}_responses", RESPONSES_SCHEMA)


def stream_responses(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Read the response files in a landing folder as a streaming DataFrame."""
    # By default Spark ignores files over a week older than the newest, but late responses must always be processed.
    reader = spark.readStream.schema(RESPONSES_SCHEMA).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)


def deduplicate_responses(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return an endpoint's deduplicated responses. Keyed merges already handle duplicates and can skip this shuffle."""
    return responses_df.filter(F.col("endpoint") == endpoint.name).dropDuplicates(
        RESPONSE_ID
    )


def parse_successful_responses(
    responses_df: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Return an endpoint's successful deliveries, replacing ``body`` with the parsed ``items`` array."""
    # Filters cannot be pushed down through a generator, so each body is parsed once, not once per filter.
    parsed_items = F.explode(F.array(endpoint.items(F.col("body"))))
    return (
        responses_df.filter(F.col("endpoint") == endpoint.name)
        .withColumn("items", parsed_items)
        .filter(F.col("items").isNotNull())
        .drop("body")
    )


def explode_items(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode each successful delivery into one row per ``item``, with its zero-based array index ``pos``."""
    return (
        parse_successful_responses(responses_df, endpoint)
        .select("*", F.posexplode("items").alias("pos", "item"))
        .drop("items")
    )
