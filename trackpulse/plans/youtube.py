"""Flatten YouTube responses and build the search cache, the video table and the list of videos to fetch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.functions.metrics import counter, engagement_rate
from trackpulse.functions.origin import fetched_origin
from trackpulse.functions.temporal import iso_duration_seconds, parse_instant
from trackpulse.functions.text import clean_text, join_tags
from trackpulse.genres import SEARCH_GENRES
from trackpulse.operators.merge import keep_last, union_tables
from trackpulse.operators.ordering import with_row_number
from trackpulse.sources.responses import (
    RESPONSE_ID,
    YOUTUBE_SEARCH,
    YOUTUBE_VIDEOS,
    explode_items,
    deduplicate_responses,
)
from trackpulse.sources.schemas import RAW_TABLES

# The maximum number of ids that the API accepts in one video details request.
FETCH_BATCH_SIZE = 50

FETCH_ORDER = [*RESPONSE_ID, "pos"]
_FREE_TEXT_COLUMNS = ("title", "description")


def flatten_video_search(responses: DataFrame) -> DataFrame:
    """Flatten search responses to one row per hit, without deduplicating. ``genre`` is the search term."""
    return explode_items(responses, YOUTUBE_SEARCH).select(
        *FETCH_ORDER,
        F.col("item.id.videoId").alias("video_id"),
        F.col("request_key").alias("genre"),
    )


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate hits by video and genre, dropping null video ids. This is the search cache's merge rule."""
    return hits.select("video_id", "genre").dropna(subset="video_id").distinct()


def merge_search_cache(cache: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge new search hits into the cache. A failed search never removes cached rows."""
    return distinct_hits(union_tables(cache, flatten_video_search(responses)))


def resolve_video_genre(
    cache: DataFrame,
    genre_order: Sequence[str] = SEARCH_GENRES,
    search_labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Resolve each cached video to its genre that comes first in ``genre_order``, regardless of fetch time.

    Unlisted genres rank after listed ones, by code point, and null ranks last. ``search_labels`` adds a
    ``search_query`` column with the label of the resolved genre.
    """
    ordered_genres = F.array([F.lit(genre) for genre in genre_order]).cast(
        "array<string>"
    )
    priority = F.nullif(F.array_position(ordered_genres, F.col("genre")), F.lit(0))
    top_genre = F.coalesce(
        F.get(ordered_genres, (F.min(priority) - 1).cast("int")), F.min("genre")
    )
    resolved = (
        cache.dropna(subset="video_id")
        .groupBy("video_id")
        .agg(top_genre.alias("genre"))
    )
    if not search_labels:
        return resolved
    label_map = F.create_map(
        [F.lit(text) for text in chain.from_iterable(search_labels.items())]
    )
    return resolved.withColumn("search_query", F.try_element_at(label_map, "genre"))


def genre_rank(genre: Column, genre_order: Sequence[str] = SEARCH_GENRES) -> Column:
    """Return a sort key that is smallest for the genre that ``resolve_video_genre`` selects."""
    priority = F.nullif(F.array_position(F.lit(list(genre_order)), genre), F.lit(0))
    return F.struct(
        genre.isNull().alias("is_null"),
        priority.isNull().alias("is_unlisted"),
        priority.alias("place"),
        genre,
    )


def missing_video_ids(
    cache: DataFrame, responses: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return the distinct video ids from cached and new searches that have no stored details."""
    searched_ids = (
        union_tables(cache, flatten_video_search(responses))
        .select("video_id")
        .dropna()
        .distinct()
    )
    return searched_ids.join(videos, "video_id", "anti")


def assign_fetch_batches(
    video_ids: DataFrame, batch_size: int = FETCH_BATCH_SIZE
) -> DataFrame:
    """Assign distinct ids a zero-based ``batch_no``. Only the last batch can be partial, so no API quota is wasted."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    numbered = with_row_number(video_ids.select("video_id"), [F.asc("video_id")])
    return numbered.select(
        "video_id",
        F.call_function("div", "row_no", F.lit(batch_size)).alias("batch_no"),
    )


def fetch_requests(batched_ids: DataFrame) -> DataFrame:
    """Return one row per batch, with its ids comma-separated as the API expects."""
    video_ids = F.array_join(F.sort_array(F.collect_list("video_id")), ",")
    return batched_ids.groupBy("batch_no").agg(video_ids.alias("video_ids"))


def is_complete_video(item: Column) -> Column:
    """Check that every required field of a fetched item is non-null. Empty objects and strings are valid."""
    snippet = item["snippet"]
    required_fields = [
        item["id"],
        *(
            snippet[name]
            for name in (
                "title",
                "channelId",
                "channelTitle",
                "publishedAt",
                "thumbnails",
            )
        ),
        item["contentDetails"]["duration"],
        item["statistics"],
    ]
    return reduce(and_, [field.isNotNull() for field in required_fields])


def video_counters(item: Column) -> dict[str, Column]:
    """Return the counters of a fetched item, keyed by column name."""
    fields = {
        "views": "viewCount",
        "likes": "likeCount",
        "favorite_count": "favoriteCount",
        "comment_count": "commentCount",
    }
    return {
        column: counter(item["statistics"][field]) for column, field in fields.items()
    }


def video_engagement(video: DataFrame | Mapping[str, Column]) -> Column:
    """Compute the engagement rate from a video's counters."""
    return engagement_rate(
        video["likes"], video["favorite_count"], video["comment_count"], video["views"]
    )


def video_fetches(responses: DataFrame) -> DataFrame:
    """Flatten video responses to one typed row per complete item, with ``fetched_at`` and without deduplicating."""
    item = F.col("item")
    snippet = F.col("item.snippet")
    return (
        explode_items(responses, YOUTUBE_VIDEOS)
        .filter(is_complete_video(item))
        .select(
            *FETCH_ORDER,
            "fetched_at",
            item["id"].alias("video_id"),
            snippet["title"].alias("title"),
            snippet["channelId"].alias("channel_id"),
            snippet["channelTitle"].alias("channel_title"),
            parse_instant(snippet["publishedAt"]).alias("published_at"),
            iso_duration_seconds(item["contentDetails"]["duration"]).alias(
                "duration_seconds"
            ),
            *(value.alias(name) for name, value in video_counters(item).items()),
            join_tags(snippet["tags"]).alias("tags"),
            F.coalesce(snippet["thumbnails"]["maxres"]["url"], F.lit("")).alias(
                "thumbnail_url"
            ),
        )
    )


def flatten_videos(responses: DataFrame) -> DataFrame:
    """Return one row per video fetch, deduplicating responses and skipping incomplete items."""
    return video_fetches(deduplicate_responses(responses, YOUTUBE_VIDEOS)).drop(
        "fetched_at"
    )


def with_engagement_rate(videos: DataFrame) -> DataFrame:
    """Add or recompute the ``engagement_rate`` column."""
    return videos.withColumn("engagement_rate", video_engagement(videos))


def latest_videos(rows: DataFrame) -> DataFrame:
    """Keep the latest row per video id, ordered by origin. This is the video table's merge rule."""
    return keep_last(rows, ["video_id"])


def incoming_videos(responses: DataFrame) -> DataFrame:
    """Return fetched videos with the raw table's columns and their origin, ready to merge."""
    return video_fetches(responses).select(
        *RAW_TABLES["youtube_videos"].names, fetched_origin(*FETCH_ORDER)
    )


def clean_videos(videos: DataFrame) -> DataFrame:
    """Strip emoji and symbols from the title and description (if present), and add engagement rates."""
    cleaned_columns = {
        name: clean_text(name) for name in _FREE_TEXT_COLUMNS if name in videos.columns
    }
    return with_engagement_rate(videos.withColumns(cleaned_columns))
