"""Schemas of the raw tables and landed responses."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong data type."""


def _columns(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, *fields: StructField) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema.fields, *fields])


# A row's sequence number in a collected table: rows with higher values were written later.
SEQ = StructField("seq", _LONG)
# A merged row's provenance; see ``trackpulse.functions.origin``.
ORIGIN = StructField("origin", ArrayType(_LONG))

_DEEZER_TRACKS_SCHEMA = _columns(
    id=_LONG, title=_TEXT, artist=_TEXT, album=_TEXT, link=_TEXT, duration=_LONG
)

# The data columns of each raw table. The first column is the table's id column.
RAW_TABLES = {
    "deezer_charts": _DEEZER_TRACKS_SCHEMA,
    "deezer_genres": extend_schema(
        _DEEZER_TRACKS_SCHEMA, StructField("genre_id", _LONG)
    ),
    "deezer_albums": _DEEZER_TRACKS_SCHEMA,
    "spotify_search": _columns(
        album_id=_TEXT,
        name=_TEXT,
        artist=_TEXT,
        release_date=_TEXT,
        total_tracks=_LONG,
        query=_TEXT,
    ),
    "spotify_tracks": _columns(
        track_id=_TEXT,
        name=_TEXT,
        artist=_TEXT,
        album=_TEXT,
        release_date=_TEXT,
        duration_ms=_LONG,
        popularity=_LONG,
        query=_TEXT,
    ),
    "youtube_search_cache": _columns(video_id=_TEXT, genre=_TEXT),
    "youtube_search": _columns(video_id=_TEXT, genre=_TEXT),
    "youtube_videos": _columns(
        video_id=_TEXT,
        title=_TEXT,
        channel_id=_TEXT,
        channel_title=_TEXT,
        published_at=_INSTANT,
        duration_seconds=_DOUBLE,
        views=_LONG,
        likes=_LONG,
        favorite_count=_LONG,
        comment_count=_LONG,
        tags=_TEXT,
        thumbnail_url=_TEXT,
    ),
}

# The video table's schema after a merge adds the engagement rate.
VIDEOS_WITH_ENGAGEMENT_SCHEMA = extend_schema(
    RAW_TABLES["youtube_videos"], StructField("engagement_rate", _DOUBLE)
)

# Tables that can contain duplicate ids, where row order determines which row a merge keeps.
ORDERED_TABLES = (
    "deezer_charts",
    "deezer_genres",
    "deezer_albums",
    "spotify_search",
    "spotify_tracks",
)

# One row per delivery of an API response. ``run_id`` and ``request_no`` identify the response.
RESPONSES_SCHEMA = _columns(
    run_id=_LONG,
    request_no=_INT,
    endpoint=_TEXT,
    request_key=_TEXT,
    page=_INT,
    fetched_at=_INSTANT,
    landed_at=_INSTANT,
    body=_TEXT,
)


def check_raw_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    expected_schema = RAW_TABLES[table]
    if table in ORDERED_TABLES:
        expected_schema = extend_schema(
            expected_schema, ORIGIN if ORIGIN.name in actual_schema.names else SEQ
        )
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"table {table}: {'; '.join(mismatches)}")
