"""Migrate raw tables written by a single-node pandas job.

The pandas job writes one Parquet file per table and one search cache file per genre. Row order is implicit in
file position, timestamps are in nanoseconds, and types are inferred, so integer columns with nulls become floats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from trackpulse.functions.temporal import parse_instant
from trackpulse.jobs.steps import step
from trackpulse.operators.merge import union_tables
from trackpulse.plans.youtube import distinct_hits
from trackpulse.session import session_settings
from trackpulse.sources.schemas import ORDERED_TABLES, RAW_TABLES, SEQ
from trackpulse.sources.search_cache import SEARCH_CACHE, write_by_genre
from trackpulse.sources.tables import TableFolder

_CACHE_FILE_PREFIX = "youtube_search_"


def import_pandas_files(source: TableFolder, raw: TableFolder) -> dict[str, int]:
    """Import the tables present in ``source`` as raw tables, cast to their declared schemas."""
    counts = {}
    with session_settings(raw.spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        for name in filter(source.exists, (*ORDERED_TABLES, "youtube_videos")):
            with step(name):
                df = source.read(name)
                seq_columns = (
                    [F.col("_metadata.row_index").alias(SEQ.name)]
                    if name in ORDERED_TABLES
                    else []
                )
                columns = [
                    _cast_to_declared_type(df, field).alias(field.name)
                    for field in RAW_TABLES[name]
                ]
                counts[name] = raw.replace(name, df.select(*columns, *seq_columns))
    genre_caches = [
        source.read(name).select(
            "video_id", F.lit(name.removeprefix(_CACHE_FILE_PREFIX)).alias("genre")
        )
        for name in source.names()
        if name.startswith(_CACHE_FILE_PREFIX) and name != SEARCH_CACHE
    ]
    if genre_caches:
        with step(SEARCH_CACHE):
            cache = distinct_hits(union_tables(*genre_caches))
            counts[SEARCH_CACHE] = raw.replace(
                SEARCH_CACHE, cache, writer=write_by_genre
            )
    return counts


def _cast_to_declared_type(df: DataFrame, field: StructField) -> Column:
    source_type = dict(df.dtypes).get(field.name)
    column = F.col(field.name) if source_type else F.lit(None)
    if not isinstance(field.dataType, TimestampType) or source_type == "timestamp":
        return column.try_cast(field.dataType)
    if source_type == "bigint":
        return F.timestamp_micros(F.call_function("div", column, F.lit(1000)))
    return parse_instant(column.cast("string"))
