"""Storage for the video search cache, partitioned by genre to allow partition pruning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.sources.tables import TableFolder, write_parquet

SEARCH_CACHE = "youtube_search_cache"
_PARTITION_COLUMN = "genre_folder"
_MAX_PARTITION_NAME_LENGTH = 40


def write_by_genre(cache: DataFrame, path: str) -> int:
    """Write the cache partitioned by genre. Skips repartitioning, so popular genres do not cause task skew."""
    return write_parquet(
        cache.withColumn(_PARTITION_COLUMN, _genre_partition_name(F.col("genre"))),
        path,
        [_PARTITION_COLUMN],
    )


def read_genre(
    tables: TableFolder, genre: str | None, name: str = SEARCH_CACHE
) -> DataFrame:
    """Read the cached videos for one genre, scanning only its partition if the cache is partitioned."""
    cache = tables.read(name)
    target_genre = F.lit(genre).cast("string")
    if _PARTITION_COLUMN in cache.columns:
        cache = cache.filter(
            F.col(_PARTITION_COLUMN) == _genre_partition_name(target_genre)
        )
    return cache.filter(F.col("genre").eqNullSafe(target_genre)).select(
        "video_id", "genre"
    )


def _genre_partition_name(genre: Column) -> Column:
    """Build a filesystem-safe partition name. Collisions are harmless because rows retain the exact genre."""
    sanitized = F.regexp_replace(
        F.concat_ws("_", F.lit("genre"), F.lower(genre)), "[^a-z0-9]+", "_"
    )
    return F.left(sanitized, F.lit(_MAX_PARTITION_NAME_LENGTH))
