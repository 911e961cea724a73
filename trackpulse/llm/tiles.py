"""Compare entries that share a key in bounded-size tiles, without shuffling candidate pairs.

Each entry is on the index side of its ``key``, the probe side, or both. A key with few entries forms a single tile.
A hot key is salted into a grid: both sides are split into groups, and each (index group, probe group) pair is a
tile. Each probe entry is paired with each index entry of its key in exactly one tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.arrays import split_by_weight, ranges, run_lengths, run_starts
from trackpulse.llm.workers import add_package_to_worker_path
from trackpulse.operators.skew import lookup_join, get_shuffle_partitions
from trackpulse.sources.scratch import materialize

_TILE_KEYS = ["key", "index_group", "probe_group"]
_PAIRS_PER_BATCH = 1 << 16
_LARGE_TILE_ROWS = 128


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete tiles: ``entries`` is sorted by tile and ``starts`` holds each tile's row offset."""

    entries: pa.Table
    starts: np.ndarray

    def __iter__(self) -> Iterator[pa.Table]:
        return map(
            self.entries.slice, self.starts, run_lengths(self.starts, len(self.entries))
        )

    def close_pairs(
        self, column: str, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each tile's (probe, index) pairs within Hamming distance ``max_distance``.

        ``column`` holds 64-bit codes. Pairs are compared and yielded in bounded-size chunks.
        """
        codes = self.entries[column].to_numpy().view(np.uint64)
        tile_ids = np.arange(len(self.starts)).repeat(
            run_lengths(self.starts, len(self.entries))
        )
        probes, indexed = (
            self.entries[flag].to_numpy().nonzero()[0]
            for flag in ("is_probe", "is_index")
        )
        sizes = np.bincount(tile_ids[indexed], minlength=len(self.starts))
        offsets = sizes.cumsum() - sizes
        is_large = sizes >= _LARGE_TILE_ROWS

        for i in is_large.nonzero()[0]:
            tile_probes = probes[tile_ids[probes] == i]
            tile_indexed = indexed[offsets[i] : offsets[i] + sizes[i]]
            for chunk in np.array_split(
                tile_probes,
                len(tile_probes) * len(tile_indexed) // _PAIRS_PER_BATCH + 1,
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(codes[chunk, None] ^ codes[tile_indexed])
                    <= max_distance
                )
                yield chunk[matches // len(tile_indexed)], tile_indexed[
                    matches % len(tile_indexed)
                ]

        # Vectorise across the small tiles, as there are too many to loop over.
        probes = probes[~is_large[tile_ids[probes]]]
        index_starts = offsets[tile_ids[probes]]
        pair_counts = sizes[tile_ids[probes]]
        for part in split_by_weight(pair_counts, _PAIRS_PER_BATCH):
            left = probes[part].repeat(pair_counts[part])
            right = indexed[ranges(index_starts[part], pair_counts[part])]
            is_match = np.bitwise_count(codes[left] ^ codes[right]) <= max_distance
            yield left[is_match], right[is_match]


def with_grid(
    entries: DataFrame, tile_rows: int, identity: str, bulk: Column | int = 1
) -> DataFrame:
    """Add ``index_groups`` and ``probe_groups``: how many groups of about ``tile_rows`` rows each key needs.

    Each entry is weighted as ``bulk`` rows. The ``identity`` column identifies an entry within its key.
    """
    group_counts = {
        f"{side}_groups": F.ceil(
            F.sum(F.when(F.col(f"is_{side}"), bulk)) / tile_rows
        ).cast("int")
        for side in ("index", "probe")
    }
    grid_sizes = entries.groupBy("key").agg(
        *[expr.alias(name) for name, expr in group_counts.items()]
    )
    hot_keys = materialize(
        grid_sizes.filter(F.greatest(*group_counts) > 1), "crowded-keys"
    )
    joined = lookup_join(entries, hot_keys, ["key"], "left", [identity])
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(1)) for name in group_counts}
    )


def map_tiles(
    entries: DataFrame,
    salt: Column,
    function: Callable[[TileBatch], pa.Table],
    schema: str,
    *,
    symmetric: bool = False,
    enough_tasks: float = math.inf,
) -> DataFrame:
    """Apply ``function`` to all tiles in batches.

    ``entries`` must have a long ``key``, the flags ``is_index`` and ``is_probe``, and the key's ``index_groups`` and
    ``probe_groups``. ``salt`` is a hash of the entry that determines its groups. If every entry is on both sides and
    the comparison is ``symmetric``, only the upper triangle of the grid is needed. The task count is the session's
    shuffle partition count, capped at the larger of ``enough_tasks`` and the default parallelism.
    """
    spark = entries.sparkSession
    add_package_to_worker_path(spark)
    own_index = F.col("own_index")
    own_probe = F.col("own_probe")

    def make_tile(index_group: Column, probe_group: Column) -> Column:
        return F.struct(
            index_group.alias("index_group"), probe_group.alias("probe_group")
        )

    def group_ids(count_column: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_column) - 1)

    index_tiles = F.when(
        F.col("is_index"),
        F.transform(group_ids("probe_groups"), lambda i: make_tile(own_index, i)),
    )
    probe_tiles = F.when(
        F.col("is_probe"),
        F.transform(group_ids("index_groups"), lambda i: make_tile(i, own_probe)),
    )
    single = F.when(
        F.greatest("index_groups", "probe_groups") == 1,
        F.array(make_tile(F.lit(0), F.lit(0))),
    )
    assigned_groups = {
        f"own_{side}": F.when(
            F.col(f"is_{side}"), F.pmod(salt, f"{side}_groups").cast("int")
        )
        for side in ("index", "probe")
    }
    tiled = (
        entries.withColumns(assigned_groups)
        .select(
            "*",
            F.inline(
                F.coalesce(
                    single,
                    F.array_union(index_tiles, probe_tiles),
                    index_tiles,
                    probe_tiles,
                )
            ),
        )
        .withColumn("is_index", own_index.eqNullSafe(F.col("index_group")))
        .withColumn("is_probe", own_probe.eqNullSafe(F.col("probe_group")))
        .drop("index_groups", "probe_groups", *assigned_groups)
    )
    if symmetric:
        tiled = tiled.filter(F.col("index_group") <= F.col("probe_group"))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batch in _rebatch_by_tile(batches):
            yield from function(tile_batch).to_batches()

    # A tile's cost is not proportional to its size in bytes, so set an explicit count to prevent AQE coalescing.
    num_tasks = min(
        get_shuffle_partitions(spark),
        max(enough_tasks, spark.sparkContext.defaultParallelism),
    )
    return (
        tiled.repartition(num_tasks, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(map_partition, schema)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        entries = pa.Table.from_batches([*pending, batch])
        starts = run_starts(*[entries[name].to_numpy() for name in _TILE_KEYS])
        if len(starts) > 1:
            yield TileBatch(entries[: starts[-1]], starts[:-1])
        pending = entries[starts[-1] :].to_batches()
    if pending:
        yield TileBatch(pa.Table.from_batches(pending), np.zeros(1, np.int64))
