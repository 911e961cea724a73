"""Candidate generation and verification for a partition-based edit distance join (Li et al., "Pass-Join", 2011).

A text is split into k + 1 segments, so k edits must leave at least one intact. Each text is indexed by its length
and segments, and probes the indexes for lengths up to k shorter with the substrings that could match an intact
segment. An *entry* represents one probe: its join ``key``, whether it is also indexed (``is_index``), the text's
length minus the indexed length (``surplus``), and the remainder of the text without the substring (``rest``).

Lines from the same template all share a segment, which skews the join. Two entries with the same key match only if
their remainders do, so a hot key is split by repeating the join on its remainders. Any segment boundaries are valid
as long as all entries for a key use the same ones, so they are placed where the remainders vary. The boundaries are
chosen from a small sample, which cannot affect the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trackpulse.llm.edit_band import EditTolerance, within_edit_distance
from trackpulse.llm.tiles import TileBatch, map_tiles, with_grid
from trackpulse.llm.workers import slice_batches
from trackpulse.operators.merge import union_tables
from trackpulse.operators.ordering import top_k_per_group
from trackpulse.operators.skew import lookup_join, get_shuffle_partitions
from trackpulse.sources.scratch import materialize

ENTRY_SCHEMA = "key long, is_index boolean, surplus int, rest string, doc_id long, block int, line int, text string, sketch long"
# Every this many bytes of text count as one extra entry in a tile, which bounds the tile's memory use.
_BYTES_PER_ENTRY = 2048
_ENTRIES_PER_BATCH = 1024
_PAIRS_PER_CHECK = 512
_SAMPLE_SIZE = 128

# (index id, text length minus indexed length, start, end, whether the substring is one of the text's own segments)
Probe = tuple[int, int, int, int, bool]


@lru_cache(maxsize=4096)
def segment_probes(length: int, max_edits: int, min_length: int) -> tuple[Probe, ...]:
    """Return the probes for a text of ``length`` against evenly segmented texts of at least ``min_length``."""
    return tuple(
        probe
        for indexed_len in range(max(length - max_edits, min_length), length + 1)
        for probe in _probes(
            [indexed_len * i // (max_edits + 1) for i in range(max_edits + 2)],
            length - indexed_len,
        )
    )


def _probes(boundaries: Sequence[int], surplus: int) -> Iterator[Probe]:
    """Yield the probes against texts segmented at ``boundaries``, for a text that is ``surplus`` characters longer.

    The boundaries run from 0 to the indexed length. If segment i is the intact one, at most i edits precede it and
    at most k - i follow it. That bounds its shift relative to either end of the text.
    """
    for i, (start, end) in enumerate(pairwise(boundaries)):
        edits_after = len(boundaries) - 2 - i
        for shift in range(
            max(-i, surplus - edits_after), min(i, surplus + edits_after) + 1
        ):
            yield boundaries[-1] << 32 | len(
                boundaries
            ) << 16 | i, surplus, start + shift, end + shift, surplus == shift == 0


def probe_columns(
    keys: np.ndarray, texts: Iterable[str], probes: list[Probe]
) -> dict[str, pa.Array]:
    """Build the first four columns of ``ENTRY_SCHEMA`` from one probe per text."""
    rests = [
        text[:start] + text[end:]
        for text, (_, _, start, end, _) in zip(texts, probes, strict=True)
    ]
    return {
        "key": pa.array(keys.view(np.int64)),
        "is_index": pa.array([probe[-1] for probe in probes], pa.bool_()),
        "surplus": pa.array([probe[1] for probe in probes], pa.int32()),
        "rest": pa.array(rests, pa.string()),
    }


def sketch(text: str) -> int:
    """Hash character bigrams into 64 buckets and return their parity bits. One edit changes at most four bigrams."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    buckets = (code_points[:-1] * np.uint32(0x85EBCA6B) ^ code_points[1:]) * np.uint32(
        0x9E3779B1
    ) >> 26
    return int(np.bitwise_xor.reduce(1 << buckets.astype(np.int64)))


def find_near_duplicate_lines(
    entries: DataFrame,
    allowance: EditTolerance,
    max_edits: int,
    crowd_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Return the ``block`` and ``line`` of each near-duplicate of an earlier line. Output rows may repeat.

    ``entries`` must be materialized and follow ``ENTRY_SCHEMA``. A key with more than ``crowd_rows`` entries is split
    when that reduces cost. Remaining hot keys are compared in tiles of ``tile_rows``. ``max_edits`` is the largest
    edit distance that ``allowance`` permits for any of these lines.
    """
    unsplit_parts = []
    while (
        splits := _keys_to_split(entries, max_edits, crowd_rows, tile_rows)
    ) is not None:
        unsplit_parts.append(lookup_join(entries, splits, ["key"], "anti", ["sketch"]))
        hot_entries = lookup_join(entries, splits, ["key"], "inner", ["sketch"])
        repartitioned = hot_entries.repartition(
            get_shuffle_partitions(entries.sparkSession), "block", "line"
        )
        entries = materialize(
            repartitioned.mapInArrow(_expand_probes, ENTRY_SCHEMA), "finer-entries"
        )
    probes = (
        union_tables(*unsplit_parts, entries)
        .drop("surplus", "rest")
        .withColumn("is_probe", F.lit(True))
    )
    candidates = with_grid(
        probes, tile_rows, "sketch", 1 + F.octet_length("text") / _BYTES_PER_ENTRY
    )
    verify = partial(_verify_candidates, allowance=allowance)
    return map_tiles(
        candidates, F.xxhash64("block", "line"), verify, "block int, line int"
    )


def _keys_to_split(
    entries: DataFrame, max_edits: int, crowd_rows: int, tile_rows: int
) -> DataFrame | None:
    """Return each hot ``key`` worth splitting and the ``cuts`` for its indexed remainders, or None if none qualify."""
    is_splittable = F.col("is_index") & (F.length("rest") > max_edits)
    indexed = entries.filter(is_splittable).select("key", "rest")
    key_counts = entries.groupBy("key").agg(
        F.count_if(is_splittable).alias("count"), F.count("*").alias("probes")
    )
    # Splitting expands a probe into up to (k + 1)^2 probes, so it only helps if the probe has more candidates.
    is_hot_key = (F.col("probes") > crowd_rows) & (
        F.col("count") > min((max_edits + 1) ** 2, crowd_rows)
    )
    hot_keys = materialize(key_counts.filter(is_hot_key).drop("probes"), "crowds")
    if hot_keys.isEmpty():
        return None

    @F.arrow_udf("array<int>")
    def cuts_udf(samples: pa.Array, counts: pa.Array) -> pa.Array:
        num_tiles = counts.to_numpy() / tile_rows
        return pa.array(
            map(partial(_cuts, max_edits=max_edits), samples.to_pylist(), num_tiles),
            pa.list_(pa.int32()),
        )

    hot_entries = lookup_join(indexed, hot_keys, ["key"], "inner", ["rest"])
    samples = top_k_per_group(
        hot_entries, ["key"], [F.xxhash64("rest")], _SAMPLE_SIZE
    ).groupBy("key", "count")
    plans = samples.agg(F.collect_list("rest").alias("rests")).select(
        "key", cuts_udf("rests", "count").alias("cuts")
    )
    splits = materialize(plans, "cuts").filter(F.col("cuts").isNotNull())
    return None if splits.isEmpty() else splits


def _cuts(rests: list[str], tiles: float, max_edits: int) -> list[int] | None:
    """Return segment boundaries that balance the variation in equal-length ``rests``, or None if tiling is cheaper."""
    length = len(rests[0])
    code_points = np.stack(
        [np.frombuffer(rest.encode("utf-32-le"), np.uint32) for rest in rests]
    )
    median = np.sort(code_points, axis=0)[len(rests) // 2]
    cumulative_variation = ((code_points != median).mean(axis=0) ** 2).cumsum()
    cuts = [0]
    for i in range(1, max_edits + 1):
        balanced_cut = (
            int(
                np.abs(
                    cumulative_variation
                    - cumulative_variation[-1] * i / (max_edits + 1)
                ).argmin()
            )
            + 1
        )
        cuts.append(min(max(balanced_cut, cuts[-1] + 1), length - (max_edits + 1 - i)))
    cuts.append(length)

    segment_counts = Counter(
        (start, rest[start:end]) for rest in rests for start, end in pairwise(cuts)
    ).values()
    less_skew = sum(count for count in segment_counts if 4 * count > len(rests)) <= len(
        rests
    )
    # Texts with scattered differences still fall under k hot keys after every split, until the segments are tiny.
    # That costs a fixed number of entries per text, so it is still cheaper than tiling for a large enough hot key.
    depth = math.log(length, (max_edits + 1) / max(max_edits, 0.5))
    return (
        cuts
        if less_skew
        or depth * math.log(max(max_edits, 1)) < math.log(tiles / (2 * max_edits + 1))
        else None
    )


def _expand_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each entry with the probes of its remainder against the indexed remainders for the same key."""
    for batch in slice_batches(batches, _ENTRIES_PER_BATCH):
        entries = zip(
            *[batch[name].to_pylist() for name in ("key", "surplus", "rest", "cuts")],
            strict=True,
        )
        expanded = [
            (
                row,
                xxh3_64_intdigest(
                    rest[probe[2] : probe[3]].encode(), (key + probe[0]) % (1 << 64)
                ),
                rest,
                probe,
            )
            for row, (key, surplus, rest, cuts) in enumerate(entries)
            for probe in _probes(cuts, surplus)
        ]
        rows, keys, rests, probes = map(list, zip(*expanded, strict=True))
        columns, parents = probe_columns(
            np.array(keys, np.uint64), rests, probes
        ), batch.take(rows)
        columns["is_index"] = pc.and_(columns["is_index"], parents["is_index"])
        yield pa.record_batch(
            {name: parents[name] for name in batch.schema.names if name != "cuts"}
            | columns
        )


def _verify_candidates(tiles: TileBatch, allowance: EditTolerance) -> pa.Table:
    """Return near-duplicates of an earlier line in the same tile, stopping at the first match for each line."""
    locations = tiles.entries.select(["doc_id", "block", "line"])
    stacked = np.column_stack([column.to_numpy() for column in locations])
    _, unique_rows, ranks = np.unique(
        stacked, axis=0, return_index=True, return_inverse=True
    )
    texts = tiles.entries["text"].take(unique_rows).to_pylist()
    max_edits = allowance.edits(np.fromiter(map(len, texts), np.int64)).tolist()
    sketches = tiles.entries["sketch"].to_numpy().view(np.uint64)
    is_duplicate = np.zeros(len(unique_rows), bool)
    for probes, indexed in tiles.close_pairs("sketch", min(4 * max(max_edits), 64)):
        pair_ranks = ranks[probes], ranks[indexed]
        earlier = np.minimum(*pair_ranks)
        later = np.maximum(*pair_ranks)
        pending = ((earlier < later) & ~is_duplicate[later]).nonzero()[0]
        # Check the most likely matches first, so that most lines need only one comparison.
        distances = np.bitwise_count(
            sketches[probes[pending]] ^ sketches[indexed[pending]]
        )
        for chunk in np.array_split(
            pending[distances.argsort(kind="stable")],
            len(pending) // _PAIRS_PER_CHECK + 1,
        ):
            chunk = chunk[~is_duplicate[later[chunk]]]
            for a, b in zip(
                earlier[chunk].tolist(), later[chunk].tolist(), strict=True
            ):
                if not is_duplicate[b]:
                    is_duplicate[b] = within_edit_distance(
                        texts[a], texts[b], max(max_edits[a], max_edits[b])
                    )
    return locations.drop_columns("doc_id").take(unique_rows[is_duplicate])
