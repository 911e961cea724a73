"""Segment-partition edit distance join for long lines, whose edit threshold grows with their length.

Looking up k + 1 segments by length and position takes about k^3 probes. This join uses fixed-width segments instead,
so a line probes once with each substring of that width. ``segment_census`` first identifies the lines that can have
a match and how to group them. Only those candidates are shuffled into tiles and joined. Every filter uses a lower
bound on the edit distance, so there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.arrays import split_by_weight, ranges, run_lengths, run_starts
from trackpulse.llm.edit_band import (
    EditTolerance,
    within_edit_distance,
    within_edit_distance_batch,
)
from trackpulse.llm.segment_census import REPLY_SCHEMA, REPORT, SharedSegmentDetector
from trackpulse.llm.tiles import TileBatch, map_tiles, with_grid
from trackpulse.llm.workers import PAYLOAD_COLUMN, store_findings
from trackpulse.operators.merge import union_tables
from trackpulse.operators.skew import lookup_join
from trackpulse.sources.scratch import materialize, materialize_result

_CANDIDATE_SCHEMA = (
    "doc_id long, block int, line int, text string, band int, leaders array<long>"
)
_CHARACTERS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 16
_COUNTS_PER_BATCH = 1 << 20
_BANDS_PER_BATCH = 1 << 13
_MAX_PENDING_PAIRS = 1 << 21
_POOL_BYTES = 16 << 20
# Pair verification is vectorized, which only pays off when a task has many pairs.
_TASK_BYTES = 6 << 20
_ENTRY_OVERHEAD_BYTES = 48
_MAX_WIDTH = 16
_LETTER_CLASSES = 64
_FIRST_BAND = 256
# A key packs a hash into its upper 32 bits and a position into its lower 32 bits.
_POSITION_MASK = (1 << 32) - 1
_HASH_MULTIPLIERS = 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D


@dataclass(frozen=True)
class LongEditJoin:
    """Edit distance join run in ``waves`` (batches of length bands), so only one wave's keys are on disk at a time.

    In a larger corpus, a line shares more segments by chance and is replicated to more tiles. Each wave's tiles are
    therefore processed in passes of about ``pass_bytes``.
    """

    census: SharedSegmentDetector
    waves: int
    tile_bytes: int
    pass_bytes: int

    def parcels(self, lines: pa.Table) -> pa.Table:
        """Serialize a block's lines into one row per ``wave``, as a compressed Arrow table in ``PAYLOAD_COLUMN``.

        ``lines`` holds the distinct long lines, with ``doc_id``, ``block``, ``line``, ``text`` and ``length``.
        """
        lower_bands, primary_bands = self.census.bands(lines["length"].to_numpy())
        row_indices = np.append(
            np.arange(len(primary_bands)), (lower_bands < primary_bands).nonzero()
        )
        bands = np.append(primary_bands, lower_bands[lower_bands < primary_bands])
        order = np.lexsort([row_indices, bands, bands % self.waves])
        lines = lines.take(row_indices[order]).append_column("band", [bands[order]])
        wave_ids = bands[order] % self.waves
        starts = run_starts(wave_ids)
        payloads = pa.array(
            map(
                _serialize_lines,
                map(lines.slice, starts, run_lengths(starts, len(lines))),
            ),
            pa.binary(),
        )
        return pa.table(
            {
                "wave": wave_ids[starts],
                "block": lines["block"].take(starts),
                PAYLOAD_COLUMN: payloads,
            }
        )

    def repeats(self, payloads: DataFrame) -> DataFrame:
        """Return the ``block`` and ``line`` of each near duplicate of an earlier line in the stored ``payloads``.

        A line may appear more than once in the result.
        """
        searches = [
            partial(self._wave_repeats, payloads.filter(F.col("wave") == wave))
            for wave in range(self.waves)
        ]
        return union_tables(
            *[
                materialize_result(payloads.sparkSession, search, "long-repeats")
                for search in searches
            ]
        )

    def _wave_repeats(self, payloads: DataFrame) -> DataFrame:
        candidates = self._suspects(payloads)
        line_key = ["block", "line", "band"]
        members = candidates.select(*line_key, F.explode("leaders").alias("leader"))
        # Near duplicates fall into several leader groups. These usually share the same minimum member hash,
        # so using it as the tile key co-locates them.
        tile_key = F.min(F.xxhash64(*line_key)).alias("key")
        leader_keys = (
            members.groupBy("leader")
            .agg(tile_key, F.count("*").alias("size"))
            .filter("size > 1")
            .drop("size")
        )
        keyed_members = lookup_join(
            members, materialize(leader_keys, "homes"), ["leader"], "inner", line_key
        )
        keys_by_line = keyed_members.groupBy(line_key).agg(
            F.collect_set("key").alias("keys")
        )
        entries = candidates.drop("leaders").join(
            materialize(keys_by_line, "tile-keys"), line_key
        )
        entries = entries.withColumn("key", F.explode("keys")).drop("keys", "band")
        role_columns = dict.fromkeys(["is_index", "is_probe"], F.lit(True))
        # A tile holds two groups, so each group gets half of tile_bytes.
        tiled = with_grid(
            entries.withColumns(role_columns),
            -(-self.tile_bytes // 2),
            "line",
            F.col("bytes"),
        )
        replicated_bytes = (F.col("bytes") + _ENTRY_OVERHEAD_BYTES) * F.col(
            "index_groups"
        ).cast("long")
        total_bytes = tiled.agg(F.sum(replicated_bytes)).first()[0]
        if not total_bytes:
            return candidates.select("block", "line").limit(0)
        n_passes = math.ceil(total_bytes / self.pass_bytes)
        n_tasks = math.ceil(total_bytes / n_passes / _TASK_BYTES)
        if n_passes == 1:
            return self._tile_repeats(tiled, n_tasks).hint("rebalance")
        pass_inputs = [
            tiled.filter(F.pmod("key", F.lit(n_passes)) == pass_id)
            for pass_id in range(n_passes)
        ]
        return union_tables(
            *[
                store_findings(self._tile_repeats(pass_input, n_tasks), "pass")
                for pass_input in pass_inputs
            ]
        )

    def _tile_repeats(self, tiled: DataFrame, n_tasks: int) -> DataFrame:
        search = partial(_search, allowance=self.census.allowance)
        salt = F.xxhash64("block", "line")
        return map_tiles(
            tiled,
            salt,
            search,
            "block int, line int",
            symmetric=True,
            enough_tasks=n_tasks,
        )

    def _suspects(self, payloads: DataFrame) -> DataFrame:
        def report_segments(block_payloads: pa.Table) -> pa.Table:
            return self.census.report(
                block_payloads["block"][0].as_py(), _deserialize_lines(block_payloads)
            )

        def select_candidates(
            block_payloads: pa.Table, block_replies: pa.Table
        ) -> pa.Table:
            return self.census.with_leaders(
                _deserialize_lines(block_payloads), block_replies
            ).drop_columns("length")

        reports = payloads.groupBy("block").applyInArrow(report_segments, REPORT)
        replies = reports.groupBy("bucket").applyInArrow(
            lambda rows: self.census.tally(rows), REPLY_SCHEMA
        )
        candidates = (
            payloads.groupBy("block")
            .cogroup(replies.groupBy("block"))
            .applyInArrow(select_candidates, _CANDIDATE_SCHEMA)
        )
        return materialize(
            candidates.withColumn("bytes", F.octet_length("text")), "suspects"
        )


def _serialize_lines(lines: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, lines.schema, options=options) as stream:
        stream.write_table(lines)
    return sink.getvalue().to_pybytes()


def _deserialize_lines(payloads: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(
        payloads[PAYLOAD_COLUMN][0].as_py(), options=options
    ).read_all()


def _search(tiles: TileBatch, allowance: EditTolerance) -> pa.Table:
    """Find near duplicates, pooling small tiles to avoid per-tile overhead. Matches across tiles are also valid."""
    tile_sizes = np.add.reduceat(
        tiles.entries["bytes"].to_numpy().astype(np.int64), tiles.starts
    )
    bounds = np.append(tiles.starts, len(tiles.entries))
    key_columns = ("doc_id", "block", "line")
    results = []
    for batch in split_by_weight(tile_sizes, _POOL_BYTES):
        entries = tiles.entries[bounds[batch.start] : bounds[batch.stop]]
        order = pc.sort_indices(
            entries, [(name, "ascending") for name in key_columns]
        ).to_numpy()
        order = order[
            run_starts(*[entries[name].to_numpy()[order] for name in key_columns])
        ]
        texts = entries["text"].to_numpy()[order].tolist()
        results.append(
            entries.select(["block", "line"]).take(
                order[flag_near_duplicates(texts, allowance)]
            )
        )
    return pa.concat_tables(results)


def flag_near_duplicates(texts: list[str], allowance: EditTolerance) -> np.ndarray:
    """Return a boolean mask of the ``texts`` that are within the edit threshold of an earlier text."""
    index = _SegmentIndex(texts, allowance)
    is_duplicate = np.zeros(len(texts), bool)
    pending_pairs = []
    n_candidates = 0
    batch_size = _PAIRS_PER_BATCH // 2
    for earlier, later in index.candidates(is_duplicate):
        pending_pairs += index.plausible(earlier, later)
        n_candidates += len(earlier)
        if n_candidates >= batch_size:
            _mark_duplicates(texts, np.concatenate(pending_pairs), is_duplicate)
            # Start small to prune large duplicate clusters early, then grow, as larger batches cost less per pair.
            pending_pairs = []
            n_candidates = 0
            batch_size = min(8 * batch_size, _MAX_PENDING_PAIRS)
    if pending_pairs:
        _mark_duplicates(texts, np.concatenate(pending_pairs), is_duplicate)
    return is_duplicate


def _mark_duplicates(
    texts: list[str], pairs: np.ndarray, is_duplicate: np.ndarray
) -> None:
    """Flag the later text of each matching pair in ``is_duplicate``, verifying its most similar candidates first."""
    pairs = pairs[np.lexsort([pairs[:, 0], pairs[:, 3], pairs[:, 1]]), :3]
    pairs = pairs[run_starts(pairs[:, 0], pairs[:, 1])]
    group_sizes = run_lengths(run_starts(pairs[:, 1]), len(pairs))
    ranks = ranges(np.zeros_like(group_sizes), group_sizes)
    rank_limit = 2
    while len(pairs):
        top_pairs = pairs[ranks < rank_limit]
        for batch in np.array_split(top_pairs, len(top_pairs) // _BANDS_PER_BATCH + 1):
            is_match, is_unresolved = within_edit_distance_batch(texts, *batch.T)
            is_duplicate[batch[is_match, 1]] = True
            for a, b, max_edits in batch[is_unresolved].tolist():
                is_duplicate[b] = is_duplicate[b] or _is_close(
                    texts[a], texts[b], max_edits
                )
        is_pending = (ranks >= rank_limit) & ~is_duplicate[pairs[:, 1]]
        pairs = pairs[is_pending]
        ranks = ranks[is_pending]
        rank_limit = 16 * rank_limit


class _SegmentIndex:
    """Inverted index of text segments, with character and trigram counts for filtering candidates.

    Each text has k + 1 segments, where k is the maximum edit distance to any text it can match.
    """

    def __init__(self, texts: list[str], allowance: EditTolerance) -> None:
        self.texts, self.allowance = texts, allowance
        self.lengths = np.fromiter(map(len, texts), np.int64)
        self.reach = allowance.reach(self.lengths)
        self.width = min(int((self.lengths // (self.reach + 1)).min()), _MAX_WIDTH)
        buckets_by_gram_size = {
            1: _LETTER_CLASSES,
            3: max(int(self.lengths.mean()) // 4, _LETTER_CLASSES),
        }
        self.counts = {
            gram_size: np.empty((len(texts), n_buckets), np.uint8)
            for gram_size, n_buckets in buckets_by_gram_size.items()
        }
        # A bitmap of segment hashes lets most substrings skip the binary search.
        self.marks = np.zeros(4 << int((self.reach + 1).sum()).bit_length(), np.uint8)
        self.keys = np.concatenate(
            [
                self._add(batch)
                for batch in split_by_weight(self.lengths, _CHARACTERS_PER_BATCH)
            ]
        )
        self.owners = np.arange(len(texts), dtype=np.int32).repeat(self.reach + 1)[
            self.keys.argsort()
        ]
        self.keys.sort()

    def candidates(
        self, is_duplicate: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (earlier, later) text indices, skipping later texts already flagged in ``is_duplicate``.

        In each pair, the earlier text contains a segment of the later text at a nearby position.
        """
        n_skipped = 0
        for batch in split_by_weight(self.lengths, _CHARACTERS_PER_BATCH):
            text_ids, starts, ends = self._look_up(batch)
            while len(text_ids):
                for chunk in split_by_weight(ends - starts, _PAIRS_PER_BATCH):
                    hit_counts = ends[chunk] - starts[chunk]
                    earlier = text_ids[chunk].repeat(hit_counts)
                    later = self.owners[ranges(starts[chunk], hit_counts)]
                    is_candidate = (earlier < later) & ~is_duplicate[later]
                    yield earlier[is_candidate], later[is_candidate]
                    n_skipped += np.count_nonzero(~is_candidate)
                    if n_skipped > len(self.keys):
                        break
                current_id = text_ids[chunk.stop - 1]
                text_ids = text_ids[chunk.stop :]
                starts = starts[chunk.stop :]
                ends = ends[chunk.stop :]
                if n_skipped > len(self.keys):
                    # Prune processed and flagged texts from the index to avoid all-pairs work in a duplicate cluster.
                    active_indices = (
                        (self.owners > current_id) & ~is_duplicate[self.owners]
                    ).nonzero()[0]
                    self.keys, self.owners, n_skipped = (
                        self.keys[active_indices],
                        self.owners[active_indices],
                        0,
                    )
                    starts = active_indices.searchsorted(starts)
                    ends = active_indices.searchsorted(ends)

    def plausible(self, earlier: np.ndarray, later: np.ndarray) -> Iterator[np.ndarray]:
        """Yield distinct pairs that pass the length and count filters, with edit threshold and trigram distance."""
        left = self.lengths[earlier]
        right = self.lengths[later]
        pairs = np.sort(
            (earlier << 32 | later)[
                abs(left - right) <= self.allowance.edits(np.maximum(left, right))
            ]
        )
        pairs = pairs[run_starts(pairs)]
        for batch in np.array_split(
            pairs, len(pairs) * self.counts[3].shape[1] // _COUNTS_PER_BATCH + 1
        ):
            a, b = batch >> 32, batch & _POSITION_MASK
            max_edits = self.allowance.edits(
                np.maximum(self.lengths[a], self.lengths[b])
            )
            for gram_size, counts in self.counts.items():
                # One edit removes at most gram_size n-grams and adds at most the same number.
                left, right = counts[a], counts[b]
                l1_distance = (np.maximum(left, right) - np.minimum(left, right)).sum(
                    1, np.uint32
                )
                is_within_bound = l1_distance <= 2 * gram_size * max_edits
                a = a[is_within_bound]
                b = b[is_within_bound]
                max_edits = max_edits[is_within_bound]
            yield np.column_stack([a, b, max_edits, l1_distance[is_within_bound]])

    def _add(self, batch: slice) -> np.ndarray:
        """Update the n-gram counts and the bitmap for a batch of texts, and return their segment keys."""
        chars, starts, text_ids = self._letters(batch)
        lengths = self.lengths[batch]
        n_segments = self.reach[batch] + 1
        for gram_size, counts in self.counts.items():
            shape = counts[batch].shape
            buckets = (
                (_hash_segments(chars, gram_size) >> 32) * shape[1] >> 31
                if gram_size > 1
                else chars % shape[1]
            )
            flat_indices = text_ids * shape[1] + buckets
            sentinel = math.prod(shape)
            for end_offset in range(1, gram_size):
                flat_indices[np.maximum(starts + lengths - end_offset, starts)] = (
                    sentinel
                )
            counts[batch] = np.minimum(
                np.bincount(flat_indices, minlength=sentinel)[:sentinel], 255
            ).reshape(shape)
        positions = (
            ranges(np.zeros_like(n_segments), n_segments)
            * lengths.repeat(n_segments)
            // n_segments.repeat(n_segments)
        )
        hashes = _hash_segments(
            chars, self.width, starts.repeat(n_segments) + positions
        )
        np.bitwise_or.at(self.marks, *self._mark(hashes))
        return hashes | positions

    def _look_up(self, batch: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each range of ``keys`` hit by a batch of texts, sorted by text."""
        chars, starts, text_ids = self._letters(batch)
        hashes = _hash_segments(chars, self.width)
        byte_indices, bit_masks = self._mark(hashes)
        hits = np.flatnonzero(self.marks.take(byte_indices) & bit_masks != 0)
        keys = np.sort(hashes[hits] | hits)
        text_ids = text_ids[keys & _POSITION_MASK]
        hashes = keys & ~_POSITION_MASK
        positions = (keys & _POSITION_MASK) - starts[text_ids]
        max_shift = self.reach[batch][text_ids]
        # A substring that repeats within a text is looked up only once per window of positions.
        run_first = run_starts(hashes, text_ids, positions // (max_shift + 1))
        run_last = run_first + run_lengths(run_first, len(keys)) - 1
        range_starts = self.keys.searchsorted(
            (hashes | np.maximum(positions - max_shift, 0))[run_first]
        )
        range_ends = self.keys.searchsorted(
            (hashes | positions + max_shift)[run_last], "right"
        )
        matched = (range_starts < range_ends).nonzero()[0]
        matched = matched[text_ids[run_first[matched]].argsort()]
        return (
            text_ids[run_first[matched]] + batch.start,
            range_starts[matched],
            range_ends[matched],
        )

    def _letters(self, batch: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated low bytes of a batch's code points, each text's offset and each byte's text index."""
        chars = np.frombuffer(
            "".join(self.texts[batch]).encode("utf-32-le"), np.uint32
        ).astype(np.uint8)
        lengths = self.lengths[batch]
        return (
            chars,
            lengths.cumsum() - lengths,
            np.arange(len(lengths)).repeat(lengths),
        )

    def _mark(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> 35 & len(self.marks) - 1, 1 << (
            (hashes >> 32).astype(np.uint8) & 7
        )


def _hash_segments(
    chars: np.ndarray, width: int, positions: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the ``width`` characters starting at each of ``positions`` into the upper half of a non-negative key."""
    padded = np.append(chars, np.zeros(_MAX_WIDTH, np.uint8))
    word_bytes = min(width, 8)
    hashes = 0
    for offset, multiplier in zip(
        sorted({0, width - word_bytes}), _HASH_MULTIPLIERS, strict=False
    ):
        words = (
            np.ndarray(len(chars), "<i8", padded, offset, (1,))[positions]
            << 64 - 8 * word_bytes
        )
        words ^= words >> 29
        words += hashes
        words *= multiplier
        hashes = words
    return hashes & (_POSITION_MASK >> 1 << 32)


def _is_close(a: str, b: str, max_edits: int) -> bool:
    # Lower bound: each segment of a that is not found at a nearby position in b requires a separate edit.
    step = max(len(a) // (3 * max_edits + 1), 1)
    n_missing = sum(
        b.find(a[i : i + step], max(i - max_edits, 0), i + step + max_edits) < 0
        for i in range(0, len(a), step)
    )
    if n_missing > max_edits:
        return False
    # Try a narrow band first: it is cheaper and sufficient for most near duplicates.
    band = max(2 * n_missing, _FIRST_BAND)
    return (
        band < max_edits and within_edit_distance(a, b, band)
    ) or within_edit_distance(a, b, max_edits)
