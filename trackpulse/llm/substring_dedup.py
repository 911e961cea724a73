"""Exact substring deduplication across documents using suffix arrays.

A window is a substring of ``min_bytes`` bytes within one document. A byte is removed if it lies in a window that also
occurs in a document with a smaller id. A single corpus-wide suffix array is neither feasible nor necessary:
identical windows only need to be co-located in the same suffix array.

1. Each window has an anchor (a minimizer), a shorter substring that depends only on the window's content. Adjacent
   windows usually share an anchor. A counting pass finds the anchors that occur in multiple documents; windows with
   any other anchor are unique.
2. The remaining windows are merged into passages and shuffled by their anchor's partition key (``home``), the
   location of one representative occurrence. Copies of a span of text therefore reach the same partition intact.
3. Each shard builds suffix arrays over its distinct passages. Identical windows are adjacent in suffix order and
   are compared byte for byte.
4. A hot anchor, one too frequent for a single task, is salted across partition keys according to its frequency. The
   earliest occurrences of each window in those partitions are then bucketed by window content and compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.arrays import split_by_weight, ranges, run_lengths, run_starts
from trackpulse.llm.blocks import (
    MAX_ID,
    Block,
    BlockedCorpus,
    DuplicateKeyDetector,
    pack,
    unpack,
)
from trackpulse.llm.suffix_array import build_suffix_array

# Copies are split where the representative occurrence crosses a multiple of this, so unedited spans yield
# identical passages.
_HOME_BYTES = 512
_HOT_PARTITION_BYTES = 1 << 16
_PARTITION_HASH_MULTIPLIER = 0x9E3779B1
_BYTES_PER_SUFFIX_ARRAY = 2 << 20
# Batch size for anchor selection, small enough to pack a position and its rank into 32 bits.
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PASSAGES_SCHEMA = "shard int, home long, is_crowded boolean, doc_id long, block int, place long, passage binary"
_SPANS_SCHEMA = "block int, starts binary, ends binary"
_CANDIDATES_SCHEMA = (
    f"bucket int, claims array<struct<window binary, doc_id long, {_SPANS_SCHEMA}>>"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    max_copies: int = 2048,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans and remaining ``kept`` bytes.

    Texts are read as UTF-8, and spans are zero-based byte offsets with an exclusive end. Windows are matched against
    the original input, so removed text still causes later copies to be removed. A span boundary can split a
    character; use ``make_valid_utf8`` to convert ``kept`` back to text. Anchors with more than ``max_copies``
    occurrences are salted. Neither ``max_copies`` nor ``block_bytes`` affects the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    if (
        not 8 <= min_bytes <= _WINDOWS_PER_BATCH
        or not 0 < max_copies < DuplicateKeyDetector.MAX_COUNT
    ):
        raise ValueError(
            f"need min_bytes from 8 to {_WINDOWS_PER_BATCH} and max_copies below {DuplicateKeyDetector.MAX_COUNT}"
        )
    blocks = BlockedCorpus(
        docs.select(F.col("doc_id").cast("long"), "text"), block_bytes
    )
    job = _SubstringDedupJob(
        min_bytes, max_copies, DuplicateKeyDetector(blocks.buckets)
    )
    shared_anchors = job.census.tally(
        blocks.map(job.report_anchors, DuplicateKeyDetector.REPORT)
    )
    passages = blocks.map_with(shared_anchors, job.cut_passages, _PASSAGES_SCHEMA)
    candidates = passages.groupBy("shard").applyInArrow(
        lambda table: job.search_shard(table), _CANDIDATES_SCHEMA
    )
    duplicates = candidates.groupBy("bucket").applyInArrow(
        lambda table: _resolve_duplicate_spans(table), _SPANS_SCHEMA
    )
    return blocks.map_with(duplicates, _remove_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _SubstringDedupJob:
    """Executor-side steps of substring deduplication."""

    width: int
    max_copies: int
    census: DuplicateKeyDetector

    def report_anchors(self, block: Block) -> pa.Table:
        starts, _, rows, hashes = self._anchored_runs(
            *unpack(block.rows["text"], np.uint8)
        )
        return self.census.report(block, hashes, rows, starts // _HOME_BYTES)

    def cut_passages(self, block: Block, mail: pa.Table) -> pa.Table:
        data, sizes = unpack(block.rows["text"], np.uint8)
        starts, ends, rows, hashes = self._anchored_runs(data, sizes)
        shared, counts, shard_keys = self.census.look_up(mail, hashes)
        starts = starts[shared]
        ends = ends[shared]
        rows = rows[shared]
        # Round up to a power of two so that adjacent anchors with similar counts stay in the same partition.
        n_salts = 1 << np.frexp((counts - 1) // self.max_copies)[1].astype(np.int64)
        salts = (starts // _HOT_PARTITION_BYTES + block.number) % n_salts
        shard_keys = np.where(
            counts > self.max_copies,
            ~(shard_keys + salts * _PARTITION_HASH_MULTIPLIER),
            shard_keys,
        )
        # Merge contiguous runs with the same key into one passage.
        first_runs = run_starts(shard_keys, ends - (ends - starts).cumsum())
        lengths = (
            np.maximum.reduceat(ends, first_runs) - starts[first_runs] + self.width - 1
        )
        return pa.table(
            {
                "shard": (
                    (shard_keys[first_runs].view(np.uint64) * _HASH_MULTIPLIER >> 32)
                    % self.census.buckets
                ).astype(np.int32),
                "home": shard_keys[first_runs],
                "is_crowded": shard_keys[first_runs] < 0,
                "doc_id": block.ids()[rows[first_runs]],
                "block": block.stamp(len(first_runs)),
                "place": starts[first_runs],
                "passage": pack(
                    data[ranges(starts[first_runs], lengths)],
                    lengths.cumsum() - lengths,
                ),
            }
        )

    def search_shard(self, passages: pa.Table) -> pa.Table:
        passages = passages.sort_by("home")
        key_starts = run_starts(passages["home"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(passages["passage"]).to_numpy().astype(np.int64),
            key_starts,
        )
        bounds = np.append(key_starts, len(passages))
        target_bytes = sizes.sum() // (sizes.sum() // _BYTES_PER_SUFFIX_ARRAY + 1) + 1
        batches = (
            passages[bounds[batch.start] : bounds[batch.stop]]
            for batch in split_by_weight(sizes, target_bytes)
        )
        return self._by_bucket(pa.concat_tables(map(self._search, batches)))

    def _by_bucket(self, candidates: pa.Table) -> pa.Table:
        """Group candidates into one row per bucket, keyed by window hash, or by block if ``window`` is null."""
        keys = candidates["block"].to_numpy().astype(np.uint64)
        is_pending = candidates["window"].is_valid().to_numpy()
        if is_pending.any():
            words = _sliding_words(unpack(candidates["window"], np.uint8)[0])
            hashes = np.uint64(0)
            for offset in _word_offsets(self.width):
                hashes = (
                    hashes ^ hashes >> 32 ^ words[offset :: self.width]
                ) * _HASH_MULTIPLIER
            keys[is_pending] = hashes >> 32
        buckets = (keys % self.census.buckets).astype(np.int32)
        order = buckets.argsort()
        starts = run_starts(buckets[order])
        rows = pa.StructArray.from_arrays(
            [col.combine_chunks() for col in candidates.take(order)],
            candidates.column_names,
        )
        lists = pa.ListArray.from_arrays(np.append(starts, len(rows)), rows)
        return pa.table({"bucket": buckets[order[starts]], "claims": lists})

    def _search(self, passages: pa.Table) -> pa.Table:
        """Find windows that duplicate an earlier document in these passages.

        Also return the remaining hot-anchor windows, which may have an earlier copy in another partition.
        """
        ids, blocks, block_offsets = (
            passages[name].to_numpy() for name in ("doc_id", "block", "place")
        )
        encoded = passages["passage"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        data, sizes = unpack(encoded.dictionary, np.uint8)
        offsets = (sizes.cumsum() - sizes)[codes]
        counts = sizes[codes] - self.width + 1

        positions = ranges(offsets, counts)
        passage_idx = np.arange(len(passages), dtype=np.int32).repeat(counts)
        classes = self._window_classes(data)[positions]
        min_ids = np.full(len(data), MAX_ID)
        np.minimum.at(min_ids, classes, ids[passage_idx])
        is_duplicate = min_ids[classes] < ids[passage_idx]

        runs = run_starts(passage_idx, is_duplicate)
        lengths = run_lengths(runs, len(passage_idx))[is_duplicate[runs]]
        runs = runs[is_duplicate[runs]]
        by_block = blocks[passage_idx[runs]].argsort()
        runs, lengths = runs[by_block], lengths[by_block]
        pending = (
            ~is_duplicate & passages["is_crowded"].to_numpy()[passage_idx]
        ).nonzero()[0]
        pending = pending[np.lexsort([blocks[passage_idx[pending]], classes[pending]])]

        def build_candidates(
            windows: np.ndarray, window_counts: np.ndarray | int, is_confirmed: bool
        ) -> pa.Table:
            source_idx = passage_idx[windows]
            rows = (
                run_starts(blocks[source_idx])
                if is_confirmed
                else run_starts(blocks[source_idx], classes[windows])
            )
            starts = (
                block_offsets[source_idx] + positions[windows] - offsets[source_idx]
            )
            window_bytes = np.lib.stride_tricks.sliding_window_view(data, self.width)[
                positions[windows[rows]]
            ]
            packed_windows = pack(
                window_bytes.ravel(), np.arange(len(rows)) * self.width
            )
            return pa.table(
                {
                    "window": (
                        pa.nulls(len(rows), pa.binary())
                        if is_confirmed
                        else packed_windows
                    ),
                    "doc_id": ids[source_idx[rows]],
                    "block": blocks[source_idx[rows]],
                    "starts": pack(starts, rows),
                    "ends": pack(starts + window_counts + self.width - 1, rows),
                }
            )

        return pa.concat_tables(
            [build_candidates(runs, lengths, True), build_candidates(pending, 1, False)]
        )

    def _window_classes(self, data: np.ndarray) -> np.ndarray:
        """Return an equivalence class id per position. Windows share an id only if their bytes are identical, and vice versa."""
        order = build_suffix_array(data)
        order = order[order <= len(data) - self.width]
        words = _sliding_words(data)
        matches = np.arange(1, len(order), dtype=np.int32)
        for offset in reversed(_word_offsets(self.width)):
            matches = matches[
                words[order[matches] + offset] == words[order[matches - 1] + offset]
            ]
        is_class_start = np.ones(len(order), np.int32)
        is_class_start[matches] = 0
        classes = np.zeros(len(data), np.int32)
        classes[order] = is_class_start.cumsum(dtype=np.int32)
        return classes

    def _anchored_runs(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, exclusive end, row index and anchor hash of each run of windows sharing an anchor."""
        n_windows = len(data) - self.width + 1
        if n_windows < 1:
            return *np.empty((3, 0), np.int64), np.empty(0, np.uint64)
        anchor_bytes = max(8, self.width * 2 // 3 // 8 * 8)
        words = _sliding_words(data)
        row_ends = sizes.cumsum()
        anchor_offsets = _minimizer_offsets(
            words, n_windows, self.width - anchor_bytes + 1
        )
        is_run_start = np.ones(n_windows + 1, bool)
        is_run_start[1:-1] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
        is_run_start[
            np.concatenate([row_ends, row_ends - self.width + 1]).clip(0, n_windows)
        ] = True
        bounds = is_run_start.nonzero()[0]
        rows = np.arange(len(sizes)).repeat(
            np.diff(bounds[:-1].searchsorted(row_ends), prepend=0)
        )
        is_within_row = bounds[:-1] + self.width <= row_ends[rows]
        starts = bounds[:-1][is_within_row]
        anchors = starts + anchor_offsets[starts]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in _word_offsets(anchor_bytes):
            hashes = (hashes ^ words[anchors + offset]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        return (
            starts,
            bounds[1:][is_within_row],
            rows[is_within_row],
            hashes * _HASH_MULTIPLIER,
        )


def _sliding_words(data: np.ndarray) -> np.ndarray:
    """Return a view of the 64-bit word starting at each byte position."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the 64-bit words that cover a string of ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _minimizer_offsets(words: np.ndarray, n_windows: int, n_choices: int) -> np.ndarray:
    """Return the offset of the lowest-ranked word in each window's first ``n_choices`` positions (leftmost on ties)."""
    offsets = np.empty(n_windows, np.uint16)
    positions = np.arange(_WINDOWS_PER_BATCH + n_choices, dtype=np.uint32)
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_size = min(_WINDOWS_PER_BATCH, n_windows - start)
        ranks = (
            words[start : start + batch_size + n_choices - 1] * _HASH_MULTIPLIER >> 48
        ).astype(np.uint32)
        min_ranks = ranks << 16 | positions[: len(ranks)]
        covered = 1
        while covered < n_choices:
            step = min(covered, n_choices - covered)
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            covered = covered + step
        offsets[start : start + batch_size] = min_ranks - positions[:batch_size]
    return offsets


def _resolve_duplicate_spans(bucket: pa.Table) -> pa.Table:
    """Return, per block, a bucket's candidate spans that are already confirmed or occur in an earlier document."""
    candidates = pa.Table.from_struct_array(pc.list_flatten(bucket["claims"]))
    windows = candidates["window"].combine_chunks()
    ids = candidates["doc_id"].to_numpy()
    classes = windows.fill_null(b"").dictionary_encode().indices.to_numpy()
    min_ids = np.full(len(ids), MAX_ID)
    np.minimum.at(min_ids, classes, ids)
    duplicates = candidates.filter(
        candidates["window"].is_null().to_numpy() | (min_ids[classes] < ids)
    ).sort_by("block")
    block_starts = run_starts(duplicates["block"].to_numpy())
    (starts, sizes), (ends, _) = (
        unpack(duplicates[name], np.int64) for name in ("starts", "ends")
    )
    offsets = (sizes.cumsum() - sizes)[block_starts]
    blocks = duplicates["block"].to_numpy()[block_starts]
    return pa.table(
        {"block": blocks, "starts": pack(starts, offsets), "ends": pack(ends, offsets)}
    )


def _remove_spans(block: Block, mail: pa.Table) -> pa.Table:
    data, sizes = unpack(block.rows["text"], np.uint8)
    row_ends = sizes.cumsum()
    starts, ends = (
        np.sort(unpack(mail[name], np.int64)[0]) for name in ("starts", "ends")
    )
    rows = row_ends.searchsorted(starts, "right")
    # Starts and ends are sorted independently, so a new merged span begins where a start exceeds the previous end.
    first_spans = run_starts(rows, (starts > np.roll(ends, 1)).cumsum())
    starts = starts[first_spans]
    ends = np.maximum.reduceat(ends, first_spans)
    rows = rows[first_spans]

    interval_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    keep_mask = (np.arange(len(interval_lengths)) % 2 == 0).repeat(interval_lengths)
    kept_sizes = sizes - np.bincount(rows, ends - starts, len(sizes)).astype(np.int64)
    row_starts = (row_ends - sizes)[rows]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": sizes,
            "removed": pa.ListArray.from_arrays(
                rows.searchsorted(np.arange(len(sizes) + 1)), spans
            ),
            "kept": pack(data[keep_mask], kept_sizes.cumsum() - kept_sizes),
        }
    )
