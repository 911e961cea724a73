"""Multi-pass corpus processing with a single shuffle of the texts, and detection of keys shared across documents.

Documents are hash-partitioned into blocks of a few megabytes. A block's rows and their order are deterministic, so
a line or a byte can be addressed by block and offset, and the results of one pass can be routed back to the block
for the next. Passes in the same lazy plan reuse the shuffle, and Spark can safely retry any of their tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackpulse.llm.arrays import run_lengths, run_starts
from trackpulse.llm.workers import add_package_to_worker_path

MAX_BLOCK_BYTES = 64 << 20
# Block size scales with the square root of the corpus size, giving about this many bytes per pair of blocks.
_BYTES_PER_BLOCK_PAIR = 4096
_ROW_OVERHEAD_BYTES = 64
# Each bucket receives the keys for this much text, unless that would give a small corpus too few buckets.
_BUCKET_BYTES = 16 << 20
_TARGET_BUCKETS = 32

MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Block:
    """One block's rows within a task (``doc_id``, ``text`` and any other columns), sorted by id with nulls last."""

    number: int
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        return cls(
            rows["block"][0].as_py(),
            rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
        )

    def ids(self) -> np.ndarray:
        """Return the document ids, with nulls replaced by ``MAX_ID``."""
        return self.rows["doc_id"].cast(pa.int64()).fill_null(MAX_ID).to_numpy()

    def stamp(self, num_rows: int) -> np.ndarray:
        """Return a ``block`` column that repeats this block's number ``num_rows`` times."""
        return np.full(num_rows, self.number, np.int32)


class BlockedCorpus:
    """A corpus partitioned into blocks of about ``block_bytes``. The default block size scales with the corpus."""

    def __init__(self, docs: DataFrame, block_bytes: int | None = None) -> None:
        add_package_to_worker_path(docs.sparkSession)
        total = (
            docs.agg(
                F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES)
            ).first()[0]
            or 1
        )
        count = math.ceil(
            total
            / (
                block_bytes
                or min(math.sqrt(total * _BYTES_PER_BLOCK_PAIR), MAX_BLOCK_BYTES)
            )
        )
        self.total_bytes = total
        self.buckets = max(
            math.ceil(total / _BUCKET_BYTES), min(count, _TARGET_BUCKETS)
        )
        self._rows = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(count))
            .cast("int")
            .alias("block"),
            "*",
        )

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        return self._rows.groupBy("block").applyInArrow(
            lambda rows: func(Block.of(rows)), schema
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup with ``side_input`` on ``block`` and apply ``func`` to each block and its matching rows."""
        cogrouped = self._rows.groupBy("block").cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(Block.of(rows), side_rows), schema
        )


@dataclass(frozen=True)
class DuplicateKeyDetector:
    """Finds the hashed keys in each block that have more than one owner across the corpus.

    Keys are deduplicated within each block, so a hot key adds at most one entry per block to its bucket. The keys
    that a block sends to a bucket are packed into one row, at about six bytes each. Hashes are truncated to a bucket
    number plus 32 bits, which allows a few false positives but no false negatives.
    """

    buckets: int

    REPORT = "bucket int, block int, keys binary, tags binary, counts binary"
    # The upper 15 bits store the count; the low bit flags a key with multiple owners within its block.
    MAX_COUNT = (1 << 15) - 1

    def report(
        self, block: Block, hashes: np.ndarray, owners: np.ndarray, tags: np.ndarray
    ) -> pa.Table:
        """Aggregate a block's key occurrences, each with an owner and a 16-bit tag, into ``REPORT`` rows."""
        keys = self._shorten(hashes)
        order = keys.argsort()
        keys, owners = keys[order], owners[order]
        starts = run_starts(keys)
        has_multiple_owners = np.minimum.reduceat(
            owners, starts
        ) != np.maximum.reduceat(owners, starts)
        counts = (
            np.minimum(run_lengths(starts, len(keys)), self.MAX_COUNT) * 2
            + has_multiple_owners
        )
        keys = keys[starts]
        bucket_starts = run_starts(keys >> 32)
        return pa.table(
            {
                "bucket": (keys[bucket_starts] >> 32).astype(np.int32),
                "block": block.stamp(len(bucket_starts)),
                "keys": pack(keys.astype(np.uint32), bucket_starts),
                "tags": pack(
                    np.minimum.reduceat(tags.astype(np.uint16)[order], starts),
                    bucket_starts,
                ),
                "counts": pack(counts.astype(np.uint16), bucket_starts),
            }
        )

    def tally(self, reports: DataFrame, max_tag: int = 0xFFFF) -> DataFrame:
        """Aggregate reports into replies for ``look_up``, keeping only keys with a tag of at most ``max_tag``."""
        schema = "bucket int, block int, keys binary, totals binary, leaders binary"
        return reports.groupBy("bucket").applyInArrow(
            lambda rows: _build_replies(rows, max_tag), schema
        )

    def look_up(
        self, replies: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the shared keys in ``hashes``, with each key's occurrence count and leader.

        The leader encodes the key's minimum tag and the block that reported it, and is the same in every block.
        """
        replies = replies.sort_by("bucket")
        low_bits, sizes = unpack(replies["keys"], np.uint32)
        shared_keys = np.append(
            replies["bucket"].to_numpy().astype(np.int64).repeat(sizes) << 32
            | low_bits,
            MAX_ID,
        )
        keys = self._shorten(hashes)
        positions = shared_keys.searchsorted(keys)
        matched = (shared_keys[positions] == keys).nonzero()[0]
        totals, leaders = (
            unpack(replies[name], np.int64)[0][positions[matched]]
            for name in ("totals", "leaders")
        )
        return matched, totals, leaders

    def _shorten(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.buckets >> 32 << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )


def pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at the ``starts`` offsets and pack each slice into one binary value."""
    offsets = pa.array(np.append(starts, len(values)) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def unpack(
    column: pa.ChunkedArray | pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a binary or string column and the count per row. Nulls are treated as empty."""
    rows = (
        pa.chunked_array(column.cast(pa.large_binary())).fill_null(b"").combine_chunks()
    )
    if not len(rows):
        return np.empty(0, dtype), np.empty(0, np.int64)
    offsets = np.frombuffer(rows.buffers()[1], np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(rows.buffers()[2][offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize


def _build_replies(reports: pa.Table, max_tag: int) -> pa.Table:
    keys, sizes = unpack(reports["keys"], np.uint32)
    tags, counts = (unpack(reports[name], np.uint16)[0] for name in ("tags", "counts"))
    order = keys.argsort()
    # Most keys occur only once, so filter them out before aggregating.
    equals_next = np.diff(keys[order]) == 0
    order = order[
        np.append(equals_next, False)
        | np.append(False, equals_next)
        | (counts[order] % 2 == 1)
    ]

    report_rows = np.arange(len(sizes), dtype=np.int32).repeat(sizes)[order]
    starts = run_starts(keys[order])
    lengths = run_lengths(starts, len(order))
    totals = np.add.reduceat(counts[order].astype(np.int64) // 2, starts).repeat(
        lengths
    )
    leader_candidates = (
        tags[order].astype(np.int64) << 32 | reports["block"].to_numpy()[report_rows]
    )
    leaders = np.minimum.reduceat(leader_candidates, starts).repeat(lengths)

    selected = (leaders >> 32 <= max_tag).nonzero()[0]
    selected = selected[order[selected].argsort()]
    starts = run_starts(report_rows[selected])
    replies = reports.select(["bucket", "block"]).take(report_rows[selected[starts]])
    columns = {
        "keys": keys[order[selected]],
        "totals": totals[selected],
        "leaders": leaders[selected],
    }
    for name, values in columns.items():
        replies = replies.append_column(name, pack(values, starts))
    return replies
