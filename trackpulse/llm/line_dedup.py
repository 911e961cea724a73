"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are found first, by digest. Short distinct lines then go through the segment-partition join in
``edit_join``, whose candidates are verified by banded bit-parallel edit distance. Shared segment hashes are detected
beforehand, so only lines with a candidate are shuffled for the join. Longer lines, whose edit threshold grows with
their length, go through ``long_edit_join``. Line pairs are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from trackpulse.llm.blocks import Block, BlockedCorpus, DuplicateKeyDetector
from trackpulse.llm.edit_band import EditTolerance
from trackpulse.llm.edit_join import (
    ENTRY_SCHEMA,
    Probe,
    find_near_duplicate_lines,
    probe_columns,
    segment_probes,
    sketch,
)
from trackpulse.llm.long_edit_join import LongEditJoin
from trackpulse.llm.segment_census import SharedSegmentDetector
from trackpulse.llm.workers import PAYLOAD_COLUMN, store_findings
from trackpulse.operators.merge import union_tables
from trackpulse.sources.scratch import materialize_result, eager_shuffle_cleanup

_INDEX_TAG, _PROBE_TAG = 0, 1
_MAX_WAVES = 4
# Approximate upper bound on the fraction of the corpus stored on disk as tiles at any one time.
_TILED_FRACTION = 1 / 3
_FIRST_OCCURRENCE_SCHEMA = "digest binary, doc_id long, block int, line int"
_FINDINGS_SCHEMA = f"{ENTRY_SCHEMA}, wave int, {PAYLOAD_COLUMN} binary"


@dataclass(frozen=True)
class LineMatchConfig:
    """Matching thresholds and task sizing for line deduplication.

    Lines are duplicates if they are equal, or have at least ``min_length`` code points and are within the edit
    threshold: the larger of ``max_edits`` and ``edit_percent`` of the longer line. Setting ``max_edits`` to 0
    matches exact duplicates only.

    ``min_length`` is needed because short lines can be a few edits apart by chance. The remaining settings
    control task size and do not affect the result.
    """

    max_edits: int = 2
    min_length: int = 20
    crowd_rows: int = 2048
    tile_rows: int = 8192
    block_bytes: int | None = None
    edit_percent: int = 5
    tile_bytes: int = 96 << 20
    min_pass_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_length or self.tile_rows < 1:
            raise ValueError("need 0 <= max_edits < min_length and tile_rows >= 1")
        if not 0 <= self.edit_percent <= 25 or self.tile_bytes < 1:
            raise ValueError("need 0 <= edit_percent <= 25 and tile_bytes >= 1")

    @property
    def allowance(self) -> EditTolerance:
        return EditTolerance(self.max_edits, self.edit_percent if self.max_edits else 0)

    @property
    def short_edits(self) -> int:
        """The maximum edit distance handled by the short-line join."""
        return self.max_edits + bool(self.allowance.percent)

    @property
    def long_length(self) -> float:
        """The minimum line length at which the edit threshold exceeds ``short_edits``."""
        return (
            math.ceil((self.short_edits + 1) * 100 / self.edit_percent)
            if self.allowance.percent
            else math.inf
        )

    @property
    def long_partner_length(self) -> float:
        """The minimum length of a line that can match a long line."""
        return max(self.long_length - self.short_edits - 1, self.min_length)


def dedup_lines(docs: DataFrame, matching: LineMatchConfig | None = None) -> DataFrame:
    """Deduplicate lines across the corpus, returning one row per input row.

    The output has ``doc_id``, the remaining ``text``, ``n_lines``, and the removal counts ``n_exact`` and ``n_near``.

    Lines are split on line feeds and ordered by document id, then by position in the document. A line is removed if
    it duplicates any earlier input line, even one that is itself removed. Blank lines are always kept.

    Null text stays null and has no lines. Null ids sort last. Rows that share an id are ordered arbitrarily but
    deterministically, so one of two identical rows keeps its lines.
    """
    return _rewrite_documents(
        docs.select("doc_id", "text"), matching or LineMatchConfig()
    )


def remove_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig | None = None
) -> DataFrame:
    """Return ``docs`` with text deduplicated as in ``dedup_lines``, dropping rows that lost all non-blank lines."""
    aliases = {
        name: f"other_{i}"
        for i, name in enumerate(docs.columns)
        if name not in ("doc_id", "text")
    }
    aliased_columns = [aliases.get(name, name) for name in docs.columns]
    rewritten = _rewrite_documents(
        docs.toDF(*aliased_columns), matching or LineMatchConfig()
    )
    is_emptied = (F.col("n_exact") + F.col("n_near") > 0) & ~F.col("text").rlike(r"\S")
    return rewritten.where(~is_emptied).select(aliased_columns).toDF(*docs.columns)


def _rewrite_documents(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    blocks = BlockedCorpus(docs, matching.block_bytes)
    with eager_shuffle_cleanup(docs.sparkSession):
        removals = materialize_result(
            docs.sparkSession,
            lambda: _find_lines_to_remove(blocks, matching),
            "removed-lines",
        )
    count_columns = dict.fromkeys(
        ["n_lines", "n_exact", "n_near"], F.lit(None).cast("long")
    )
    schema = docs.withColumns(count_columns).schema
    # Tasks receive timestamps in the session time zone but must return them in UTC.
    arrow_schema = to_arrow_schema(schema)
    return blocks.map_with(
        removals,
        lambda block, block_removals: _rewrite_block(block, block_removals).cast(
            arrow_schema
        ),
        schema,
    )


def _find_lines_to_remove(
    blocks: BlockedCorpus, matching: LineMatchConfig
) -> DataFrame:
    """Return the ``block`` and ``line`` of cross-block exact duplicates and of all near duplicates (``is_near``)."""
    allowance = matching.allowance
    n_waves = min(math.ceil(4 * blocks.total_bytes / matching.tile_bytes), _MAX_WAVES)
    segment_detector = SharedSegmentDetector(
        allowance, matching.long_partner_length, blocks.buckets
    )
    pass_bytes = max(
        math.ceil(blocks.total_bytes * _TILED_FRACTION), matching.min_pass_bytes
    )
    long_join = LongEditJoin(segment_detector, n_waves, matching.tile_bytes, pass_bytes)
    tasks = _EditJoinTasks(matching, DuplicateKeyDetector(blocks.buckets), long_join)

    # Each block emits a distinct line only once, so even a very frequent line has at most one row per block here.
    occurrence_rank = F.row_number().over(
        Window.partitionBy("digest").orderBy("doc_id", "block")
    )
    first_occurrences = blocks.map(_first_occurrences, _FIRST_OCCURRENCE_SCHEMA)
    # Both later passes read the duplicates from this shuffle, so the digests are sorted only once.
    duplicates = (
        first_occurrences.withColumn("turn", occurrence_rank)
        .where(F.col("turn") > 1)
        .select("block", "line")
        .repartition("block")
    )

    shared_segments = tasks.census.tally(
        blocks.map_with(duplicates, tasks.report_segments, DuplicateKeyDetector.REPORT),
        max_tag=_INDEX_TAG,
    )
    # Store exact duplicates and long lines alongside the join entries so that all passes so far share one shuffle.
    findings = blocks.map_with(
        union_tables(shared_segments, duplicates),
        tasks.findings,
        _FINDINGS_SCHEMA if allowance.percent else ENTRY_SCHEMA,
    )
    stored_findings = store_findings(findings, "line-candidates")
    exact_duplicates = stored_findings.where(
        F.col("key").isNull() & F.col("line").isNotNull()
    ).select("block", "line")
    entries = stored_findings.where(F.col("key").isNotNull()).drop(
        "wave", PAYLOAD_COLUMN
    )
    near_duplicates = find_near_duplicate_lines(
        entries,
        allowance,
        matching.short_edits,
        matching.crowd_rows,
        matching.tile_rows,
    )
    if allowance.percent:
        near_duplicates = union_tables(
            near_duplicates,
            long_join.repeats(stored_findings.select("wave", "block", PAYLOAD_COLUMN)),
        )
    return union_tables(
        near_duplicates.withColumn("is_near", F.lit(True)), exact_duplicates
    ).hint("rebalance")


@dataclass(frozen=True)
class _EditJoinTasks:
    """Executor-side steps of the edit distance join."""

    matching: LineMatchConfig
    census: DuplicateKeyDetector
    long_join: LongEditJoin

    def report_segments(self, block: Block, duplicates: pa.Table) -> pa.Table:
        # A code point takes at most four bytes in UTF-8.
        lines = _BlockLines(block).originals(
            duplicates, max_bytes=4 * self.matching.long_length
        )
        hashes, row_indices, probes = self._probes(lines)
        tags = np.where(
            np.array([probe[-1] for probe in probes], bool), _INDEX_TAG, _PROBE_TAG
        )
        return self.census.report(block, hashes, row_indices, tags)

    def findings(self, block: Block, side_input: pa.Table) -> pa.Table:
        """Return a block's join entries, cross-block exact duplicates and serialized long lines in one table."""
        duplicates = side_input.select(["block", "line"]).drop_null()
        lines = _BlockLines(block).originals(duplicates)
        tables = [
            self._entries(lines, side_input.drop_columns("line").drop_null()),
            duplicates,
        ]
        if self.matching.allowance.percent:
            is_long = lines["length"].to_numpy() >= self.matching.long_partner_length
            tables.append(self.long_join.parcels(lines.filter(is_long)))
        return pa.concat_tables(tables, promote_options="default")

    def _entries(self, lines: pa.Table, shared_segments: pa.Table) -> pa.Table:
        hashes, row_indices, probes = self._probes(lines)
        shared_indices, _, _ = self.census.look_up(shared_segments, hashes)
        lines = lines.take(row_indices[shared_indices])
        texts = lines["text"].to_pylist()
        sketches = {text: sketch(text) for text in set(texts)}
        return pa.table(
            {
                **probe_columns(
                    hashes[shared_indices],
                    texts,
                    [probes[i] for i in shared_indices.tolist()],
                ),
                **{name: lines[name] for name in ("doc_id", "block", "line", "text")},
                "sketch": pa.array(map(sketches.get, texts), pa.int64()),
            }
        )

    def _probes(self, lines: pa.Table) -> tuple[np.ndarray, np.ndarray, list[Probe]]:
        """Return aligned hashes, row indices and probes for the short lines in ``lines``."""
        short_rows = (lines["length"].to_numpy() < self.matching.long_length).nonzero()[
            0
        ]
        hashes, row_indices, probes = [], [], []
        for row, text in zip(
            short_rows.tolist(), lines["text"].take(short_rows).to_numpy(), strict=True
        ):
            line_probes = _short_line_probes(len(text), self.matching)
            hashes += [
                xxh3_64_intdigest(text[start:end].encode(), index)
                for index, _, start, end, _ in line_probes
            ]
            row_indices += [row] * len(line_probes)
            probes += line_probes
        return np.array(hashes, np.uint64), np.array(row_indices, np.int32), probes


@lru_cache(maxsize=4096)
def _short_line_probes(length: int, matching: LineMatchConfig) -> tuple[Probe, ...]:
    """Return a line's probes at its edit threshold, plus index segments for longer short lines with a higher one."""
    edits = int(matching.allowance.edits(length))
    probes = segment_probes(length, edits, matching.min_length)
    if edits < min(matching.allowance.reach(length), matching.short_edits):
        probes += tuple(
            probe
            for probe in segment_probes(length, edits + 1, matching.min_length)
            if probe[-1]
        )
    return probes


class _BlockLines:
    """A block split into lines: ``texts`` holds the lines in order and ``rows`` holds each line's source row index."""

    def __init__(self, block: Block) -> None:
        lines_by_row = pc.split_pattern(
            block.rows["text"].cast(pa.string()).combine_chunks(), "\n"
        )
        self.block = block
        self.texts = lines_by_row.flatten()
        self.rows = lines_by_row.value_parent_indices().to_numpy()
        self.sizes = pc.binary_length(self.texts).to_numpy()
        self.is_blank = (self.sizes == 0) | pc.utf8_is_space(self.texts).to_numpy(
            zero_copy_only=False
        )

    def first_copies(self, max_bytes: float = math.inf) -> pa.Table:
        """Return the first occurrence of each non-blank line in the block.

        The columns are ``doc_id``, ``block``, ``line`` and ``text``.
        """
        line_numbers = (
            (~self.is_blank & (self.sizes <= max_bytes)).nonzero()[0].astype(np.int32)
        )
        encoded = self.texts.take(line_numbers).dictionary_encode()
        line_numbers = line_numbers[
            np.unique(encoded.indices.to_numpy(), return_index=True)[1]
        ]
        id_columns = {
            "doc_id": self.block.ids()[self.rows[line_numbers]],
            "block": self.block.stamp(len(line_numbers)),
        }
        return pa.table(
            {**id_columns, "line": line_numbers, "text": encoded.dictionary}
        )

    def originals(self, duplicates: pa.Table, max_bytes: float = math.inf) -> pa.Table:
        """Return ``first_copies`` without the cross-block ``duplicates``, adding a ``length`` column."""
        first_occurrences = self.first_copies(max_bytes)
        distinct_lines = first_occurrences.filter(
            ~np.isin(
                first_occurrences["line"].to_numpy(), duplicates["line"].to_numpy()
            )
        )
        return distinct_lines.append_column(
            "length", pc.utf8_length(distinct_lines["text"]).cast(pa.int64())
        )

    def count(self, selection: np.ndarray | slice) -> np.ndarray:
        """Count the selected lines in each row."""
        return np.bincount(self.rows[selection], minlength=len(self.block.rows))


def _first_occurrences(block: Block) -> pa.Table:
    first_occurrences = _BlockLines(block).first_copies()
    digests = pa.array(
        map(xxh3_128_digest, first_occurrences["text"].cast(pa.binary()).to_numpy()),
        pa.binary(),
    )
    return first_occurrences.drop_columns("text").add_column(0, "digest", digests)


def _rewrite_block(block: Block, removals: pa.Table) -> pa.Table:
    lines = _BlockLines(block)
    rows = block.rows.drop_columns("block")
    removed_indices = removals["line"].to_numpy()
    keep_mask = lines.is_blank.copy()
    keep_mask[lines.first_copies()["line"].to_numpy()] = True
    keep_mask[removed_indices] = False
    near_duplicate_indices = np.unique(
        removed_indices[removals["is_near"].fill_null(False).to_numpy()]
    )
    n_lines, n_kept, n_near = map(
        lines.count, (slice(None), keep_mask, near_duplicate_indices)
    )
    offsets = np.append(0, n_kept.cumsum())
    is_null = pa.array(n_lines == 0)
    retained_lines = pa.ListArray.from_arrays(
        offsets, lines.texts.filter(keep_mask), mask=is_null
    )
    texts = pc.binary_join(retained_lines, "\n").cast(rows["text"].type)
    return (
        rows.set_column(rows.column_names.index("text"), rows.field("text"), texts)
        .append_column("n_lines", [n_lines])
        .append_column("n_exact", [n_lines - n_kept - n_near])
        .append_column("n_near", [n_near])
    )
