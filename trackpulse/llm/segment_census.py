"""Generate near-duplicate candidates among long lines without shuffling their text.

A line that allows k edits is split into more than k segments, so any match contains one of its k + 1 rarest segments
unchanged. A segment is identified by its *anchor* (a minimizer), a slightly shorter substring that depends only on the
segment's content. Adjacent substrings usually share an anchor, so about 0.4 keys per character cover all substrings
of a line. A key is an anchor hash plus a *cell*, which encodes the quantized line length and anchor position. A
matching line's key falls in the same cell or an adjacent one.

The detector counts the keys around each segment and assigns a *leader*, used as a blocking key, to every key near a
shared segment. Two lines within the edit tolerance always share a leader; a line with k + 1 unique segments has none.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackpulse.llm.arrays import split_by_weight, ranges, run_lengths, run_starts
from trackpulse.llm.blocks import pack, unpack
from trackpulse.llm.edit_band import EditTolerance

REPORT = "bucket int, block int, probes binary, segments binary, owners binary"
REPLY_SCHEMA = (
    "bucket int, block int, owners binary, owner_counts binary, owner_leaders binary, "
    "probes binary, probe_counts binary, probe_leaders binary"
)
_CHARACTERS_PER_BATCH = 1 << 15
_ANCHOR_CHOICES = 3
_MAX_WIDTH = 18
_CELL_BITS = 20
_LOW_32_MASK = (1 << 32) - 1
_MAX_COUNT = 255
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SharedSegmentDetector:
    """Detect shared segments among lines of at least ``shortest`` code points.

    Lines are grouped into length *bands*, each twice as wide as the last. A pair is found in its shorter line's band.
    """

    allowance: EditTolerance
    shortest: int
    buckets: int

    def bands(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band of each line's shortest possible match and the band of the line itself."""
        min_match_lengths = np.maximum(
            lengths - self.allowance.edits(lengths), self.shortest
        )
        return tuple(
            np.frexp(values // self.shortest)[1] - 1
            for values in (min_match_lengths, lengths)
        )

    def report(self, block: int, lines: pa.Table) -> pa.Table:
        """Build one ``REPORT`` row per bucket for a block.

        ``lines`` must have ``text`` and ``length`` columns and be sorted by ``band``.
        """
        keys, buckets, key_counts, is_segment = self._keys(lines)
        # Key order within a bucket does not matter, and small integer dtypes sort in linear time.
        sort_keys = buckets + is_segment * buckets.dtype.type(self.buckets)
        order = sort_keys.argsort(kind="stable")
        starts = sort_keys.searchsorted(
            np.arange(2 * self.buckets, dtype=sort_keys.dtype), sorter=order
        )
        probe_starts, starts = np.split(starts, 2)
        probes, segments = np.split(order, starts[:1])
        return pa.table(
            {
                "bucket": np.arange(self.buckets, dtype=np.int32),
                "block": np.full(self.buckets, block, np.int32),
                "probes": pack(keys.take(probes), probe_starts),
                "segments": pack(keys.take(segments), starts - len(probes)),
                "owners": pack(
                    np.arange(len(lines), dtype=np.uint32).repeat(key_counts)[segments],
                    starts - len(probes),
                ),
            }
        )

    def tally(self, reports: pa.Table) -> pa.Table:
        """Aggregate one bucket's reports and return a ``REPLY_SCHEMA`` row for each.

        A reply lists the report's shared segments and those of its keys that are near any shared segment.
        """
        (probes, probe_sizes), (segments, sizes), (owners, _) = (
            unpack(reports[name], np.uint32)
            for name in ("probes", "segments", "owners")
        )
        keys = np.concatenate([probes, segments])
        candidate_keys = _filter_keys_with_neighbour(np.sort(keys), self._stride + 1)
        key_starts = run_starts(candidate_keys)
        distinct_keys = candidate_keys[key_starts]
        offsets = np.append(key_starts, len(candidate_keys))
        by_key = _find_probable_members(distinct_keys, segments)
        by_key = (
            np.sort(
                segments[by_key].astype(np.uint64) << 32 | by_key.view(np.uint64)
            ).view(np.int64)
            & _LOW_32_MASK
        )
        centres = (
            segments[by_key]
            - self._stride
            + np.arange(3, dtype=np.uint32)[:, None] * self._stride
        )
        lower = distinct_keys.searchsorted(centres - 1)
        upper = distinct_keys.searchsorted(centres + 2)
        counts = (offsets[upper] - offsets[lower]).sum(axis=0)

        # Expand to one entry per (shared segment, neighbouring key) pair.
        shared = (counts > 1).nonzero()[0]
        range_sizes = (upper - lower)[:, shared].T
        key_idx = ranges(lower[:, shared].T.ravel(), range_sizes.ravel())
        shared = shared.repeat(range_sizes.sum(axis=1))
        segment_idx = by_key[shared]
        counts = np.minimum(counts[shared], _MAX_COUNT)
        matches_other = (distinct_keys[key_idx] != segments[segment_idx]) | (
            offsets[key_idx + 1] - offsets[key_idx] > 1
        )
        key_idx = key_idx[matches_other]
        segment_idx = segment_idx[matches_other]
        counts = counts[matches_other]
        # The line with the rarest segment becomes the leader. An id collision only puts lines in the same tile.
        line_ids = (
            reports["block"].to_numpy().astype(np.uint32).repeat(sizes)[segment_idx]
            * 0x9E3779B1
            + owners[segment_idx]
        )
        rarest = np.full(len(distinct_keys), np.iinfo(np.int64).max)
        np.minimum.at(rarest, key_idx, counts << 32 | line_ids)
        assigned_idx = (rarest >> 32 <= _MAX_COUNT).nonzero()[0]

        by_segment = segment_idx.argsort()
        segment_idx, starts = segment_idx[by_segment], segment_idx[
            by_segment
        ].searchsorted(sizes.cumsum() - sizes)
        # Store each segment's count only on its first pair.
        counts = np.where(np.diff(segment_idx, prepend=-1) > 0, counts[by_segment], 0)
        hits, lookup_idx = _look_up(distinct_keys[assigned_idx], keys)
        hit_counts = np.diff(
            hits.searchsorted(np.append(probe_sizes, sizes).cumsum()), prepend=0
        )
        reply_idx = _sorted_unique(
            np.tile(np.arange(len(reports)) << 32, 2).repeat(hit_counts)
            | assigned_idx[lookup_idx]
        )
        reply_starts = reply_idx.searchsorted(np.arange(len(reports)) << 32)
        reply_idx = reply_idx & _LOW_32_MASK
        return pa.table(
            {
                "bucket": reports["bucket"],
                "block": reports["block"],
                "owners": pack(owners[segment_idx], starts),
                "owner_counts": pack(counts.astype(np.uint8), starts),
                "owner_leaders": pack(
                    rarest[key_idx[by_segment]].astype(np.uint32), starts
                ),
                "probes": pack(distinct_keys[reply_idx], reply_starts),
                "probe_counts": pack(
                    (rarest[reply_idx] >> 32).astype(np.uint8), reply_starts
                ),
                "probe_leaders": pack(
                    rarest[reply_idx].astype(np.uint32), reply_starts
                ),
            }
        )

    def with_leaders(self, lines: pa.Table, replies: pa.Table) -> pa.Table:
        """Filter a block's reported ``lines`` to near-duplicate candidates and add a ``leaders`` column.

        A line's threshold is the count of its (k + 1)th rarest segment. In a matching pair, the line with the lower
        threshold has a segment within that threshold that also occurs in the other line, so each line can ignore
        segments whose count exceeds its own threshold.
        """
        owners = unpack(replies["owners"], np.uint32)[0].astype(np.int64)
        leaders, probe_leaders = (
            unpack(replies[name], np.uint32)[0]
            for name in ("owner_leaders", "probe_leaders")
        )
        counts, probe_counts = (
            unpack(replies[name], np.uint8)[0]
            for name in ("owner_counts", "probe_counts")
        )
        shared = counts.nonzero()[0]
        sorted_counts = np.append(
            1, np.sort(owners[shared] << 8 | counts[shared]) & _MAX_COUNT
        )
        sizes = np.bincount(owners[shared], minlength=len(lines))
        extra_segments = (
            self._segment_counts(lines)
            - self.allowance.reach(lines["length"].to_numpy())
            - 1
        )
        thresholds = sorted_counts[
            np.where(sizes > extra_segments, sizes.cumsum() - extra_segments, 0)
        ]
        counts = counts[shared].repeat(run_lengths(shared, len(counts)))
        pairs = [(owners << 32 | leaders)[counts <= thresholds[owners]]]

        if len(candidates := (thresholds > 1).nonzero()[0]):
            probes, sizes = unpack(replies["probes"], np.uint32)
            keys, buckets, key_counts, _ = self._keys(lines.take(candidates))
            keys = buckets.astype(np.int64) << 32 | keys
            hits, probe_idx = _look_up(
                replies["bucket"].to_numpy().astype(np.int64).repeat(sizes) << 32
                | probes,
                keys,
            )
            line_idx = candidates.repeat(key_counts)[hits]
            pairs.append(
                (line_idx << 32 | probe_leaders[probe_idx])[
                    probe_counts[probe_idx] <= thresholds[line_idx]
                ]
            )
        pairs = _sorted_unique(np.concatenate(pairs))
        starts = run_starts(pairs >> 32)
        leaders = pa.ListArray.from_arrays(
            np.append(starts, len(pairs)), pairs & _LOW_32_MASK
        )
        return lines.take(pairs[starts] >> 32).append_column("leaders", leaders)

    @property
    def _stride(self) -> int:
        """Number of cells per quantized length: one per quantized position, plus one padding cell on each side."""
        return 100 // self.allowance.percent + 2

    def _width(self, band: np.ndarray) -> np.ndarray:
        """Return a segment width that gives every line in a band more segments than edits (10% more for long lines)."""
        min_length = self.shortest * 2.0**band
        edit_ratio = self.allowance.percent / (100 - self.allowance.percent)
        max_width = min_length / (
            np.maximum(min_length * edit_ratio, self.allowance.least) + 1
        )
        return np.clip(max_width, 1, min(0.9 / edit_ratio, _MAX_WIDTH)).astype(np.int64)

    def _segment_counts(self, lines: pa.Table) -> np.ndarray:
        return lines["length"].to_numpy() // self._width(lines["band"].to_numpy())

    def _keys(self, lines: pa.Table) -> tuple[np.ndarray, ...]:
        """Run ``_anchors`` on each band's lines in batches and concatenate the results."""
        texts = lines["text"].combine_chunks()
        bands = lines["band"].to_numpy()
        lengths = lines["length"].to_numpy()
        starts = run_starts(bands)
        results = []
        for start, size in zip(starts, run_lengths(starts, len(bands)), strict=True):
            width = int(self._width(bands[start]))
            for batch in split_by_weight(
                lengths[start : start + size], _CHARACTERS_PER_BATCH
            ):
                rows = slice(start + batch.start, start + batch.stop)
                results.append(
                    self._anchors(
                        _letters(texts[rows]), lengths[rows], width, int(bands[start])
                    )
                )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _anchors(
        self, chars: np.ndarray, lengths: np.ndarray, width: int, band: int
    ) -> tuple[np.ndarray, ...]:
        """Return anchor keys and buckets in text order, the anchor count per text, and a mask of segment anchors."""
        n_chars = len(chars)
        starts = lengths.cumsum() - lengths
        n_segments = lengths // width
        chars = np.append(chars, np.zeros(32, np.uint8))
        n_choices = _ANCHOR_CHOICES if width >= 4 * _ANCHOR_CHOICES else 1
        anchor_offsets = _pick_anchors(chars, n_chars, width, n_choices)
        # Substrings that cross a text boundary get no anchor.
        anchor_offsets[(starts + lengths)[:, None] - np.arange(1, width)] = n_choices
        is_anchor, is_segment = np.zeros((2, len(chars)), bool)
        for offset in range(n_choices):
            is_anchor[offset : offset + n_chars] |= anchor_offsets == offset
        splits = (starts - (n_segments.cumsum() - n_segments) * width).repeat(
            n_segments
        ) + np.arange(n_segments.sum()) * width
        is_segment[splits + anchor_offsets.take(splits)] = True
        anchors = is_anchor.nonzero()[0]

        words = np.ndarray(len(chars) - 7, "<u8", chars, strides=(1,)).copy()
        anchor_length = width - n_choices + 1
        hashes = _mix_bits(
            (words.take(anchors) << 8 * max(8 - anchor_length, 0)) + band
        )
        if anchor_length > 8:
            hashes = _mix_bits(hashes ^ words[anchor_length - 8 :].take(anchors))
        keys = hashes.astype(np.uint32)
        keys -= keys >> 32 - _CELL_BITS
        buckets = ((hashes * _HASH_MULTIPLIER >> 32) * self.buckets >> 32).astype(
            np.min_scalar_type(2 * self.buckets)
        )
        counts = run_lengths(anchors.searchsorted(starts), len(anchors))
        # The quantization step slightly exceeds a match's maximum deviation, to absorb rounding error.
        step = -1.001 * math.log1p(-self.allowance.percent / 100)
        keys += (
            ((np.log(lengths) / step).astype(np.uint32) + 1) * self._stride + 1
        ).repeat(counts)
        keys += (
            (anchors - starts.repeat(counts))
            * ((self._stride - 2.01) / lengths).repeat(counts)
        ).astype(np.uint32)
        return keys, buckets, counts, is_segment.take(anchors)


def _letters(texts: pa.StringArray) -> np.ndarray:
    """Return the low byte of every code point in ``texts`` as one flat array."""
    start, end = np.frombuffer(texts.buffers()[1], np.int32)[
        [texts.offset, texts.offset + len(texts)]
    ]
    utf8_bytes = np.frombuffer(texts.buffers()[2][start:end], np.uint8)
    if utf8_bytes.max() < 0x80:
        return utf8_bytes
    return np.frombuffer(
        utf8_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    ).astype(np.uint8)


def _mix_bits(words: np.ndarray) -> np.ndarray:
    words *= _HASH_MULTIPLIER
    words ^= words >> 32
    return words


def _pick_anchors(
    chars: np.ndarray, n_chars: int, width: int, n_choices: int
) -> np.ndarray:
    """Return the anchor offset, in ``[0, n_choices)``, of the ``width``-character window at each position.

    The offset is that of the window's lowest-ranked 4-gram modulo ``n_choices`` (Groot Koerkamp and Pibiri,
    "The mod-minimizer", 2024).
    """
    if n_choices == 1:
        return np.zeros(n_chars, np.uint8)
    grams_per_window = (width - 3) // n_choices * n_choices
    covered = 1
    chars = chars[: n_chars + grams_per_window + 2].astype(np.uint16)
    bigram_hashes = chars[:-1] * 0x9E37 + chars[1:] * 0x79B1
    bigram_hashes ^= bigram_hashes >> 7
    ranks = bigram_hashes[:-2] * 0x85EB + bigram_hashes[2:] * 0xCA6B
    # The low bits store the offset within the window, so ties resolve to the leftmost 4-gram.
    min_ranks = ranks & 0xFFE0
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:] + step)
        covered = covered + step
    offsets = min_ranks.astype(np.uint8) & 31
    return offsets - offsets // n_choices * n_choices


def _filter_keys_with_neighbour(keys: np.ndarray, max_gap: int) -> np.ndarray:
    """Filter sorted ``keys`` to those within ``max_gap`` of another key. This drops most keys."""
    is_near = np.diff(keys) <= max_gap
    has_neighbour = np.zeros(len(keys), bool)
    has_neighbour[1:] = is_near
    has_neighbour[:-1] |= is_near
    return keys.compress(has_neighbour)


def _find_probable_members(known_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of all ``keys`` present in ``known_keys``, possibly with a few false positives."""
    bitmap = np.zeros(8 << len(known_keys).bit_length(), bool)
    bitmap[known_keys & len(bitmap) - 1] = True
    return bitmap.take(keys & len(bitmap) - 1).nonzero()[0]


def _look_up(known_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``keys`` and in ``known_keys``. The known keys must be distinct."""
    candidate_idx = _find_probable_members(known_keys, keys)
    known_idx = (
        pc.index_in(keys[candidate_idx], pa.array(known_keys)).fill_null(-1).to_numpy()
    )
    matches = (known_idx >= 0).nonzero()[0]
    return candidate_idx[matches], known_idx[matches]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]
