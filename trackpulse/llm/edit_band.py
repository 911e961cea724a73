"""Bounded edit distance checks using the banded bit-parallel algorithm of Hyyro (2003)."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

_WORD_BITS = 64
_ROWS_PER_CHECK = 16
_MIN_BATCH_PAIRS = 12


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold: ``percent`` of the longer text's length, rounded down, with a minimum of ``least``."""

    least: int
    percent: int

    def edits(self, longer_length: int | np.ndarray) -> np.integer | np.ndarray:
        return np.maximum(self.least, longer_length * self.percent // 100)

    def reach(self, length: int | np.ndarray) -> np.integer | np.ndarray:
        """Return the number of edits allowed between a text of ``length`` and its longest possible match."""
        return self.edits(length * 100 // (100 - self.percent))


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b``, in code points, is at most ``max_edits``.

    Only the 2k + 1 central diagonals of the DP matrix can affect the result. Bit vectors encode the deltas between
    adjacent cells in that band and advance one row per character of ``b``. ``vp``/``vn`` and ``hp``/``hn`` mark
    positive/negative vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    a, b = _strip_prefix_and_reverse(*_strip_prefix_and_reverse(a, b))
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    high_bit = 1 << width - 1
    # The final cell of the DP matrix lies on this diagonal, along which distances never decrease.
    target_bit = 1 << max_edits + len(a) - len(b)
    distance = abs(len(a) - len(b))
    vn = (1 << max_edits) - 1
    vp = band_mask ^ vn
    # Maps each character of a to its match mask within the band and the row where that mask was last updated.
    match_masks: dict[str, tuple[int, int]] = {}
    for row in range(len(b) + max_edits):
        if row < len(a):
            mask, last_row = match_masks.get(a[row], (0, 0))
            match_masks[a[row]] = mask >> row - last_row | high_bit, row
        if row < max_edits:
            continue
        mask, last_row = match_masks.get(b[row - max_edits], (0, 0))
        match_mask = mask >> row - last_row
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        distance += not d0 & target_bit
        if distance > max_edits:
            return False
        hp, hn = vn | ~(d0 | vp), vp & d0
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def within_edit_distance_batch(
    texts: list[str], a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorised ``within_edit_distance`` on pairs of ``texts``; return masks of matched and undecided pairs.

    Each pair's band is one machine word, which can only overestimate the distance and is exact up to 62 edits. The
    last few pairs are also left undecided, since checking them individually is faster.
    """
    is_match = np.zeros(len(a), bool)
    is_undecided = np.ones(len(a), bool)
    if len(a) < _MIN_BATCH_PAIRS:
        return is_match, is_undecided
    text_indices, (a, b) = np.unique(np.stack([a, b]), return_inverse=True)
    texts, padding = [texts[i] for i in text_indices.tolist()], "\0" * 2 * _WORD_BITS
    codes = np.frombuffer(
        "".join([padding, *texts, padding]).encode("utf-32-le"), np.uint32
    )
    ranks = (np.bincount(codes) > 0).cumsum()
    chars = ranks.astype(np.min_scalar_type(ranks[-1])).take(codes)
    lengths = np.fromiter(map(len, texts), np.int64)
    windows = np.ndarray(
        len(chars) - _WORD_BITS,
        f"V{_WORD_BITS * chars.itemsize}",
        chars,
        0,
        chars.strides,
    )
    ends = lengths.cumsum() + len(padding)
    one = np.uint64(1)

    pairs = (abs(lengths[a] - lengths[b]) < _WORD_BITS - 1).nonzero()[0]
    a, b, len_diff = a[pairs], b[pairs], (lengths[a] - lengths[b])[pairs]
    offset = (_WORD_BITS - 1 - len_diff) // 2
    target_bit, vn = (
        one << (offset + len_diff).astype(np.uint64),
        (one << offset.astype(np.uint64)) - one,
    )
    state = (
        pairs,
        ends[a] - lengths[a] - offset,
        ends[b] - lengths[b],
        lengths[b],
        abs(len_diff),
        target_bit,
        ~vn,
        vn,
    )
    while len(state[0]) >= _MIN_BATCH_PAIRS:
        pairs, pos_a, pos_b, remaining, distance, target_bit, vp, vn = state
        for row in range(_ROWS_PER_CHECK):
            matches = (
                windows[row:][pos_a].view(chars.dtype).reshape(-1, _WORD_BITS)
                == chars[row:][pos_b, None]
            )
            match_mask = np.packbits(matches, bitorder="little").view("<u8")
            d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            distance += (d0 & target_bit == 0) & (remaining > row)
            hp, hn, d0 = vn | ~(d0 | vp), vp & d0, d0 >> one
            vp, vn = hn | ~(d0 | hp), d0 & hp
        pos_a, pos_b, remaining = (
            pos_a + _ROWS_PER_CHECK,
            pos_b + _ROWS_PER_CHECK,
            remaining - _ROWS_PER_CHECK,
        )
        within_limit = distance <= max_edits[pairs]
        is_match[pairs] = within_limit & (remaining <= 0)
        is_undecided[pairs] = np.where(
            within_limit, remaining > 0, max_edits[pairs] > _WORD_BITS - 2
        )
        active = (within_limit & (remaining > 0)).nonzero()[0]
        state = [
            values[active]
            for values in (pairs, pos_a, pos_b, remaining, distance, target_bit, vp, vn)
        ]
    return is_match, is_undecided


def _strip_prefix_and_reverse(a: str, b: str) -> tuple[str, str]:
    """Strip the common prefix and reverse both strings. Neither step changes their edit distance."""
    prefix_length = bisect_left(
        range(min(len(a), len(b))), True, key=lambda i: a[: i + 1] != b[: i + 1]
    )
    return a[prefix_length:][::-1], b[prefix_length:][::-1]
