"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

Suffixes are initially grouped by their first byte. Groups are then processed in descending order. By the time a group
is processed, its members share their whole Lyndon prefix. Each member's previous smaller suffix appends that prefix to
its own and so moves to a new group just above its old one. The groups are then emitted in ascending order. Within a
group, suffixes are ordered by the suffix that follows their prefix, which is smaller and therefore already ranked.

Two adaptations allow vectorization with NumPy. Unprocessed positions form a linked list, so the previous smaller
suffix is simply the left neighbour. Each step also batches as many of the highest groups as possible, provided they
are never adjacent in that list, since such groups are independent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trackpulse.llm.arrays import ranges, run_lengths, run_starts

_MIN_LOOKAHEAD = 64


class _PrefixRuns(NamedTuple):
    """The ``members`` of a batch of processed groups, arranged in runs of a repeated prefix.

    ``lengths`` holds the length of each run and ``after`` the position of the suffix that follows it.
    """

    members: np.ndarray
    lengths: np.ndarray
    after: np.ndarray


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of the byte array ``data``, in lexicographic order."""
    if len(data) >= 1 << 30:
        raise ValueError("a suffix array holds fewer than 2^30 bytes")
    groups = _SuffixGroups(data)
    batches = []
    while groups.top > 1:
        batches.append(groups.process_highest())

    order = np.empty(len(data) + 1, np.int32)
    rank = np.zeros(len(data) + 1, np.int32)
    n_ranked = 1
    for members, lengths, successors in reversed(batches):
        indices = np.arange(len(members))
        repeats_left = lengths.cumsum().repeat(lengths) - indices
        sorted_members = members[
            (
                (groups.of[members] + repeats_left) << 32
                | rank[successors].repeat(lengths)
            ).argsort()
        ]
        order[n_ranked : n_ranked + len(members)] = sorted_members
        rank[sorted_members] = indices + n_ranked
        n_ranked += len(members)
    return order[1:]


class _SuffixGroups:
    """Suffix groups, each covering a range of slots in the final array and identified by its first slot.

    Slot 0 holds the empty suffix, which is also the sentinel of the circular linked list. When a group is created,
    its members are appended to a log in position order. Entries for members that later move are skipped on read.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.top = size = len(data) + 1
        self.of, self._end, self._log_start, self._log_length = np.zeros(
            (4, size), np.int32
        )
        positions = np.arange(size, dtype=np.int32)
        self._left = np.roll(positions, 1)
        self._right = np.roll(positions, -1)
        self._log = np.empty(2 * size, np.int32)
        self._logged = 0
        self._reach = _MIN_LOOKAHEAD
        sizes = np.concatenate([[1], np.bincount(data)])
        sizes = sizes[sizes > 0]
        self._form(
            sizes.cumsum() - sizes,
            sizes,
            np.concatenate([[len(data)], data.argsort(kind="stable")]),
        )

    def process_highest(self) -> _PrefixRuns:
        members, member_groups = self._highest_members()
        predecessors = self._left[members]
        predecessor_groups = self.of[predecessors]
        starts = (member_groups != predecessor_groups).nonzero()[0]
        # If two groups are adjacent anywhere in the list, defer the lower one to a later step.
        n_deferred = member_groups.searchsorted(
            np.minimum(member_groups, predecessor_groups)[starts].max(), "right"
        )
        starts = starts[starts.searchsorted(n_deferred) :]
        lengths = run_lengths(starts, len(members))
        parents = predecessors[starts]
        successors = self._right[members[starts + lengths - 1]]
        self._right[parents], self._left[successors] = successors, parents
        # A run's length never exceeds its group's size, so group id plus length sorts by group and then by length.
        self._promote(
            parents,
            predecessor_groups[starts].astype(np.int64) << 32
            | (member_groups[starts] + lengths),
        )
        self.top -= len(members) - n_deferred
        self._reach = (
            _MIN_LOOKAHEAD
            + (self._reach + 4 * min(len(members) - n_deferred, self._reach)) // 3
        )
        return _PrefixRuns(
            members[n_deferred:].copy(), lengths.astype(np.int32), successors
        )

    def _highest_members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the members of the highest few groups and their group ids, ordered by group and then position."""
        lookahead = self._reach
        while not len(
            groups := self._log_length[
                (low := max(self.top - lookahead, 1)) : self.top
            ].nonzero()[0]
        ):
            lookahead *= 2
        groups += low
        log_lengths = self._log_length[groups]
        members = self._log[ranges(self._log_start[groups], log_lengths)]
        member_groups = self.of[members]
        is_current = member_groups == groups.repeat(log_lengths)
        return members[is_current], member_groups[is_current]

    def _promote(self, parents: np.ndarray, keys: np.ndarray) -> None:
        """Move suffixes into one new group per key, at the top of their old group (the key's high 32 bits)."""
        by_key = keys.argsort(kind="stable")
        keys = keys[by_key]
        starts = run_starts(keys)
        old_groups = keys[starts] >> 32
        new_groups = (
            self._end[old_groups] - keys.searchsorted((old_groups + 1) << 32) + starts
        )
        np.minimum.at(self._end, old_groups, new_groups.astype(np.int32))
        self._form(new_groups, run_lengths(starts, len(keys)), parents[by_key])

    def _form(self, groups: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> None:
        self.of[members] = groups.repeat(sizes)
        self._end[groups] = groups + sizes
        self._log_start[groups] = sizes.cumsum() - sizes + self._logged
        self._log_length[groups] = sizes
        self._log[self._logged : self._logged + len(members)] = members
        self._logged += len(members)
