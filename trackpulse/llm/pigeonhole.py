"""Link 64-bit codes within a Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions and give partition i a threshold t_i >= -1, summing to d - m + 1. Two codes within
distance d then differ in at most t_i bits in some partition i (Qin et al., "GPH", 2018). This holds for any
partitioning and any such thresholds, so both are tuned to reduce the candidate count without affecting the result:

* Correlated bits go into the same partition. This makes some partitions skewed and leaves others selective.
* Each code's thresholds are allocated to its most selective partitions by dynamic programming on estimated
  candidate counts. A threshold of -1 skips a partition in which the code has too many candidates.

Statistics are computed over all codes and have a fixed size: a 64 by 64 matrix and histograms of at most 2^11 bins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.llm.components import UnionFind
from trackpulse.llm.tiles import TileBatch, map_tiles, with_grid
from trackpulse.llm.workers import slice_batches, add_package_to_worker_path

BITS = 64
MAX_DISTANCE = 12
_HISTOGRAM_BITS = 11
# Shuffling one more probe costs about as much as verifying this many candidates.
_PROBE_COST = 32
_CODES_PER_BATCH = 2048


def find_hamming_edges(
    codes: DataFrame, max_distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as the graph of pairs within ``max_distance`` bits.

    ``codes`` is a materialized DataFrame with long columns ``node`` and ``code``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    add_package_to_worker_path(codes.sparkSession)
    plan = plan_probes(codes, max_distance)

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _CODES_PER_BATCH):
            yield from plan.entries(batch)

    keyed_df = codes.mapInArrow(
        generate_entries,
        "key long, is_index boolean, is_probe boolean, node long, code long",
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_tiles(
        with_grid(keyed_df, tile_rows, "code"),
        F.xxhash64("code"),
        verify,
        "a long, b long",
    )


@dataclass(frozen=True)
class ProbePlan:
    """The bit partitions and, per sub-partition, the fraction of codes at each Hamming distance from each value."""

    max_distance: int
    n_codes: int
    partitions: list[np.ndarray]
    neighbourhoods: list[list[np.ndarray]]

    def candidate_counts(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the number of codes within each threshold from 0, indexed by [partition, code, threshold].

        Sub-partitions are assumed to be independent, so their distance distributions are convolved.
        """

        def convolve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    (a[:, : d + 1] * b[:, d::-1]).sum(axis=1)
                    for d in range(self.max_distance + 1)
                ],
                axis=1,
            )

        distributions = [
            reduce(
                convolve,
                [
                    table[_bits_to_int(bits, subpart)]
                    for subpart, table in zip(_pieces(part), tables, strict=True)
                ],
            )
            for part, tables in zip(self.partitions, self.neighbourhoods, strict=True)
        ]
        return self.n_codes * np.cumsum(distributions, axis=2)

    def entries(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each code's index entry for every partition, and probe entries for the values within its thresholds."""
        nodes = batch["node"].to_numpy()
        codes = batch["code"].to_numpy()
        bits = _unpack_bits(batch)
        # The exact-match probe adds no cost because that row is already shuffled as the index entry.
        distances = range(1, self.max_distance + 1)
        extra_probes = [
            [0, *(math.comb(len(part), d) for d in distances)]
            for part in self.partitions
        ]
        costs = (
            self.candidate_counts(bits)
            + _PROBE_COST * np.cumsum(extra_probes, axis=1)[:, None, :]
        )
        for part_id, (part, thresholds) in enumerate(
            zip(self.partitions, allocate_thresholds(costs), strict=True)
        ):
            keys = _bits_to_int(bits, part) | part_id << 32
            for n_flips in range(max(thresholds.max(), 0) + 1):
                masks = np.array(
                    [
                        sum(1 << bit for bit in positions)
                        for positions in combinations(range(len(part)), n_flips)
                    ]
                )
                active_rows = ((thresholds >= n_flips) | (n_flips == 0)).nonzero()[0]
                rows = active_rows.repeat(len(masks))
                yield pa.record_batch(
                    {
                        "key": (keys[active_rows, None] ^ masks).ravel(),
                        "is_index": np.full(len(rows), n_flips == 0),
                        "is_probe": thresholds[rows] >= 0,
                        "node": nodes[rows],
                        "code": codes[rows],
                    }
                )


def plan_probes(codes: DataFrame, max_distance: int) -> ProbePlan:
    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([bits, np.ones(len(bits))])
        return (augmented.T @ augmented).ravel()

    moments = _sum_over_codes(codes, count_cooccurrences, (BITS + 1) ** 2).reshape(
        BITS + 1, BITS + 1
    )
    n_codes = max(int(moments[-1, -1]), 1)
    partitions = group_correlated_bits(
        moments[:-1, :-1] / n_codes, _partition_count(n_codes, max_distance)
    )
    subparts = [subpart for part in partitions for subpart in _pieces(part)]

    def build_histograms(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_bits_to_int(bits, subpart), minlength=1 << _HISTOGRAM_BITS)
                for subpart in subparts
            ]
        )

    counts = iter(
        _sum_over_codes(
            codes, build_histograms, len(subparts) << _HISTOGRAM_BITS
        ).reshape(len(subparts), -1)
    )
    tables = [
        [
            _sum_by_hamming_distance(next(counts) / n_codes, max_distance)
            for _ in _pieces(part)
        ]
        for part in partitions
    ]
    return ProbePlan(max_distance, n_codes, partitions, tables)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_partitions: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized partitions, greedily adding the bit most correlated with each partition.

    ``cooccurrence[i, j]`` is the fraction of codes that have both bits i and j set.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for size in map(len, np.array_split(range(BITS), n_partitions)):
        selected = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(selected) < size:
            selected.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, selected)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return minimum-cost thresholds as [partition, code], given ``costs`` as [partition, code, threshold from 0 to d].

    Exactly d + 1 budget units must be allocated. A threshold t uses t + 1 units; -1 uses none and has zero cost.
    """
    n_partitions, n_codes, total_units = costs.shape
    costs_by_units = np.concatenate(
        [np.zeros((n_partitions, n_codes, 1)), costs], axis=2
    )
    min_costs, choices = costs_by_units[0], []
    for part_costs in costs_by_units[1:]:
        options = [
            part_costs[:, : units + 1] + min_costs[:, units::-1]
            for units in range(total_units + 1)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(n_codes, total_units)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_codes), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _partition_count(n_codes: int, max_distance: int) -> int:
    """Choose the lowest-cost partition count for uniformly distributed codes. Larger corpora get fewer, wider partitions.

    At least one unit of the threshold budget is left over to be allocated per code.
    """

    def estimate_cost(n_partitions: int) -> float:
        thresholds = [
            len(units) - 1
            for units in np.array_split(range(max_distance + 1), n_partitions)
        ]
        n_probes = sum(
            math.comb(BITS // n_partitions, n_flips)
            for t in thresholds
            for n_flips in range(t + 1)
        )
        return n_probes * (_PROBE_COST + n_codes / 2 ** (BITS // n_partitions))

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _pieces(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _HISTOGRAM_BITS))


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].to_numpy()[:, None] >> np.arange(BITS) & 1


def _bits_to_int(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _sum_by_hamming_distance(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    """For each value, sum ``frequencies`` at each Hamming distance from it, processing one bit at a time."""
    table = np.zeros((len(frequencies), max_distance + 1))
    table[:, 0] = frequencies
    for bit in range(_HISTOGRAM_BITS):
        table[:, 1:] += table[np.arange(len(frequencies)) ^ 1 << bit, :-1]
    return table


def _sum_over_codes(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of codes and sum the resulting vectors of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_unpack_bits(batch)) for batch in batches), np.zeros(size)
        ).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(size), "count": counts}).filter(
            counts > 0
        )

    sums = (
        codes.mapInArrow(sum_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)


def _verify_candidates(tiles: TileBatch, max_distance: int) -> pa.Table:
    union_find = UnionFind(tiles.entries["node"].to_numpy())
    for probes, indexed in tiles.close_pairs("code", max_distance):
        union_find.link(probes, indexed)
    return union_find.edges()
