"""Bloom filters that let rows unaffected by a join or merge skip the shuffle.

The filter is stored as a table: each key sets three bits in one of about a million 64-bit words, so it can be
broadcast regardless of the number of keys. It has no false negatives, and its false positive rate is low but rises as
it fills up. Rows that pass still go through the exact join or merge, so false positives never affect results.

Configuration:

``spark.trackpulse.shuffle.minInputBytes``
    Inputs smaller than this are shuffled in full, which is cheaper than scanning them again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.merge import MergeRule, union_tables
from trackpulse.operators.sizes import source_bytes

MIN_COSTLY_BYTES_CONF = "spark.trackpulse.shuffle.minInputBytes"
_DEFAULT_COSTLY_BYTES = 8 << 20
_WORD_NUMBER_BITS = 20
_BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as its non-zero ``words``. Key types must match between building and probing."""

    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        return cls._of_hashes(rows, F.xxhash64(*keys))

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> BloomFilter:
        """Build a filter of duplicate keys, counting each row ``weight`` times. Null is a regular key value."""
        counts = rows.groupBy(F.xxhash64(*keys).alias("hash")).agg(
            F.sum(weight or F.lit(1)).alias("count")
        )
        return cls._of_hashes(counts.filter(F.col("count") > 1), F.col("hash"))

    @classmethod
    def _of_hashes(cls, rows: DataFrame, key_hash: Column) -> BloomFilter:
        return cls(
            rows.groupBy(_word(key_hash).alias("_word")).agg(
                F.bit_or(_bits(key_hash)).alias("_bits")
            )
        )

    def mark(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether the filter might contain the row's key."""
        key_hash = F.xxhash64(*keys)
        joined = rows.join(
            F.broadcast(self.words), _word(key_hash) == F.col("_word"), "left"
        )
        might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(
            _bits(key_hash)
        ) == _bits(key_hash)
        return joined.withColumn(name, might_contain).drop("_word", "_bits")

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Each result scans ``rows`` separately."""
        marked = self.mark(rows, keys, "_passes")
        might_contain = F.col("_passes")
        return marked.filter(might_contain).drop("_passes"), marked.filter(
            ~might_contain
        ).drop("_passes")


def is_costly_to_shuffle(*tables: DataFrame) -> bool:
    """Return whether the tables' combined source size reaches the threshold set by ``MIN_COSTLY_BYTES_CONF``."""
    min_bytes = tables[0].sparkSession.conf.get(
        MIN_COSTLY_BYTES_CONF, str(_DEFAULT_COSTLY_BYTES)
    )
    return sum(map(source_bytes, tables)) >= int(min_bytes)


def merge_duplicates(
    rows: DataFrame, keys: Sequence[str], merge_rule: MergeRule
) -> DataFrame:
    """Deduplicate materialized ``rows`` with a ``merge_rule`` that selects by ``origin``, shuffling few full rows.

    Key hashes identify duplicate keys, and origins determine which version of each to keep. A selected row only
    needs merging with its own copies and with discarded versions that pass the Bloom filter as false positives.
    """
    version_keys = [*keys, "origin"]
    maybe_duplicate = F.col("_may_repeat")
    marked = BloomFilter.of_repeats(rows, keys).mark(rows, keys, "_may_repeat")
    # Build the other two Bloom filters from this narrow table rather than from the full rows.
    versions = (
        marked.filter(maybe_duplicate)
        .groupBy(version_keys)
        .agg(F.count("*").alias("_copies"))
    )
    version_filter = BloomFilter.of(merge_rule(versions), version_keys)
    candidate_versions, _ = version_filter.split(versions, version_keys)
    pruned = (
        version_filter.mark(marked, version_keys, "_may_win")
        .filter(~maybe_duplicate | F.col("_may_win"))
        .select(rows.columns)
    )
    possible_duplicates, unique_rows = BloomFilter.of_repeats(
        candidate_versions, keys, "_copies"
    ).split(pruned, keys)
    return union_tables(unique_rows, merge_rule(possible_duplicates))


def _word(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - _WORD_NUMBER_BITS)


def _bits(key_hash: Column) -> Column:
    shifts = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        [F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in shifts],
    )
