"""Skew-aware equi-joins that salt hot keys.

Adaptive query execution (AQE) splits skewed partitions only for some joins. It does not handle full outer
joins, the right side of a left join, a side that was just aggregated on the join key, or small inputs that
fan out into a large output. The models have all four cases, so their hot keys are salted explicitly.

Each hot key gets a two-dimensional salt grid. Its left and right rows are assigned to salt buckets and replicated
across the other side's buckets, so each pair of buckets (a cell) is joined separately. Every pair of rows is joined
exactly once, so the result equals the unsalted join whichever keys are detected as hot. Other keys join as usual.

If the join has a lower bound on a left column, the left buckets are ranges of that column, and a right row is
replicated only to the ranges that it can match.

Settings:

``spark.trackpulse.skew.rowsPerTask``
    A key is hot if it would give a single task more rows than this.
``spark.trackpulse.skew.minInputBytes``
    Hot key detection is skipped for inputs smaller than this, unless the join can fan out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.operators.merge import union_tables
from trackpulse.operators.sizes import (
    broadcast_limit,
    estimate_size_bytes,
    source_bytes,
)
from trackpulse.sources.scratch import materialize

ROWS_PER_TASK_CONF = "spark.trackpulse.skew.rowsPerTask"
MIN_INPUT_BYTES_CONF = "spark.trackpulse.skew.minInputBytes"
_DEFAULTS = {ROWS_PER_TASK_CONF: 100_000, MIN_INPUT_BYTES_CONF: 32 << 20}

# Maximum number of salted keys, which bounds the size of the collected and broadcast salt grid. Any key
# beyond this limit accounts for under 1/10,000 of the work and is joined without salting.
MAX_HOT_KEYS = 10_000
# Row counts per key are estimated from a sample with about this many rows for each task's worth of input.
_SAMPLED_ROWS_PER_TASK = 1_000
# Number of quantiles used to split a hot key's left rows into ranges.
_NUM_RANGE_BOUNDARIES = 63

# A row's cell in the salt grid: its 1-based bucket on each side, or 0 if that side is not salted.
_SALT_COLUMNS = ["_left_group", "_right_group"]


class KeySample:
    """A sample of a table's key columns, used to detect hot keys. It never affects query results.

    A ``shared`` sample is materialized on first use, so that multiple joins need only one scan of the table.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], *, shared: bool = False
    ) -> None:
        self.spark = df.sparkSession
        self._table = df
        self._columns = columns
        self._shared = shared

    @cached_property
    def input_bytes(self) -> int:
        return source_bytes(self._table)

    @cached_property
    def rows(self) -> DataFrame:
        sample_df = self._table.sample(_sample_fraction(self.spark), seed=0).select(
            *self._columns
        )
        return materialize(sample_df, "key-sample") if self._shared else sample_df


# The DataFrames or samples that provide the join keys for one side of a join.
KeySources = Sequence[DataFrame | KeySample]
# A join's key columns, left key sources and right key sources.
JoinKeySpec = tuple[Sequence[str], KeySources, KeySources]


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that need salting. ``grid`` holds their bucket counts, or is None if no key is hot."""

    keys: list[str]
    grid: DataFrame | None
    ranged_by: str | None = None

    @classmethod
    def find(
        cls, keys: Sequence[str], left: KeySources, right: KeySources = ()
    ) -> HotKeys:
        """Detect hot keys by estimating the work per key from each side's key sources.

        A source can be the join input itself or, to avoid computing it twice, its upstream tables. For the right
        side of a left join and both sides of a full join, sources must not contain keys missing from that input.
        """
        return cls.find_all([(keys, left, right)])[0]

    @classmethod
    def find_all(
        cls, specs: Sequence[JoinKeySpec], *, however_small: bool = False
    ) -> list[HotKeys]:
        """Run ``find`` for multiple joins in one pass per source. Keys with the same name must have the same type."""
        key_names = _key_names(specs)

        def to_key_sample(source: DataFrame | KeySample) -> KeySample:
            if isinstance(source, KeySample):
                return source
            return KeySample(
                source, [name for name in key_names if name in source.columns]
            )

        samples = {
            source: to_key_sample(source)
            for _, left, right in specs
            for source in (*left, *right)
        }
        specs_to_check = {}
        for spec_id, (keys, *sides) in enumerate(specs):
            left, right = ([samples[source] for source in side] for side in sides)
            if however_small or is_large_input(*left, *right):
                specs_to_check[spec_id] = (keys, left, right)
        hot_keys = [cls(list(keys), None) for keys, _, _ in specs]
        if specs_to_check:
            grids = _plan_salt_grid(specs_to_check)
            collected = grids.toArrow()
            for spec_id in specs_to_check:
                grid = grids.select(
                    *hot_keys[spec_id].keys, "_left_groups", "_right_groups"
                )
                if rows := collected.filter(pc.field("_search") == spec_id).select(
                    grid.columns
                )[:MAX_HOT_KEYS]:
                    hot_keys[spec_id] = cls(
                        hot_keys[spec_id].keys,
                        grid.sparkSession.createDataFrame(rows, grid.schema),
                    )
        return hot_keys

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str,
        salt_by: Sequence[str] = (),
        *,
        multiplies: bool = False,
    ) -> DataFrame:
        """Run the salted equivalent of ``left.join(right, keys, how)`` for an ``inner``, ``left`` or ``full`` join.

        The salt is a hash of the input partition id and the ``salt_by`` columns present on each side. A fan-out
        join (``multiplies``) is salted even if a side could be broadcast, since its output size drives its cost.
        """
        if how not in ("inner", "left", "full"):
            raise ValueError(f"unsupported join type: {how}")
        if self.grid is None or (
            not multiplies and _is_broadcast_join(left, right, how)
        ):
            return left.join(right, self.keys, how)
        if how == "inner":
            return self._join_cells(left, right, how, salt_by).drop(*_SALT_COLUMNS)
        # A row is replicated only if the other side has its key, so it always matches in some cell. Its
        # replicas in cells with no rows from the other side must be dropped, not reported as unmatched.
        right = right.withColumn("_has_right", F.lit(True))
        keep_row = F.col("_has_right") | (F.col("_right_group") <= 0)
        if how == "full":
            left = left.withColumn("_has_left", F.lit(True))
            keep_row &= F.col("_has_left") | (F.col("_left_group") <= 0)
        return (
            self._join_cells(left, right, how, salt_by)
            .filter(keep_row)
            .drop(*_SALT_COLUMNS, "_has_left", "_has_right")
        )

    def in_ranges(self, column: str, sample: KeySample) -> HotKeys:
        """Return the same hot keys with the left side bucketed by ranges of ``column``.

        ``sample`` should resemble the left side's keys and values. It only sets the range boundaries, which affect
        task balance and how many pairs ``join_from`` prunes.
        """
        if self.grid is None:
            return self
        quantiles = [
            i / (_NUM_RANGE_BOUNDARIES + 1) for i in range(1, _NUM_RANGE_BOUNDARIES + 1)
        ]
        hot_rows = sample.rows.join(F.broadcast(self.grid), self.keys, "semi")
        boundaries = hot_rows.groupBy(*self.keys).agg(
            F.percentile_approx(column, quantiles, 1000).alias("_cuts")
        )
        grid = self.grid.join(boundaries, self.keys, "left")
        # Collect the grid so both sides see the same boundaries: approximate quantiles depend on row order.
        return HotKeys(
            self.keys, sample.spark.createDataFrame(grid.toArrow(), grid.schema), column
        )

    def join_from(
        self,
        left: DataFrame,
        right: DataFrame,
        start_col: str,
        salt_by: Sequence[str] = (),
    ) -> DataFrame:
        """Inner join, pruning most hot key pairs where the range column is below the right side's ``start_col``.

        Every pair where it is at least ``start_col`` is retained.
        """
        if self.ranged_by is None:
            return self.join(left, right, "inner", salt_by, multiplies=True)
        return self._join_cells(left, right, "inner", salt_by, start_col).drop(
            *_SALT_COLUMNS
        )

    def lookup(
        self, left: DataFrame, right: DataFrame, how: str, salt_by: Sequence[str] = ()
    ) -> DataFrame:
        """Inner, left, semi or anti join to a lookup table with few rows per key. Only the left side is salted."""
        if self.grid is None or _is_broadcast_join(left, right, how):
            return left.join(right, self.keys, how)
        left_only = HotKeys(self.keys, self.grid.withColumn("_right_groups", F.lit(1)))
        return left_only._join_cells(left, right, how, salt_by).drop(*_SALT_COLUMNS)

    def _join_cells(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str,
        salt_by: Sequence[str],
        start_col: str | None = None,
    ) -> DataFrame:
        salted_left = self._spread(left, "left", "right", salt_by)
        salted_right = self._spread(right, "right", "left", salt_by, start_col)
        # Repartition explicitly: AQE coalesces partitions by input size, which would undo the salting.
        keys = [*self.keys, *_SALT_COLUMNS]
        partitions = get_shuffle_partitions(left.sparkSession)
        return salted_left.repartition(partitions, *keys).join(
            salted_right.repartition(partitions, *keys), keys, how
        )

    def _spread(
        self,
        df: DataFrame,
        side: str,
        other_side: str,
        salt_by: Sequence[str],
        start_col: str | None = None,
    ) -> DataFrame:
        """Assign each row a salt bucket and replicate it to every bucket of the other side that it can match."""
        num_buckets = F.col(f"_{side}_groups")
        num_other_buckets = F.col(f"_{other_side}_groups")
        # Hashing the partition id spreads even exact duplicates. Unlike a random salt, it is deterministic
        # across task retries, regardless of row order.
        salt = F.hash(
            F.spark_partition_id(), *[name for name in salt_by if name in df.columns]
        )
        # Null keys never match, so their rows are spread over negative buckets and need no replication.
        has_null_key = reduce(or_, [F.col(key).isNull() for key in self.keys])
        salt_bucket = F.pmod(salt, num_buckets) + 1
        first_other_bucket = F.lit(1)
        if self.ranged_by and side == "left":
            salt_bucket = _range_bucket(
                F.col(self.ranged_by), num_buckets, F.pmod(salt, 1 << 20) / (1 << 20)
            )
        if start_col:
            first_other_bucket = _range_bucket(
                F.col(start_col), num_other_buckets, F.lit(0.0)
            )
        bucket = F.when(has_null_key, -F.pmod(salt, 1 << 30)).when(
            num_buckets > 1, salt_bucket
        )
        replicas = F.when(
            num_other_buckets > 1, F.sequence(first_other_bucket, num_other_buckets)
        ).otherwise(F.array(F.lit(0)))
        return df.join(F.broadcast(self.grid), self.keys, "left").select(
            *df.columns,
            F.zeroifnull(bucket).alias(f"_{side}_group"),
            F.explode(replicas).alias(f"_{other_side}_group"),
        )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Inner, left, semi or anti equi-join a skewed DataFrame to a lookup table with few rows per key."""
    if _is_broadcast_join(left, right, how):
        return left.join(right, list(keys), how)
    return HotKeys.find(keys, [left]).lookup(left, right, how, salt_by)


def is_large_input(*samples: KeySample) -> bool:
    """Return whether the sampled tables' combined size reaches the ``MIN_INPUT_BYTES_CONF`` threshold."""
    return sum(sample.input_bytes for sample in samples) >= _get_int_conf(
        samples[0].spark, MIN_INPUT_BYTES_CONF
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _range_bucket(value: Column, num_buckets: Column, jitter: Column) -> Column:
    """Return the 1-based range bucket of ``value``, using the boundaries in ``_cuts``.

    A value that spans several ranges is spread across them by ``jitter``, in [0, 1). Nulls and values of keys without
    boundaries span all ranges. With ``jitter`` 0, the result is a lower bound on the bucket of any larger value.
    """
    lower = F.zeroifnull(
        F.array_size(F.filter("_cuts", lambda boundary: boundary < value))
    )
    num_at_or_below = F.when(
        value.isNotNull(),
        F.array_size(F.filter("_cuts", lambda boundary: boundary <= value)),
    )
    upper = F.coalesce(num_at_or_below, F.lit(_NUM_RANGE_BOUNDARIES + 1))
    return (
        (lower + jitter * (upper - lower)) * num_buckets / (_NUM_RANGE_BOUNDARIES + 1)
    ).cast("int") + 1


def _is_broadcast_join(left: DataFrame, right: DataFrame, how: str) -> bool:
    """Return whether a side that this join type can broadcast is within Spark's broadcast threshold.

    The other side is then not shuffled, and replicating rows for salting would only inflate the broadcast.
    """
    sides = {"inner": [right, left], "full": []}.get(how, [right])
    return any(
        estimate_size_bytes(side) <= broadcast_limit(left.sparkSession)
        for side in sides
    )


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_TASK / _get_int_conf(spark, ROWS_PER_TASK_CONF))


def _key_names(specs: Iterable[JoinKeySpec]) -> list[str]:
    return list(dict.fromkeys(name for keys, _, _ in specs for name in keys))


def _sampled_keys(specs: Mapping[int, JoinKeySpec]) -> DataFrame:
    """Return each sampled row once per join spec (``_search``) and side that uses it. Other specs' keys are null."""
    tags_by_sample = defaultdict(list)
    for spec_id, (_, left, right) in specs.items():
        for is_left, side in ((True, left), (False, right)):
            for sample in side:
                tags_by_sample[sample].append(
                    F.struct(
                        F.lit(spec_id).alias("_search"), F.lit(is_left).alias("is_left")
                    )
                )

    def null_if_unused(name: str) -> Column:
        spec_ids = [spec_id for spec_id, (keys, _, _) in specs.items() if name in keys]
        return F.when(F.col("_search").isin(spec_ids), F.col(name)).alias(name)

    tagged = union_tables(
        *[
            sample.rows.select("*", F.inline(F.array(tags)))
            for sample, tags in tags_by_sample.items()
        ]
    )
    return tagged.select(
        "_search", "is_left", *map(null_if_unused, _key_names(specs.values()))
    )


def _plan_salt_grid(specs: Mapping[int, JoinKeySpec]) -> DataFrame:
    """Return the hot keys in each join spec's samples, heaviest first, with the bucket count for each side."""
    sampled = _sampled_keys(specs)
    keys = ["_search", *_key_names(specs.values())]
    spark = sampled.sparkSession
    rows_per_task = _get_int_conf(spark, ROWS_PER_TASK_CONF)
    fraction = _sample_fraction(spark)
    # Cells are hash-partitioned, so an even distribution needs several cells per partition.
    max_cells = 8 * get_shuffle_partitions(spark)

    def estimate_row_count(is_side: Column) -> Column:
        # The first sampled row only shows that the key exists, so it is not scaled up.
        return F.greatest((F.count_if(is_side) - 1) / fraction + 1, F.lit(1.0))

    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    output_rows = F.col("work")
    num_cells = F.least(F.ceil(output_rows / rows_per_task), F.lit(max_cells))
    # Replication is minimal when each cell has equal numbers of left and right rows.
    left_buckets = F.greatest(
        F.least(F.round(F.sqrt(num_cells * left_rows / right_rows)), num_cells),
        F.lit(1),
    )
    return (
        sampled.groupBy(*keys)
        .agg(
            estimate_row_count(F.col("is_left")).alias("left_rows"),
            estimate_row_count(~F.col("is_left")).alias("right_rows"),
        )
        .withColumn("work", left_rows * right_rows)
        .filter(output_rows > rows_per_task)
        .orderBy(output_rows.desc())
        .limit(MAX_HOT_KEYS * len(specs))
        .select(
            *keys,
            F.when(left_rows > 1, left_buckets)
            .otherwise(1)
            .cast("int")
            .alias("_left_groups"),
            F.when(right_rows > 1, F.ceil(num_cells / left_buckets))
            .otherwise(1)
            .cast("int")
            .alias("_right_groups"),
        )
    )
