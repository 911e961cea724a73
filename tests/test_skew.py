"""Tests that salted joins match plain joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, executed_plan, collect_rows
from trackpulse.operators.skew import (
    ROWS_PER_TASK_CONF,
    HotKeys,
    KeySample,
    lookup_join,
)
from trackpulse.session import session_settings

KEYS = ["a", "b"]


def _make_skewed_df(spark, value_column, hot_keys):
    rng = random.Random(value_column)
    keys = hot_keys + [
        (rng.choice([*range(30), None]), rng.choice(["x", "y", None]))
        for _ in range(80)
    ]
    return spark.createDataFrame(
        [(*key, rng.randrange(9)) for key in keys],
        f"a int, b string, {value_column} int",
    )


@pytest.fixture
def sides(spark):
    shared_keys = [(1, "x")] * 15 + [(None, None)] * 15
    left = _make_skewed_df(
        spark,
        "l",
        shared_keys + [(2, "x")] * 30 + [(90, "left only")] * 20 + [(3, "x")],
    )
    right = _make_skewed_df(
        spark,
        "r",
        shared_keys + [(3, "x")] * 30 + [(91, "right only")] * 20 + [(2, "x")],
    )
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salted_join_equals_plain_join(salting, sides, how):
    left, right = sides
    hot_keys = HotKeys.find(KEYS, [left], [right])
    assert hot_keys.grid is not None
    assert_same_rows(
        hot_keys.join(left, right, how, ["l", "r"]), left.join(right, KEYS, how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_equals_plain_join(salting, sides, how):
    left, right = sides
    assert_same_rows(
        lookup_join(left, right, KEYS, how, ["l"]), left.join(right, KEYS, how)
    )


@pytest.mark.parametrize("sampled", ["true", "l > 6", "false"])
def test_range_join_preserves_matches_regardless_of_sample(salting, sides, sampled):
    left, right = (
        df.replace(4, None, column) for df, column in zip(sides, "lr", strict=True)
    )
    sample = KeySample(left.filter(sampled), [*KEYS, "l"])
    candidates_df = (
        HotKeys.find(KEYS, [left], [right])
        .in_ranges("l", sample)
        .join_from(left, right, "r", ["l", "r"])
    )
    assert_same_rows(
        candidates_df.filter("l >= r"), left.join(right, KEYS).filter("l >= r")
    )


def _range_join_single_key(spark, value, start):
    left = spark.range(3000).selectExpr("'hot' AS key", "id AS l", f"{value} AS value")
    right = spark.range(3000).selectExpr("'hot' AS key", "id AS r", f"{start} AS start")
    hot_keys = HotKeys.find_all([(["key"], [left], [right])], however_small=True)[0]
    return hot_keys.in_ranges("value", KeySample(left, ["key", "value"])).join_from(
        left, right, "start", ["l", "r"]
    )


def test_range_join_prunes_most_out_of_range_pairs(spark):
    candidates_df = _range_join_single_key(spark, value="id", start="id + 2990")
    assert candidates_df.filter("value >= start").count() == 55
    assert candidates_df.count() < 0.2 * 3000**2


def test_range_join_distributes_constant_value_across_partitions(spark):
    candidates_df = _range_join_single_key(spark, value="5", start="5")
    partition_sizes = [
        size
        for (size,) in collect_rows(
            candidates_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 3000**2 and max(partition_sizes) <= 0.25 * sum(
        partition_sizes
    )


def test_hot_key_detection_skips_small_files(spark, sample_dir):
    tracks_df = spark.read.parquet(f"{sample_dir}/spotify_tracks.parquet")
    with session_settings(spark, {ROWS_PER_TASK_CONF: "4"}):
        assert HotKeys.find(["artist"], [tracks_df], [tracks_df]).grid is None


def test_broadcastable_side_is_not_replicated(spark, salting):
    skewed_df = spark.range(5000).select(F.least("id", F.lit(3)).alias("id"))
    small_df = spark.range(10)
    hot_keys = HotKeys.find(["id"], [skewed_df], [small_df])
    assert "explode" in executed_plan(hot_keys.join(skewed_df, small_df, "left"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "explode" not in executed_plan(
            hot_keys.join(skewed_df, small_df, "left")
        )


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salting_distributes_exact_duplicates_across_partitions(
    spark, salting, hot_key, hot_side
):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(0, 90_000, numPartitions=32).select(key.alias("id"))
    left, right = (
        (skewed_df, spark.range(10))
        if hot_side == "left"
        else (spark.range(10), skewed_df)
    )
    settings = {
        ROWS_PER_TASK_CONF: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }

    def get_max_partition_fraction(df):
        partition_sizes = [
            size
            for (size,) in collect_rows(
                df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
        return max(partition_sizes) / sum(partition_sizes)

    with session_settings(spark, settings):
        assert get_max_partition_fraction(left.join(right, "id", "full")) > 1 / 3
        assert (
            get_max_partition_fraction(
                HotKeys.find(["id"], [left], [right]).join(left, right, "full")
            )
            < 0.1
        )
